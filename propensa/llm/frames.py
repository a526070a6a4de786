"""Shared Spark helpers for staging tables, broadcasting models and building result columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, make_valid_utf8

from propensa.sources.files import ManagedDirectories
from propensa.sources.workspace import resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active cleanup contexts and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, where it survives executor loss.

    Upstream shuffle files are released, so a multi-step job only needs enough disk for its largest
    step. Staging an aggregate before joining it back to its source rows also lets adaptive query
    execution split skewed join keys, which it otherwise cannot do.
    """
    return _stage_to_parquet(frame, resolve_output_dir(frame.sparkSession))


def _stage_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class IntermediateTables:
    """Tracks staged tables that can be deleted once their downstream tables have been staged."""

    def __init__(self, spark: SparkSession) -> None:
        self._own = ManagedDirectories(spark)
        self._paths = []

    def stage(self, frame: DataFrame) -> DataFrame:
        self._paths.append(self._own.reserve(resolve_output_dir(frame.sparkSession)))
        return _stage_to_parquet(frame, self._paths[-1])

    def release(self) -> None:
        while self._paths:
            self._own.remove(self._paths.pop())


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    The config is session-wide, so it is restored only when the last thread exits the context.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if ref_count := _shuffle_cleanup_state.pop(spark)[0] - 1:
                _shuffle_cleanup_state[spark] = ref_count, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def broadcast_model(frame: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, which may not be importable on executors."""
    return frame.sparkSession.sparkContext.broadcast(
        _PickleByValueWrapper(cloudpickle.dumps(model))
    )


class _PickleByValueWrapper(bytes):
    """A cloudpickle payload that loads when unpickled, as broadcasts pickle classes by reference."""

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (bytes(self),)


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns cannot collide with internal ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8().alias("text")
    )


def columns_except(frame: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names not in ``excluded`` (which must be lowercase), ignoring case."""
    return [name for name in frame.columns if name.lower() not in excluded]


def with_struct_fields(
    frame: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns in ``field_names``.

    The struct is evaluated once per row, even if a downstream filter references its fields.
    """
    quoted_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in columns_except(frame, field_names)
    ]
    return frame.select(*quoted_cols, inline(array(struct)))
