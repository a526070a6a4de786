"""Helpers for ordering columns, writing output tables and building small DataFrames from config."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propensa.sources.files import reserve_output_dir, mark_finished

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_OPTION = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 48


def move_keys_first(df: DataFrame) -> DataFrame:
    """Apply the standard output column order: id, population and client_id first, if present."""
    keys = [name for name in ("id", "population", "client_id") if name in df.columns]
    return df.select(*keys, *[name for name in df.columns if name not in keys])


def overwrite_table(
    df: DataFrame,
    path: str,
    fingerprint: str = "",
    by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite a Parquet table, write its completion marker and read it back.

    If ``by`` is set, the table is partitioned by that column to allow partition pruning.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with _concurrent_output_writers(spark) if by else nullcontext():
        writer.parquet(
            reserve_output_dir(spark, path), partitionBy=by, compression=compression
        )
    mark_finished(spark, path, fingerprint)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that partitioned writes can skip the sort.

    An existing session setting is left unchanged.
    """
    if spark.conf.get(_OPEN_FILES_OPTION, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_OPTION, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_OPTION)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a literal DataFrame that has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
