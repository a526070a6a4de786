"""Checkpoint intermediate results to shared storage to limit recomputation after executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from propensa.sources.files import ManagedDirectories

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="propensa-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/propensa-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    if _scratch_dir.get():
        return checkpoint_compressed(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_compressed(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which is far smaller for arrays of small codes."""
    path = new_checkpoint_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique checkpoint path, under the thread's scratch directory if one is active."""
    scratch_dir = _scratch_dir.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else resolve_output_dir(spark)
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the current thread's checkpoints to a temporary directory that is deleted on exit.

    Use this for steps that write out all their results, such as a long-running stream's batches.
    """
    managed_dirs = ManagedDirectories(spark)
    scratch_dir = managed_dirs.reserve(resolve_output_dir(spark))
    token = _scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        managed_dirs.remove(scratch_dir)
