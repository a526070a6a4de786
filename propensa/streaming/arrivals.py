"""File stream sources for the raw tables, and helpers for running available-now queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first
from propensa.sources.versioned import KeyedTable
from propensa.sources.workspace import scratch

# Session config key that limits how many files a micro-batch reads from each table.
FILES_PER_BATCH = "spark.propensa.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 10_000
# Number of batch versions that stay readable. Files needed only by older versions are removed.
RETAINED_BATCHES = 2


class StreamingExtracts(Extracts):
    """Raw tables read as streams. Each is a single file or a directory that receives new files."""

    layout = None

    def _open(self, kind: str, population: str) -> DataFrame:
        schema = super()._open(kind, population).schema
        max_files = self.spark.conf.get(FILES_PER_BATCH, str(_DEFAULT_FILES_PER_BATCH))
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        # Never skip a file because of an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{kind}_{population}.parquet}}")


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all files that have arrived since the last run that wrote this table."""
    writer = writer.option("checkpointLocation", f"{table_path}_progress")
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    writer: DataStreamWriter,
    batch_handler: Callable[[DataFrame, int], None],
    table_path: str,
) -> None:
    """Call :func:`run_available_now` with a batch handler, cleaning up its checkpoints per batch."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with scratch(batch_df.sparkSession):
            batch_handler(batch_df, batch)

    run_available_now(writer.foreachBatch(process_batch), table_path)


def upsert_streaming_aggregate(
    spark: SparkSession,
    aggregate_df: DataFrame,
    table_path: str,
    keys: Sequence[str],
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into a stored table, and return the table.

    The state holds running totals, so a batch replayed after a restart writes the same rows under
    the same version. ``postprocess`` is applied to the updated rows before they are written.
    """
    table = KeyedTable(spark, table_path, keys, retain=RETAINED_BATCHES)

    def upsert(updates: DataFrame, batch: int) -> None:
        table.append(postprocess(updates), batch)

    run_foreach_batch(aggregate_df.writeStream.outputMode("update"), upsert, table_path)
    return move_keys_first(table.read())
