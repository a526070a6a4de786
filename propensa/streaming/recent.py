"""Incrementally maintained, time-ordered sequences of each client's latest transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten

from propensa.columns import CLIENT_KEYS
from propensa.operators.sequences import (
    RAW_SEQUENCE_FIELDS,
    aligned_arrays,
    latest_events_sorted,
    recent_transactions,
)
from propensa.operators.snapshots import known_clients
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.sorted_table import SortedTable
from propensa.sources.tables import move_keys_first
from propensa.sources.workspace import checkpoint, resolve_output_dir
from propensa.streaming.arrivals import (
    RETAINED_BATCHES,
    StreamingExtracts,
    run_foreach_batch,
)


def stream_recent_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each known client's latest transactions as aligned arrays sorted by event time.

    The stored table is the only state. Each batch is truncated to the sequence length, then merged
    with the preceding table version, so late rows are ordered correctly and replays are idempotent.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/current_sequences"
    table = sequence_table(spark, path)
    roster = Extracts(spark, input_dir).roster
    transactions = StreamingExtracts(spark, input_dir).transactions
    projected = transactions.select(*CLIENT_KEYS, "event_time", *RAW_SEQUENCE_FIELDS)
    batch_handler = partial(merge_recent, table, roster, settings.sequence_length)
    run_foreach_batch(projected.writeStream, batch_handler, path)
    array_columns = aligned_arrays(RAW_SEQUENCE_FIELDS)
    return move_keys_first(
        table.read().select(*CLIENT_KEYS, "event_count", *array_columns)
    )


def sequence_table(
    spark: SparkSession, path: str, file_rows: int = 2**11, fan_in: int = 8
) -> SortedTable:
    """Return the sequence table, whose files each cover a narrow range of client ID hashes."""
    sort_key = f"pmod(xxhash64(client_id), {2**52})"
    return SortedTable(
        spark, path, CLIENT_KEYS, sort_key, file_rows, fan_in, RETAINED_BATCHES
    )


def merge_recent(
    table: SortedTable,
    roster: DataFrame,
    limit: int,
    transactions: DataFrame,
    batch: int,
) -> None:
    """Merge one micro-batch, reading only its clients' files and shuffling only their rows."""
    updates = known_clients(recent_transactions(transactions, limit), roster)
    if table.latest(before=batch) is not None:
        updates = checkpoint(updates)
        combined = updates.unionByName(table.look_up(updates, before=batch))
        updates = combined.groupBy(CLIENT_KEYS).agg(
            F.sum("event_count").alias("event_count"),
            latest_events_sorted(flatten(collect_list("events")), limit).alias(
                "events"
            ),
        )
    table.append(updates, batch)
