"""Streaming per-client aggregates.

Spark partially aggregates each micro-batch before updating the state store, so hot keys cause no
skew. For the same reason, unknown clients are filtered out afterwards, from the few updated rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct

from propensa.columns import CLIENT_KEYS, SNAPSHOT_KEYS, TARGETS
from propensa.functions.calendar import days_since
from propensa.operators.geo import CLIENT_MONTH, daily_cell_counts, first_cells
from propensa.operators.snapshots import (
    aggregate_at_cutoffs,
    known_clients,
    filter_known_events,
)
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.sorted_table import SortedTable
from propensa.sources.tables import move_keys_first
from propensa.sources.workspace import checkpoint, resolve_output_dir
from propensa.streaming.arrivals import (
    RETAINED_BATCHES,
    StreamingExtracts,
    run_foreach_batch,
    upsert_streaming_aggregate,
)

DAILY_COUNT_KEYS = [*CLIENT_KEYS, "event_date", "geohash_4"]


def stream_geo_daily_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ping counts per known client, day and coarse geohash cell.

    Counts are additive, so the stored table is the only state the stream needs.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/current_geo_daily"
    table = daily_count_table(spark, path)
    batch_handler = partial(add_pings, table, Extracts(spark, input_dir).roster)
    run_foreach_batch(
        StreamingExtracts(spark, input_dir).pings.writeStream, batch_handler, path
    )
    return move_keys_first(table.read())


def daily_count_table(
    spark: SparkSession, path: str, file_rows: int = 2**17, fan_in: int = 8
) -> SortedTable:
    """Return the counts table, sorted by day and then client hash as most pings arrive on time."""
    sort_key = f"unix_date(event_date) * {2**29}L + pmod(xxhash64(client_id), {2**29})"
    return SortedTable(
        spark, path, DAILY_COUNT_KEYS, sort_key, file_rows, fan_in, RETAINED_BATCHES
    )


def add_pings(
    table: SortedTable, roster: DataFrame, pings: DataFrame, batch: int
) -> None:
    """Upsert the counts affected by a micro-batch, reading only the files that may contain them.

    Counts are added to the table version preceding the batch, so replays are idempotent.
    """
    # A hot client can span many days and cells, so these rows are joined like raw events.
    counts = filter_known_events(daily_cell_counts(pings), roster).select(
        *DAILY_COUNT_KEYS, "cnt"
    )
    if table.latest(before=batch) is not None:
        counts = checkpoint(counts)
        combined = counts.unionByName(table.look_up(counts, before=batch))
        counts = combined.groupBy(DAILY_COUNT_KEYS).agg(F.sum("cnt").alias("cnt"))
    table.append(counts, batch)


def stream_transaction_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update transaction count, active days, recency and mean amount per cutoff."""
    aggregates = {
        "trx_cnt": "count(*) {visible}",
        "trx_nunique_dt": "bigint(size(collect_set(to_date(event_time)) {visible}))",
        "trx_since_last": "max(event_time) {visible}",
        "trx_amount_mean": "avg(amount) {visible}",
    }
    transactions = StreamingExtracts(spark, input_dir).transactions
    activity = aggregate_at_cutoffs(transactions, aggregates, settings.cutoffs)
    activity = activity.withColumn("trx_since_last", days_since("trx_since_last"))
    path = f"{resolve_output_dir(spark, output_dir)}/current_activity"
    return upsert_streaming_aggregate(
        spark,
        activity,
        path,
        SNAPSHOT_KEYS,
        _make_known_client_filter(spark, input_dir),
    )


def stream_amounts_by_type(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the amount statistics per known client and transaction type."""
    keys = [*CLIENT_KEYS, "event_type"]
    transactions = StreamingExtracts(spark, input_dir).transactions.filter(
        "event_type IS NOT NULL"
    )
    amount_stats = transactions.groupBy(keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(amount) AS amount_count"),
        F.expr("coalesce(sum(amount), 0) AS amount_sum"),
        F.expr("avg(amount) AS amount_mean"),
        F.expr("min(amount) AS amount_min"),
        F.expr("max(amount) AS amount_max"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/current_amounts"
    return upsert_streaming_aggregate(
        spark, amount_stats, path, keys, _make_known_client_filter(spark, input_dir)
    )


def stream_monthly_first_cell(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the first ping per client and month, replacing it if an earlier one arrives late."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_first_cells"
    return upsert_streaming_aggregate(
        spark,
        first_cells(StreamingExtracts(spark, input_dir).pings),
        path,
        CLIENT_MONTH,
    )


def stream_label_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each client's month count, purchase rates and last purchase months.

    The state is the set of a client's months and their flags, so duplicate rows have no effect.
    """
    months = collect_set(struct("mon", *TARGETS)).alias("months")
    purchase_months = {
        flag: f"filter(months, month -> month.{flag} = 1).mon" for flag in TARGETS
    }
    history = (
        StreamingExtracts(spark, input_dir)
        .flags.groupBy(CLIENT_KEYS)
        .agg(months)
        .selectExpr(
            *CLIENT_KEYS,
            "bigint(size(months)) AS month_count",
            "array_max(months.mon) AS last_mon",
            *[
                f"size({expr}) / size(months) AS {flag}_mean"
                for flag, expr in purchase_months.items()
            ],
            *[
                f"array_max({expr}) AS {flag}_last_mon"
                for flag, expr in purchase_months.items()
            ],
        )
    )
    path = f"{resolve_output_dir(spark, output_dir)}/current_label_history"
    return upsert_streaming_aggregate(spark, history, path, CLIENT_KEYS)


def _make_known_client_filter(
    spark: SparkSession, input_dir: str
) -> Callable[[DataFrame], DataFrame]:
    return partial(known_clients, roster=Extracts(spark, input_dir).roster)
