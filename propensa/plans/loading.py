"""Validate the raw extracts and write cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.columns import CLIENT_KEYS, CODE_FIELDS
from propensa.functions.calendar import event_date, previous_month_end
from propensa.functions.flags import any_flag, label_vector, pack_bits
from propensa.operators.dialogs import with_population
from propensa.operators.geo import daily_cell_counts
from propensa.operators.quality import table_profiles
from propensa.operators.snapshots import filter_known_events, with_event_month
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first, overwrite_table
from propensa.sources.validation import check_embeddings, check_flags
from propensa.sources.workspace import resolve_output_dir


def load_label_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both flag tables and write one row per client and month.

    Derived columns hold the flags as a maximum, a vector and a bitmask. ``cutoff`` is the as-of
    date for predicting that month.
    """
    extracts = Extracts(spark, input_dir)
    check_flags(extracts.raw("target"))
    derived_columns = {
        "target_any": any_flag(),
        "target": label_vector(),
        "hist_target": pack_bits(),
        "cutoff": previous_month_end("mon"),
    }
    panel = extracts.panel.withColumns(derived_columns)
    return overwrite_table(
        move_keys_first(panel), f"{resolve_output_dir(spark, output_dir)}/label_panel"
    )


def load_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write timestamped transactions of each population's known clients, partitioned by month.

    Duplicate rows are preserved.
    """
    extracts = Extracts(spark, input_dir)
    transactions = filter_known_events(extracts.transactions, extracts.roster).select(
        *CLIENT_KEYS,
        "event_time",
        event_date().alias("event_date"),
        "amount",
        *CODE_FIELDS,
    )
    path = f"{resolve_output_dir(spark, output_dir)}/transactions"
    stored = overwrite_table(
        with_event_month(move_keys_first(transactions)), path, by="event_month"
    )
    return stored.drop("event_month")


def load_dialogs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the embeddings and write known clients' dialogs with their roster population."""
    extracts = Extracts(spark, input_dir)
    check_embeddings(extracts.dialogs)
    dialogs = with_population(extracts.dialogs, extracts.roster).select(
        *CLIENT_KEYS, "event_time", event_date().alias("event_date"), "embedding"
    )
    return overwrite_table(
        move_keys_first(dialogs), f"{resolve_output_dir(spark, output_dir)}/dialogs"
    )


def geo_daily_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ping counts per known client, day and coarse geohash cell."""
    extracts = Extracts(spark, input_dir)
    counts = filter_known_events(daily_cell_counts(extracts.pings), extracts.roster)
    return overwrite_table(
        move_keys_first(counts), f"{resolve_output_dir(spark, output_dir)}/geo_daily"
    )


def input_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the schemas of all eight raw tables and profile their contents."""
    return table_profiles(Extracts(spark, input_dir))
