"""Build and audit the training and scoring snapshots for each cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, month, when

from propensa.columns import CLIENT_KEYS, POPULATIONS, TARGETS
from propensa.functions.calendar import days_since, next_month_end
from propensa.functions.flags import has_labels
from propensa.functions.keys import client_fold, in_holdout
from propensa.operators.dialogs import label_dialogs
from propensa.operators.quality import coverage_by_source
from propensa.operators.snapshots import (
    event_counts,
    expand_cutoffs,
    group_sizes,
    known_clients,
    last_months,
    month_ordinals,
    sequence_snapshots,
    tabular_snapshots,
    with_event_month,
    with_group_size,
)
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first, create_literal_df


def scoring_cohorts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each test client's last flag month, which determines whether and when it is scored."""
    clients = last_months(Extracts(spark, input_dir, ["test"]).flags)
    is_scored = col("last_mon").isin(list(settings.cutoffs))
    return with_group_size(clients, "last_mon", "cohort_size").select(
        "client_id",
        "last_mon",
        "cohort_size",
        is_scored.alias("scored"),
        when(is_scored, next_month_end("last_mon")).alias("predicted_mon"),
    )


def client_folds(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's holdout fold (null for base model training clients) and group size."""
    clients = Extracts(spark, input_dir).roster.withColumns(
        {"holdout": in_holdout(settings.holdout), "fold": client_fold(settings.holdout)}
    )
    return move_keys_first(with_group_size(clients, "fold", "group_size"))


def tabular_spine(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the final models' training and scoring snapshots, with labels and folds."""
    return move_keys_first(
        tabular_snapshots(Extracts(spark, input_dir).panel, settings)
    )


def sequence_spine(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build sequence model snapshots with split, labels and length before and after truncation."""
    extracts = Extracts(spark, input_dir)
    snapshots = sequence_snapshots(extracts.panel, extracts.transactions, settings)
    return move_keys_first(snapshots.drop("labelled"))


def snapshot_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the clients in each snapshot group of the tabular and sequence samples."""
    extracts = Extracts(spark, input_dir)
    tabular = tabular_snapshots(extracts.panel, settings)
    sequence = sequence_snapshots(extracts.panel, extracts.transactions, settings)
    return (
        group_sizes(tabular, settings)
        .selectExpr("'tabular' AS sample", "*")
        .unionByName(
            group_sizes(sequence, settings).selectExpr("'sequence' AS sample", "*")
        )
    )


def slice_anchors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest transaction and flag month as of each cutoff, to check data freshness."""
    extracts = Extracts(spark, input_dir)
    keys = ["population", "cutoff"]
    transaction_stats = (
        known_clients(
            event_counts(extracts.transactions, settings.cutoffs), extracts.roster
        )
        .groupBy(keys)
        .agg(
            F.sum("event_count").alias("trx_count"),
            F.max("last_time").alias("anchor_time"),
        )
        .withColumn("anchor_age", days_since("anchor_time"))
    )
    as_of_flags = expand_cutoffs(extracts.flags, "mon", settings.cutoffs)
    latest_months = as_of_flags.groupBy(keys).agg(F.max("mon").alias("anchor_mon"))
    slices = [
        (population, cutoff)
        for population in POPULATIONS
        for cutoff in settings.cutoffs
    ]
    return (
        create_literal_df(spark, slices, "population string, cutoff date")
        .join(transaction_stats, keys, "left")
        .join(latest_months, keys, "left")
        .fillna({"trx_count": 0})
    )


def label_month_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each event month's positional label month matches the next calendar month.

    Positional lookup labels month n with the n-th flag month. This is only correct when all events
    fall in one calendar year and flags start in February.
    """
    calendar = month_ordinals(Extracts(spark, input_dir, ["train"]).flags)
    return (
        with_event_month(Extracts(spark, input_dir).transactions)
        .groupBy("event_month")
        .agg(count("*").alias("trx_count"), month("event_month").alias("month_number"))
        .join(
            calendar.withColumnRenamed("mon", "positional_mon"), "month_number", "left"
        )
        .select("event_month", "trx_count", "month_number", "positional_mon")
        .withColumn("next_mon", next_month_end("event_month"))
        .withColumn("agrees", equal_null("positional_mon", "next_mon"))
    )


def labelled_dialogs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each dialog with its client's next-month flags and mark the training rows."""
    extracts = Extracts(spark, input_dir)
    return move_keys_first(
        label_dialogs(extracts.dialogs, extracts.flags)
        .select(*CLIENT_KEYS, "event_time", "embedding", "label_mon", *TARGETS)
        .withColumn("is_training", has_labels() & ~in_holdout(settings.holdout))
    )


def source_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clients with transactions, pings and dialogs, to show which features will be null."""
    return coverage_by_source(Extracts(spark, input_dir), settings.cutoffs)
