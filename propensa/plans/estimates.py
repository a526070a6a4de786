"""Low-cost approximate queries for sizing a run before computing exact results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from propensa.columns import (
    BINNED_FIELDS,
    CAPPED_FIELDS,
    CLIENT_KEYS,
    CODE_FIELDS,
    POPULATIONS,
)
from propensa.operators.event_sample import snapshot_transactions
from propensa.operators.sketches import (
    estimated_edges,
    estimated_top_values,
    field_cardinalities,
    monthly_reach,
)
from propensa.operators.snapshots import filter_known_events, with_event_month
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts


def approx_quantile_edges(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate equal-frequency bin edges for amount and age, with at most 0.1% rank error."""
    events = snapshot_transactions(Extracts(spark, input_dir), settings)
    return estimated_edges(events, BINNED_FIELDS, settings.quantiles)


def approx_top_code_values(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the top-k train values of the high-cardinality codes (count error <= n / 2000)."""
    train = Extracts(spark, input_dir, ["train"])
    transactions = filter_known_events(train.transactions, train.roster)
    return estimated_top_values(transactions, CAPPED_FIELDS, settings.top_codes)


def approx_field_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of each code and cell column to identify which need capping."""
    extracts = Extracts(spark, input_dir)
    code_counts = field_cardinalities(extracts.transactions, CODE_FIELDS, POPULATIONS)
    cell_counts = field_cardinalities(
        extracts.pings, ["geohash_4", "geohash_5"], POPULATIONS
    )
    return code_counts.unionByName(cell_counts)


def approx_monthly_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct client counts for each event table."""
    extracts = Extracts(spark, input_dir)
    source_dfs = [
        extracts.raw(source).selectExpr(
            f"'{source}' AS source", *CLIENT_KEYS, "event_time"
        )
        for source in ("trx", "geo", "dial")
    ]
    events = with_event_month(reduce(DataFrame.unionByName, source_dfs))
    return monthly_reach(events, ["source", "population"])
