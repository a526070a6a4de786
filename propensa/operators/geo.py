"""Aggregates and features from location pings. Geohash cells are opaque ids without geometry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from propensa.columns import CLIENT_KEYS, OTHER_CODE, SNAPSHOT_KEYS
from propensa.functions.calendar import day_of_month_bitmask, event_date
from propensa.operators.categories import cap_field, fit_top_values
from propensa.operators.snapshots import (
    as_of,
    expand_partials_to_cutoffs,
    with_event_month,
)
from propensa.sources.workspace import checkpoint

CLIENT_MONTH = ["client_id", "event_month"]
GEO_FEATURES = ["geo_nunique_dt", "geo_nunique", "geo_cnt", "geo_top", "geo_since_last"]


def filter_located_pings(pings: DataFrame) -> DataFrame:
    """Return the pings with a non-null coarse cell."""
    return pings.filter("geohash_4 IS NOT NULL")


def daily_cell_counts(pings: DataFrame) -> DataFrame:
    """Count pings with a non-null fine cell as ``cnt``, per client, day and coarse cell."""
    dated = filter_located_pings(pings).withColumn("event_date", event_date())
    return dated.groupBy(*CLIENT_KEYS, "event_date", "geohash_4").agg(
        expr("count(geohash_5) AS cnt")
    )


def monthly_cell_partials(pings: DataFrame) -> DataFrame:
    """Aggregate ``cnt``, ``last_time`` and a ``days`` bitmask per client, month and coarse cell."""
    grouped = with_event_month(filter_located_pings(pings)).groupBy(
        *CLIENT_KEYS, "event_month", "geohash_4"
    )
    return grouped.agg(
        expr("count(geohash_5) AS cnt"),
        expr("max(event_time) AS last_time"),
        bit_or(day_of_month_bitmask("event_time")).alias("days"),
    )


def location_features(pings: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute active days, distinct cells, ping count, top cell and recency per client and cutoff.

    Ties for the top cell go to the smallest id. Recency is in calendar days, 0 on the cutoff day.
    """
    cell_totals = (
        expand_partials_to_cutoffs(
            monthly_cell_partials(as_of(pings, cutoffs[-1])), cutoffs
        )
        .groupBy(*SNAPSHOT_KEYS, "geohash_4")
        .agg(
            expr("sum(cnt) AS cnt"),
            expr("sum(new_days) AS new_days"),
            expr("max(last_time) AS last_time"),
        )
    )
    return cell_totals.groupBy(SNAPSHOT_KEYS).agg(
        expr("sum(new_days) AS geo_nunique_dt"),
        expr("count(*) AS geo_nunique"),
        expr("sum(cnt) AS geo_cnt"),
        expr("min_by(geohash_4, struct(-cnt, geohash_4)) AS geo_top"),
        expr("datediff(cutoff, to_date(max(last_time))) AS geo_since_last"),
    )


def first_cells(pings: DataFrame) -> DataFrame:
    """Return the time and cell of each client's first ping in each month.

    Timestamp ties are broken by the smallest cell id, with nulls last.
    """
    first_ping = expr(
        "min(struct(event_time, geohash_4 IS NULL AS unknown, geohash_4)) AS first"
    )
    return (
        with_event_month(pings)
        .groupBy(CLIENT_MONTH)
        .agg(first_ping)
        .selectExpr(*CLIENT_MONTH, "first.event_time AS first_time", "first.geohash_4")
    )


def modal_cells(pings: DataFrame) -> DataFrame:
    """Return each client's most visited cell per month, with the cell and month ping counts."""
    grouped = with_event_month(pings).groupBy(*CLIENT_MONTH, "geohash_4")
    cell_counts = grouped.agg(
        expr("count(geohash_4) AS cell_pings"), expr("count(*) AS pings")
    )
    return cell_counts.groupBy(CLIENT_MONTH).agg(
        expr("min_by(geohash_4, struct(-cell_pings, geohash_4)) AS geohash_4"),
        expr("max(cell_pings) AS cell_pings"),
        expr("sum(pings) AS month_pings"),
    )


def with_capped_cell(monthly_cells: DataFrame, top_n: int) -> DataFrame:
    """Add ``capped_cell``, mapping all but the ``top_n`` most frequent cells to ``OTHER_CODE``."""
    monthly_cells = checkpoint(monthly_cells)
    top_cells = fit_top_values(monthly_cells, ["geohash_4"], top_n)["geohash_4"]
    return monthly_cells.withColumn(
        "capped_cell", cap_field("geohash_4", top_cells, OTHER_CODE)
    )
