"""Point-in-time features from transactions.

One scan reduces the log to narrow partial aggregates per client, month and type.
Per-cutoff values, trailing windows and the wide pivot are all derived from these partials.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, expr, posexplode

from propensa.columns import CLIENT_KEYS, CODE_FIELDS, SNAPSHOT_KEYS
from propensa.functions.calendar import day_of_month_bitmask, days_since
from propensa.operators.skew import transform_with_skew_split
from propensa.operators.snapshots import (
    aggregate_at_cutoffs,
    as_of,
    expand_cutoffs,
    known_clients,
    expand_partials_to_cutoffs,
    with_event_month,
)
from propensa.settings import Settings
from propensa.sources.extracts import Extracts

TYPE_STATISTICS = ("mean", "min", "sum", "max", "count", "sh")

Anchors = dict[tuple[str, date], datetime]


def window_anchors(extracts: Extracts, settings: Settings) -> Anchors:
    """Return the timestamp that trailing windows are measured from, per population and cutoff.

    By default this is the latest transaction of any roster client as of the cutoff. It nearly
    always falls in the week ending on the cutoff, so only those rows are aggregated, falling back
    to a full scan if any of those weeks is empty.
    """
    transactions = extracts.transactions
    roster = extracts.roster
    anchor_keys = list(product(extracts.populations, settings.cutoffs))
    if settings.window_anchor == "cutoff":
        return {key: datetime.combine(key[1], time.min) for key in anchor_keys}

    last_week_filter = " OR ".join(
        f"event_time >= TIMESTAMP_NTZ '{cutoff - timedelta(days=6)}'"
        f" AND event_time < TIMESTAMP_NTZ '{cutoff + timedelta(days=1)}'"
        for cutoff in settings.cutoffs
    )
    latest_times = _latest_times_by_month(transactions.filter(last_week_filter), roster)
    if len(latest_times) == len(anchor_keys):
        return latest_times

    latest_times = _latest_times_by_month(
        as_of(transactions, settings.last_cutoff), roster
    )
    return {
        (population, cutoff): ts
        for (population, month), ts in sorted(latest_times.items())
        for cutoff in settings.cutoffs
        if month <= cutoff
    }


def _latest_times_by_month(transactions: DataFrame, roster: DataFrame) -> Anchors:
    max_time = expr("max(event_time) AS event_time")
    by_client = (
        with_event_month(transactions)
        .groupBy(*CLIENT_KEYS, "event_month")
        .agg(max_time)
    )
    by_month = (
        known_clients(by_client, roster)
        .groupBy("population", "event_month")
        .agg(max_time)
    )
    return {(population, month): ts for population, month, ts in by_month.collect()}


def anchor_column(anchors: Anchors) -> Column:
    """Return the anchor for each row's population and cutoff, or null if there is none."""
    when_clauses = "".join(
        f" WHEN cutoff = '{cutoff}' AND population = '{population}' THEN TIMESTAMP_NTZ '{ts}'"
        for (population, cutoff), ts in anchors.items()
    )
    return expr(
        f"CASE{when_clauses} END" if when_clauses else "cast(NULL AS timestamp_ntz)"
    )


def transaction_features(
    transactions: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    """Compute volume, recency, trailing-window and per-type amount features per client and cutoff.

    Counts are null when no rows match. A type that has rows but only null amounts gets a sum and
    count of 0.
    """
    partials = monthly_partials(
        as_of(transactions, settings.last_cutoff), anchors, settings
    )
    features = [
        "sum(rows) AS trx_cnt",
        "max(last_time) AS trx_since_last",
        "sum(new_days) AS trx_nunique_dt",
        *[
            feature
            for window in settings.windows
            for feature in _window_features(*window)
        ],
        "try_divide(sum(total), sum(amounts)) AS trx_amount_mean",
        *[
            feature
            for event_type in settings.event_types
            for feature in type_features(event_type)
        ],
    ]
    return (
        expand_partials_to_cutoffs(partials, settings.cutoffs)
        .withColumn("anchor", anchor_column(anchors))
        .groupBy(SNAPSHOT_KEYS)
        .agg(*map(expr, features))
        .withColumn("trx_since_last", days_since("trx_since_last"))
    )


def monthly_partials(
    transactions: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    """Pre-aggregate by client, month and configured type, splitting at each trailing window start.

    Each partial is entirely inside or outside a window, so its ``last_time`` determines membership.
    """
    starts = {
        anchor - timedelta(days=days + 1)
        for anchor in anchors.values()
        for _, days in settings.windows
    }
    segment = " + ".join(
        f"int(event_time > TIMESTAMP_NTZ '{start}')" for start in sorted(starts)
    )
    type_list = ", ".join(map(str, settings.event_types))
    return (
        with_event_month(transactions)
        .withColumn("segment", expr(segment or "0"))
        .withColumn(
            "kind", expr(f"if(event_type IN ({type_list or 'NULL'}), event_type, NULL)")
        )
        .groupBy(*CLIENT_KEYS, "event_month", "segment", "kind")
        .agg(
            expr("count(*) AS rows"),
            expr("count(amount) AS amounts"),
            expr("coalesce(sum(amount), 0) AS total"),
            expr("min(amount) AS lowest"),
            expr("max(amount) AS highest"),
            expr("max(event_time) AS last_time"),
            bit_or(day_of_month_bitmask("event_time")).alias("days"),
        )
    )


def _window_features(name: str, days: int) -> list[str]:
    count_expr = (
        f"sum(rows) FILTER (WHERE last_time > anchor - INTERVAL '{days + 1}' DAY)"
    )
    return [
        f"{count_expr} AS trx_cnt_{name}",
        f"{count_expr} / sum(rows) AS trx_sh_{name}",
    ]


def type_features(event_type: int) -> list[str]:
    """Return SQL aggregates for one event type over the columns of :func:`monthly_partials`."""
    type_filter = f"FILTER (WHERE kind = {event_type})"
    return [
        f"try_divide(sum(total) {type_filter}, sum(amounts) {type_filter}) AS `trx_{event_type}_mean`",
        f"min(lowest) {type_filter} AS `trx_{event_type}_min`",
        f"sum(total) {type_filter} AS `trx_{event_type}_sum`",
        f"max(highest) {type_filter} AS `trx_{event_type}_max`",
        f"sum(amounts) {type_filter} AS `trx_{event_type}_count`",
        f"sum(amounts) {type_filter} / sum(rows) AS `trx_{event_type}_sh`",
    ]


def code_diversity(transactions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the exact distinct count of each transaction code per client and cutoff.

    Rows of non-skewed clients are shuffled once and aggregated with ``collect_set``. Rows of skewed
    clients are deduplicated map-side, so only their distinct values are shuffled, across all tasks.
    """
    names = [f"trx_{field}_nunique" for field in CODE_FIELDS]

    def aggregate_non_skewed(events: DataFrame) -> DataFrame:
        count_exprs = [
            f"bigint(size(collect_set({field}) {{visible}}))" for field in CODE_FIELDS
        ]
        return aggregate_at_cutoffs(events, dict(zip(names, count_exprs)), cutoffs)

    def aggregate_skewed(events: DataFrame) -> DataFrame:
        values = events.select(
            *CLIENT_KEYS, "event_time", posexplode(array(*CODE_FIELDS))
        )
        first_seen = values.groupBy(*CLIENT_KEYS, "pos", "col").agg(
            expr("min(event_time) AS first")
        )
        count_exprs = [
            expr(f"count(col) FILTER (WHERE pos = {position}) AS {name}")
            for position, name in enumerate(names)
        ]
        return (
            expand_cutoffs(first_seen, "first", cutoffs)
            .groupBy(SNAPSHOT_KEYS)
            .agg(*count_exprs)
        )

    return transform_with_skew_split(
        as_of(transactions, cutoffs[-1]),
        CLIENT_KEYS,
        aggregate_non_skewed,
        aggregate_skewed,
    )
