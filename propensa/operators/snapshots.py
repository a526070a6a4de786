"""Point-in-time client snapshots at the end of a cutoff day, with optional next-month labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    datediff,
    equal_null,
    expr,
    inline,
    posexplode,
    when,
)

from propensa.columns import CLIENT_KEYS, SNAPSHOT_KEYS, TARGETS
from propensa.functions.calendar import (
    event_date,
    month_end,
    next_month_end,
    previous_month_end,
    is_on_or_before_day,
)
from propensa.functions.flags import has_labels, label_vector
from propensa.functions.keys import client_fold, in_holdout, snapshot_id
from propensa.operators.membership import semi_join_events
from propensa.settings import Settings
from propensa.sources.bucketed import is_colocated
from propensa.sources.tables import create_literal_df


def known_clients(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Filter a per-client summary to clients listed in ``roster`` under the same population."""
    return summary.join(roster, CLIENT_KEYS, "left_semi")


def filter_known_events(
    events: DataFrame, roster: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Filter raw events to clients listed in ``roster`` under the same population."""
    return semi_join_events(events, roster, CLIENT_KEYS, row_counts)


def as_of(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the events on or before the cutoff date."""
    return events.filter(is_on_or_before_day("event_time", cutoff))


def with_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Replicate each row once per cutoff."""
    literals = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    return df.selectExpr("*", f"explode(array({literals})) AS cutoff")


def expand_cutoffs(df: DataFrame, time_col: str, cutoffs: Sequence[date]) -> DataFrame:
    """Replicate each row for every cutoff on or after the date of ``time_col``."""
    return with_cutoffs(df, cutoffs).filter(
        datediff("cutoff", event_date(time_col)) >= 0
    )


def expand_partials_to_cutoffs(
    partials: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Colocate monthly partial aggregates by client and replicate them for each applicable cutoff.

    Replication happens after the shuffle, so extra cutoffs add no shuffle volume, and later
    groupings that include the client need no further shuffle. ``days`` is a bitmask of the active
    days in ``event_month``. Partials can overlap, so ``new_days`` counts each day only once.
    """
    preceding_window = (
        Window.partitionBy(*CLIENT_KEYS, "event_month")
        .orderBy("days")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    colocated = (
        (partials if is_colocated(partials) else partials.repartition(*CLIENT_KEYS))
        .withColumn("counted_days", bit_or("days").over(preceding_window))
        .withColumn("new_days", expr("bit_count(days & ~coalesce(counted_days, 0))"))
    )
    return expand_cutoffs(colocated, "event_month", cutoffs)


def aggregate_at_cutoffs(
    events: DataFrame,
    aggregates: Mapping[str, str],
    cutoffs: Sequence[date],
    keys: Sequence[str] = CLIENT_KEYS,
) -> DataFrame:
    """Compute named SQL aggregates per client as of each cutoff by which it has events.

    A ``{visible}`` placeholder after an aggregate call restricts it to events on or before the
    cutoff. All cutoffs are aggregated in one row per client, so events are not replicated. Also
    supports streaming DataFrames.
    """
    structs = []
    for cutoff in cutoffs:
        cutoff_filter = (
            f"FILTER (WHERE event_time < TIMESTAMP_NTZ '{cutoff + timedelta(days=1)}')"
        )
        fields = [
            f"{template.format(visible=cutoff_filter)} AS {name}"
            for name, template in aggregates.items()
        ]
        structs.append(f"struct(DATE '{cutoff}' AS cutoff, {', '.join(fields)})")
    return (
        as_of(events, cutoffs[-1])
        .groupBy(*keys)
        .agg(
            expr("min(event_time) AS first"),
            expr(f"array({', '.join(structs)}) AS cutoffs"),
        )
        .select(*keys, "first", inline("cutoffs"))
        .filter("to_date(first) <= cutoff")
        .drop("first")
    )


def event_counts(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute each client's ``event_count`` and ``last_time`` as of each cutoff."""
    aggregates = {
        "event_count": "count(*) {visible}",
        "last_time": "max(event_time) {visible}",
    }
    return aggregate_at_cutoffs(events, aggregates, cutoffs)


def next_month_labels(panel: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the target flags for the month after each cutoff, keyed by that cutoff."""
    labels = panel.withColumn("cutoff", previous_month_end("mon"))
    return labels.filter(col("cutoff").isin(list(cutoffs))).select(
        *SNAPSHOT_KEYS, *TARGETS
    )


def attach_labels(
    snapshots: DataFrame, panel: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Join next month's labels to each snapshot, leaving nulls where that month is missing."""
    return snapshots.join(next_month_labels(panel, cutoffs), SNAPSHOT_KEYS, "left")


def snapshot_groups(settings: Settings) -> list[tuple[str, date, bool]]:
    """Return a ``(population, cutoff, labelled)`` tuple for each snapshot group.

    Train clients provide labelled snapshots at every cutoff, and test clients usually at all but
    the last. Each test client is scored at the cutoff matching its last month of flags.
    """
    labelled_test_cutoffs = (
        settings.cutoffs if settings.test_teaches_last else settings.cutoffs[:-1]
    )
    return [
        *[("train", cutoff, True) for cutoff in settings.cutoffs],
        *[("test", cutoff, True) for cutoff in labelled_test_cutoffs],
        *[("test", cutoff, False) for cutoff in settings.cutoffs],
    ]


def snapshot_candidates(panel: DataFrame, settings: Settings) -> DataFrame:
    """Build the candidate snapshots in :func:`snapshot_groups`, with labels and ``has_history``."""
    groups = ", ".join(
        f"('{population}', DATE '{cutoff}', {labelled})"
        for population, cutoff, labelled in snapshot_groups(settings)
    )
    return (
        with_cutoffs(panel, settings.cutoffs)
        .withColumn("label_mon", next_month_end("cutoff"))
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            expr("bool_or(mon <= cutoff) AS has_history"),
            expr("max(mon) AS last_mon"),
            *[
                expr(f"max({flag}) FILTER (WHERE mon = label_mon) AS {flag}")
                for flag in TARGETS
            ],
        )
        .withColumn("labelled", has_labels())
        .filter(
            f"(labelled OR last_mon = cutoff) AND (population, cutoff, labelled) IN ({groups})"
        )
        .select(*SNAPSHOT_KEYS, "labelled", "has_history", *TARGETS)
    )


def tabular_snapshots(panel: DataFrame, settings: Settings) -> DataFrame:
    """Build the snapshots for the final models, which train on holdout clients only."""
    candidates = snapshot_candidates(panel, settings).filter("has_history")
    return (
        candidates.withColumn(
            "fold", when(col("labelled"), client_fold(settings.holdout))
        )
        .filter("NOT labelled OR fold IS NOT NULL")
        .select(snapshot_id().alias("id"), *SNAPSHOT_KEYS, "labelled", "fold", *TARGETS)
    )


def sequence_split(is_labelled: Column, holdout: Sequence[str]) -> Column:
    """Assign the split: 'test' if unlabelled, 'val' if labelled and in holdout, else 'train'."""
    return (
        when(~is_labelled, "test").when(in_holdout(holdout), "val").otherwise("train")
    )


def sequence_snapshots(
    panel: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Build the sequence model's snapshots: candidates with a transaction by their cutoff."""
    return (
        snapshot_candidates(panel, settings)
        .join(event_counts(transactions, settings.cutoffs), SNAPSHOT_KEYS)
        .withColumn("id", snapshot_id())
        .select(
            "id",
            *SNAPSHOT_KEYS,
            "labelled",
            sequence_split(col("labelled"), settings.holdout).alias("split"),
            label_vector().alias("target"),
            "event_count",
            expr(f"least(event_count, {settings.sequence_length}) AS kept_count"),
        )
    )


def group_sizes(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``client_count`` for each of the :func:`snapshot_groups`, or 0 if it is empty."""
    schema = "population string, cutoff date, labelled boolean"
    groups = create_literal_df(
        snapshots.sparkSession, snapshot_groups(settings), schema
    )
    counts = snapshots.groupBy(groups.columns).agg(count("*").alias("client_count"))
    return groups.join(counts, groups.columns, "left").fillna({"client_count": 0})


def last_months(flags: DataFrame) -> DataFrame:
    """Return each client's latest month of flags as ``last_mon``."""
    return flags.groupBy(CLIENT_KEYS).agg(expr("max(mon) AS last_mon"))


def scoring_snapshots(snapshots: DataFrame, flags: DataFrame) -> DataFrame:
    """Select the snapshots to score: test clients at their latest month of flags."""
    scoring_keys = last_months(flags.filter("population = 'test'")).withColumnRenamed(
        "last_mon", "cutoff"
    )
    return snapshots.join(scoring_keys, SNAPSHOT_KEYS, "left_semi")


def with_group_size(clients: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the row count per value of ``group_col``, such as a fold or month, as ``output_col``.

    A window would process each group in a single task. There is only one count per fold or month,
    so the counts are broadcast instead.
    """
    counts = clients.groupBy(col(group_col).alias("sized_group")).agg(
        count("*").alias(output_col)
    )
    join_condition = equal_null(group_col, "sized_group")
    return clients.join(broadcast(counts), join_condition).drop("sized_group")


def month_ordinals(flags: DataFrame) -> DataFrame:
    """Return the distinct flag months with a 1-based chronological ``month_number``."""
    months = (
        flags.select("mon")
        .distinct()
        .selectExpr("sort_array(collect_list(mon)) AS months")
    )
    numbered = months.select(posexplode("months"))
    return numbered.selectExpr("pos + 1 AS month_number", "col AS mon")


def with_event_month(events: DataFrame) -> DataFrame:
    return events.withColumn("event_month", month_end("event_time"))
