"""Mergeable partial aggregates ("totals") from which a snapshot's event features are derived.

Merging the totals of two sets of events, in any order, gives the totals of their union. Incremental
jobs can therefore add a month or late-arriving events to stored totals without rescanning the logs.

Each row holds one ``item`` of one ``part`` of a snapshot and populates a subset of the measures:

=================  ==========================  ====================================================
part               item                        measures
=================  ==========================  ====================================================
type               configured type, or null    rows, amounts, total, lowest, highest, last_time
trx_days/geo_days  month                       days, a bitmask of active days
cell               coarse cell                 tally of pings with a fine cell, last_time
dialog             null                        tally, last_time
window_<name>      time offset, or null        tally of the transactions in the window, last_time
=================  ==========================  ====================================================

A late-arriving transaction can move the anchor of the trailing windows, but only forwards and
within the cutoff day. The few transactions that could then expire from a window are counted per
timestamp; all others are aggregated into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    make_dt_interval,
    try_element_at,
)

from propensa.columns import CLIENT_KEYS, SNAPSHOT_KEYS
from propensa.functions.calendar import days_since, timestamp_ntz_lit
from propensa.operators.geo import monthly_cell_partials
from propensa.operators.skew import shuffle_partition_count
from propensa.operators.snapshots import (
    as_of,
    expand_cutoffs,
    known_clients,
    with_event_month,
)
from propensa.operators.transaction_features import (
    Anchors,
    anchor_column,
    monthly_partials,
    type_features,
)
from propensa.settings import Settings
from propensa.sources.extracts import Extracts
from propensa.sources.files import input_bytes

# Measure name -> (SQL type, aggregate function used to merge it).
_MEASURES = {
    "rows": ("bigint", "sum"),
    "amounts": ("bigint", "sum"),
    "total": ("double", "sum"),
    "lowest": ("double", "min"),
    "highest": ("double", "max"),
    "tally": ("bigint", "sum"),
    "days": ("bigint", "bit_or"),
    "last_time": ("timestamp_ntz", "max"),
}
_MONTH = "unix_date(event_month)"
_DAYS_PART = "if(part = 'type', 'trx_days', 'geo_days')"
# Item with the highest tally; ties go to the smallest. A struct key would force a sort of all totals.
_TOP_ITEM = f"max_by(item, cast(tally AS decimal(17)) * {2**64} - item)"
# Approximate size of one event or totals row in Parquet.
_STORED_ROW_BYTES = 16


def event_totals(extracts: Extracts, settings: Settings) -> DataFrame:
    """Compute all non-window parts in one scan per log, including clients not in the roster."""
    last_cutoff = settings.last_cutoff
    type_measures = {name: name for name in _MEASURES if name != "tally"}
    by_type = monthly_partials(as_of(extracts.transactions, last_cutoff), {}, settings)
    transactions = _select_part(by_type, "type", "kind", **type_measures)
    by_cell = monthly_cell_partials(as_of(extracts.pings, last_cutoff))
    pings = _select_part(
        by_cell, "cell", "geohash_4", tally="cnt", days="days", last_time="last_time"
    )
    # A client's dialogs count towards any population whose roster includes that client.
    dialog_counts = (
        with_event_month(as_of(extracts.dialogs, last_cutoff))
        .groupBy("client_id", "event_month")
        .agg(expr("count(*) AS cnt"), expr("max(event_time) AS last_time"))
        .withColumn("population", explode(lit(list(extracts.populations))))
    )
    dialogs = _select_part(
        dialog_counts, "dialog", "NULL", tally="cnt", last_time="last_time"
    )
    # Expand to cutoffs after the shuffle, so extra cutoffs do not increase shuffle volume.
    partials = _split_active_days(
        _repartition_by_client(transactions.union(pings).union(dialogs))
    )
    return _aggregate_totals(expand_cutoffs(partials, "event_month", settings.cutoffs))


def window_totals(
    transactions: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    """Compute the trailing-window parts relative to the given anchors."""
    is_recent = in_longest_window("event_time", anchors, settings)
    recent = as_of(transactions, settings.last_cutoff).filter(is_recent)
    offset_micros = (
        "cast(event_time - cast(cutoff AS timestamp_ntz) AS decimal(18, 6)) * 1000000"
    )
    may_expire = "datediff(cutoff, to_date(event_time)) > window_days"
    window_events = (
        expand_cutoffs(
            recent.select(*CLIENT_KEYS, "event_time"), "event_time", settings.cutoffs
        )
        .select("*", explode(_window_days(settings)).alias("part", "window_days"))
        .filter(_within_window("event_time", anchors, settings))
        .withColumn("item", expr(f"if({may_expire}, bigint({offset_micros}), NULL)"))
    )
    measures = _measure_exprs(tally="1", last_time="event_time")
    return _aggregate_totals(
        window_events.selectExpr(*SNAPSHOT_KEYS, "part", "item", *measures)
    )


def in_longest_window(time_col: str, anchors: Anchors, settings: Settings) -> Column:
    """Return whether ``time_col`` is after the earliest start of any trailing window."""
    spans = (timedelta(days=days + 1) for _, days in settings.windows)
    start = min(
        (anchor - span for span in spans for anchor in anchors.values()), default=None
    )
    return lit(False) if start is None else col(time_col) > timestamp_ntz_lit(start)


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Union several totals tables and re-aggregate them into one."""
    return _aggregate_totals(
        _repartition_by_client(reduce(DataFrame.unionByName, totals))
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    agg_exprs = [
        expr(f"{agg_fn}({name}) AS {name}") for name, (_, agg_fn) in _MEASURES.items()
    ]
    return totals.groupBy(*SNAPSHOT_KEYS, "part", "item").agg(*agg_exprs)


def _repartition_by_client(totals: DataFrame) -> DataFrame:
    """Repartition and sort by client, scaling the partition count with the input file size.

    Feature aggregation then needs no further shuffle, and the long client IDs compress well on disk.
    """
    num_rows = input_bytes(totals) // _STORED_ROW_BYTES
    return totals.repartition(
        shuffle_partition_count(totals, num_rows), *CLIENT_KEYS
    ).sortWithinPartitions(CLIENT_KEYS)


def latest_transaction_times(totals: DataFrame, roster: DataFrame) -> Anchors:
    """Return the latest transaction time among roster clients, per population and cutoff."""
    max_time = expr("max(last_time) AS last_time")
    by_client = totals.filter("part = 'type'").groupBy(SNAPSHOT_KEYS).agg(max_time)
    by_cutoff = (
        known_clients(by_client, roster).groupBy("population", "cutoff").agg(max_time)
    )
    return {(population, cutoff): ts for population, cutoff, ts in by_cutoff.collect()}


def expired_window_totals(
    totals: DataFrame, old_anchors: Anchors, new_anchors: Anchors, settings: Settings
) -> DataFrame:
    """Return the totals of transactions that expire from a window when its anchor advances."""
    in_old, in_new = (
        _within_window("last_time", a, settings) for a in (old_anchors, new_anchors)
    )
    return totals.filter("startswith(part, 'window_') AND item IS NOT NULL").filter(
        in_old & ~in_new
    )


def features_from_totals(
    totals: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    """Compute each snapshot's dialog, location and transaction features from merged totals."""

    def for_part(agg_expr: str, part: str) -> str:
        return f"{agg_expr} FILTER (WHERE part = '{part}')"

    def build_window_features(name: str) -> list[str]:
        count_expr = for_part("sum(if(inside, tally, NULL))", f"window_{name}")
        return [
            f"{count_expr} AS trx_cnt_{name}",
            f"{count_expr} / sum(rows) AS trx_sh_{name}",
        ]

    features = [
        f"{for_part('sum(tally)', 'dialog')} AS dial_cnt",
        f"{for_part('max(last_time)', 'dialog')} AS dial_since_last",
        f"{for_part('sum(bit_count(days))', 'geo_days')} AS geo_nunique_dt",
        f"{for_part('sum(1)', 'cell')} AS geo_nunique",
        f"{for_part('sum(tally)', 'cell')} AS geo_cnt",
        f"{for_part(_TOP_ITEM, 'cell')} AS geo_top",
        f"datediff(cutoff, to_date({for_part('max(last_time)', 'cell')})) AS geo_since_last",
        "sum(rows) AS trx_cnt",
        f"{for_part('max(last_time)', 'type')} AS trx_since_last",
        f"{for_part('sum(bit_count(days))', 'trx_days')} AS trx_nunique_dt",
        *[
            feature
            for name, _ in settings.windows
            for feature in build_window_features(name)
        ],
        "try_divide(sum(total), sum(amounts)) AS trx_amount_mean",
        *[
            feature
            for event_type in settings.event_types
            for feature in type_features(event_type)
        ],
    ]
    helper_cols = {
        "kind": expr("if(part = 'type', item, NULL)"),
        "inside": _within_window("last_time", anchors, settings),
    }
    wide_df = (
        totals.withColumns(helper_cols).groupBy(SNAPSHOT_KEYS).agg(*map(expr, features))
    )
    return wide_df.withColumns(
        {c: days_since(c) for c in ("dial_since_last", "trx_since_last")}
    )


def distinct_cutoffs(totals: DataFrame) -> Sequence[date]:
    return sorted(totals.agg(collect_set("cutoff")).first()[0])


def _window_days(settings: Settings) -> Column:
    """Build a map column from each window's part name to its maximum event age in whole days."""
    entries = ", ".join(f"'window_{name}', {days}" for name, days in settings.windows)
    return expr(f"cast(map({entries}) AS map<string, int>)")


def _within_window(time_col: str, anchors: Anchors, settings: Settings) -> Column:
    days = try_element_at(_window_days(settings), col("part"))
    return col(time_col) > anchor_column(anchors) - make_dt_interval(days + 1)


def _measure_exprs(**measures: str) -> list[str]:
    return [
        f"cast({measures.get(name, 'NULL')} AS {sql_type}) AS {name}"
        for name, (sql_type, _) in _MEASURES.items()
    ]


def _select_part(
    partials: DataFrame, name: str, item_expr: str, **measures: str
) -> DataFrame:
    key_exprs = f"'{name}' AS part", f"bigint({item_expr}) AS item"
    return partials.selectExpr(
        *CLIENT_KEYS, "event_month", *key_exprs, *_measure_exprs(**measures)
    )


def _split_active_days(partials: DataFrame) -> DataFrame:
    """Split the active-day bitmasks, carried on type and cell rows so far, into separate rows."""
    measures = _measure_exprs(**{name: name for name in _MEASURES if name != "days"})
    day_exprs = (
        f"{_DAYS_PART} AS part",
        f"bigint({_MONTH}) AS item",
        *_measure_exprs(days="days"),
    )
    base_row, days_row = (
        f"struct({', '.join(row)})" for row in (("part", "item", *measures), day_exprs)
    )
    rows_expr = f"if(days IS NULL, array({base_row}), array({base_row}, {days_row}))"
    return partials.selectExpr(*CLIENT_KEYS, "event_month", f"inline({rows_expr})")
