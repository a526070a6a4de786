"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of distinct values.

Each input partition produces a sketch, and a very large table has too many for one task to merge.
Merging therefore runs in two stages: within a fixed number of shards, then across shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from propensa.columns import PRODUCTS, TARGETS
from propensa.operators.auc import unpivot_targets, fill_missing_groups, roc_auc
from propensa.operators.categories import field_name, top_values, value_counts
from propensa.sources.tables import create_literal_df
from propensa.sources.workspace import checkpoint

_SKETCH_SHARDS = 256
# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# Each shard's sketch has a relative rank error of at most 1 / 5000, and summarizing the shard as
# 2000 evenly spaced quantiles adds at most 1 / 4000.
_QUANTILE_ACCURACY = 5000
_POINTS_PER_SHARD = 2000
# A frequent-items sketch with this many counters has a count error below rows / 4000.
_TRACKED_VALUES = 12_000
# Number of quantiles per class used to estimate AUC.
_AUC_POINTS = 1000


def field_cardinalities(
    events: DataFrame, fields: Sequence[str], populations: Sequence[str]
) -> DataFrame:
    """Compute non-null, null and approximate distinct counts by field, per population and 'all'."""
    estimates = (
        _sketch_fields(
            events, ["population"], fields, f"hll_sketch_agg({{0}}, {_HLL_BITS})"
        )
        .withColumn("population", expr("explode(array(population, 'all'))"))
        .groupBy("population", "field")
        .agg(
            expr("sum(n) AS value_count"),
            expr("sum(rows - n) AS null_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )
    group_keys = [
        (population, field) for population in (*populations, "all") for field in fields
    ]
    groups = create_literal_df(
        events.sparkSession, group_keys, "population string, field string"
    )
    return groups.join(estimates, ["population", "field"], "left").fillna(0)


def monthly_reach(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count events and distinct clients per group and ``event_month``.

    Event counts are exact; the monthly and cumulative client counts are approximate.
    """
    window = Window.partitionBy(*group_cols).orderBy("event_month")
    return (
        _group_by_shard(events, [*group_cols, "event_month"])
        .agg(
            expr("count(*) AS rows"),
            hll_sketch_agg("client_id", _HLL_BITS).alias("ids"),
        )
        .groupBy(*group_cols, "event_month")
        .agg(expr("sum(rows) AS event_count"), expr("hll_union_agg(ids) AS ids"))
        .withColumn("active_clients", hll_sketch_estimate("ids"))
        .withColumn(
            "clients_to_date", hll_sketch_estimate(hll_union_agg("ids").over(window))
        )
        .drop("ids")
    )


def estimated_edges(df: DataFrame, fields: Sequence[str], quantiles: int) -> DataFrame:
    """Estimate each quantile ``edge`` k per non-empty field, with its non-null count ``n``.

    The first and last edges are the exact minimum and maximum.
    """
    values = df.select(posexplode(array(*fields))).selectExpr(
        "pos", "double(col) AS value"
    )
    edge_expr = f"CASE k WHEN 0 THEN lowest WHEN {quantiles} THEN highest ELSE estimate END AS edge"
    return (
        _estimated_quantiles(
            values, ["pos"], [k / quantiles for k in range(quantiles + 1)]
        )
        .selectExpr("*", "posexplode(quantiles) AS (k, estimate)")
        .select(field_name(fields), "k", "n", expr(edge_expr))
    )


def estimated_top_values(df: DataFrame, fields: Sequence[str], keep: int) -> DataFrame:
    """Estimate each field's top ``keep`` values and their counts, with its non-null count ``n``.

    The sketch reports only heavy hitters. Fields too uniformly distributed to yield ``keep`` of
    them fall back to exact counts in a second pass.
    """
    sketch_template = f"approx_top_k_accumulate({{0}}, {_TRACKED_VALUES}) FILTER (WHERE {{0}} IS NOT NULL)"
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_VALUES}), {keep}) AS top"
    sketches = _sketch_fields(df, [], fields, sketch_template).filter("n > 0")
    estimates = checkpoint(
        sketches.groupBy("field").agg(expr("sum(n) AS n"), expr(top_k))
    )
    counts = estimates.selectExpr("field", "inline(top) AS (value, row_count)")

    is_incomplete = (
        f"array_size(top) < {keep} AND aggregate(top.count, 0L, (a, b) -> a + b) < n"
    )
    if fallback_fields := [
        row.field for row in estimates.filter(is_incomplete).select("field").collect()
    ]:
        counts = counts.filter(~col("field").isin(fallback_fields)).unionByName(
            value_counts(df, fallback_fields)
        )
    return (
        top_values(counts, keep)
        .join(estimates.select("field", "n"), "field")
        .selectExpr("field", "rank", "n", "value", "row_count AS estimated_count")
    )


def estimated_auc(labelled: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per ``target`` with an error below 0.002, along with exact class counts.

    Each class is summarized by evenly spaced quantiles, whose AUC is computed exactly. For any
    score distribution, the error per class is at most half the spacing plus the rank error.
    """
    values = unpivot_targets(labelled, [], value=score_cols, label=TARGETS)
    class_quantiles = checkpoint(
        _estimated_quantiles(values, ["target", "label"], _midpoints(_AUC_POINTS))
    )
    points = class_quantiles.selectExpr(
        "target", "label", "explode(quantiles) AS score"
    )
    class_counts = class_quantiles.groupBy("target").agg(
        expr("sum(n * label) AS positives"), expr("sum(n * (1 - label)) AS negatives")
    )
    aucs = class_counts.join(
        roc_auc(points, ["target"]).select("target", "auc"), "target"
    )
    return fill_missing_groups(aucs, [(product,) for product in PRODUCTS], "target int")


def _group_by_shard(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % _SKETCH_SHARDS).groupBy(
        *group_cols, "lane"
    )


def _sketch_fields(
    df: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    sketch_template: str,
) -> DataFrame:
    """Compute ``rows``, the non-null count ``n`` and a ``sketch`` per group, shard and ``field``.

    ``sketch_template`` is a SQL aggregate with ``{0}`` as a placeholder for the field name.
    """
    field_structs = ", ".join(
        f"struct('{field}' AS field, count({field}) AS n, {sketch_template.format(field)} AS sketch)"
        for field in fields
    )
    return (
        _group_by_shard(df, group_cols)
        .agg(expr("count(*) AS rows"), expr(f"array({field_structs}) AS fields"))
        .select(*group_cols, "rows", inline("fields"))
    )


def _estimated_quantiles(
    values: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate the ``quantiles`` of ``value`` per group, ignoring nulls.

    Also returns the exact count ``n``, minimum ``lowest`` and maximum ``highest``.
    """
    points = percentile_approx(
        "value",
        _double_array_literal(_midpoints(_POINTS_PER_SHARD)),
        _QUANTILE_ACCURACY,
    )
    shard_stats = _group_by_shard(values.filter("value IS NOT NULL"), group_cols).agg(
        expr("count(*) AS rows"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        points.alias("points"),
    )
    return (
        shard_stats.selectExpr(
            *group_cols, "rows", "lowest", "highest", "explode(points) AS point"
        )
        .groupBy(*group_cols)
        .agg(
            expr(f"sum(rows) div {_POINTS_PER_SHARD} AS n"),
            expr("min(lowest) AS lowest"),
            expr("max(highest) AS highest"),
            percentile(
                "point", _double_array_literal(probabilities), col("rows")
            ).alias("quantiles"),
        )
    )


def _midpoints(num_points: int) -> list[float]:
    return [(i + 0.5) / num_points for i in range(num_points)]


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal as one SQL expression, since ``lit`` makes a JVM call per element."""
    return expr(f"array({', '.join(f'{value}D' for value in values)})")
