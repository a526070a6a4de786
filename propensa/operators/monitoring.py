"""Feature drift and probability calibration metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from propensa.functions.numeric import share
from propensa.operators.categories import field_name
from propensa.operators.ordering import rank_rows
from propensa.operators.quantiles import exact_edges
from propensa.sources.tables import create_literal_df
from propensa.sources.workspace import checkpoint

# Lower bound on a bin's share, so that empty bins do not make the PSI infinite.
_MIN_SHARE = 1e-4


def stability_index(
    values: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    is_baseline: Column,
    quantiles: int = 10,
) -> DataFrame:
    """Compute the population stability index (``psi``) per ``field`` and group against a baseline.

    Each row of ``values`` holds one ``value`` of the field at index ``pos``. Bin edges are the
    quantiles of the group matching ``is_baseline``. The baseline minimum and nulls each get their
    own bin, so drift is detected even in a field that is mostly zero or missing.
    """
    counts = values.groupBy(*group_cols, "pos", "value").agg(
        expr("count(*) AS row_count")
    )
    counts = checkpoint(counts.select("*", field_name(fields)))
    edges = exact_edges(counts.filter(is_baseline), quantiles)
    cut_points = [(field, edges.get(field, [])[:-1]) for field in fields]
    cut_points = create_literal_df(
        values.sparkSession, cut_points, "field string, cuts array<double>"
    )

    bin_expr = "if(value IS NULL, 0, 1 + size(filter(cuts, cut -> cut < value)))"
    shares = [
        f"sum(if(bin = {k}, row_count, 0)) / sum(row_count)"
        for k in range(quantiles + 2)
    ]
    distributions = checkpoint(
        counts.join(broadcast(cut_points), "field")
        .withColumn("bin", expr(bin_expr))
        .groupBy("field", *group_cols)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr(f"array({', '.join(shares)}) AS shares"),
        )
        .withColumn(
            "floored", expr(f"transform(shares, p -> greatest(p, {_MIN_SHARE}D))")
        )
    )
    expected = distributions.filter(is_baseline).selectExpr(
        "field", "floored AS expected"
    )
    psi_terms = "zip_with(floored, expected, (p, q) -> (p - q) * ln(p / q))"
    return distributions.join(expected, "field").selectExpr(
        "field",
        *group_cols,
        "row_count",
        "shares[0] AS missing_share",
        f"aggregate({psi_terms}, 0D, (a, b) -> a + b) AS psi",
    )


def lift_table(predictions: DataFrame, score_col: str, bands: int = 10) -> DataFrame:
    """Build a lift table per ``target``, with clients in equal-sized bands by descending score.

    Each band reports its predicted and actual purchase rates, its ``lift`` over the overall rate,
    and the cumulative share of buyers ``captured`` up to and including that band.
    """
    ranked = rank_rows(predictions, ["target"], [desc(score_col), "client_id"], "place")
    window = Window.partitionBy("target")
    total_buyers = F.sum("buyers").over(window)
    total_clients = F.sum("clients").over(window)
    return (
        ranked.groupBy(
            "target", expr(f"int((place - 1) * {bands} div group_rows) + 1 AS band")
        )
        .agg(
            expr("count(*) AS clients"),
            expr("sum(label) AS buyers"),
            expr(f"avg({score_col}) AS predicted_rate"),
            expr("avg(label) AS actual_rate"),
        )
        .withColumn("lift", share("actual_rate", total_buyers / total_clients))
        .withColumn(
            "captured",
            share(F.sum("buyers").over(window.orderBy("band")), total_buyers),
        )
    )
