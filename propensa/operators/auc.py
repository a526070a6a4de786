"""Exact ROC AUC for many groups at once, without sorting any group in a single task.

AUC is derived from the positives' rank sum. Tied scores are aggregated first, ranks are computed
within fine magnitude buckets, and two passes over bucket totals offset them to global ranks. A
double has a 52-bit mantissa, so no bucket exceeds 2 ** 21 distinct scores, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from propensa.columns import PRODUCTS, TARGETS
from propensa.functions.numeric import magnitude_bucket
from propensa.sources.tables import create_literal_df

# Buckets per doubling of the score.
_FINE, _COARSE = 2**31, 2**10


def unpivot_targets(
    df: DataFrame, keys: Sequence[str], **columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``target``; each keyword lists a column per product."""
    product_fields = [
        ", ".join(
            [f"{product} AS target", *(f"{a} AS {b}" for a, b in zip(sources, columns))]
        )
        for product, *sources in zip(PRODUCTS, *columns.values(), strict=True)
    ]
    structs = ", ".join(f"struct({fields})" for fields in product_fields)
    return df.selectExpr(*keys, f"inline(array({structs}))")


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` of a score against ``label`` per group.

    Ties count as half, null scores are skipped, and a single-class group has a null AUC.
    """
    return roc_auc_per_target(scored, by, score, ["label"], position="label").drop(
        "label"
    )


def roc_auc_per_target(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "score",
    labels: Sequence[str] = TARGETS,
    position: str = "target",
) -> DataFrame:
    """Compute :func:`roc_auc` of one score against several labels, ranking the scores only once."""
    runs = (
        scored.filter(isnotnull(score))
        .groupBy(*by, score)
        .agg(
            expr("count(*) AS rows"),
            *[expr(f"sum({name}) AS {name}") for name in labels],
        )
        .withColumn("fine", magnitude_bucket(score, _FINE))
        .withColumns({f"{name}_ranks": expr(f"{name} * (rows / 2)") for name in labels})
    )
    fine_runs = _join_runs(runs, [*by, "fine"], score, labels)
    fine_runs = fine_runs.withColumn("coarse", magnitude_bucket("fine", _COARSE))
    rank_sums = _join_runs(
        _join_runs(fine_runs, [*by, "coarse"], "fine", labels), by, "coarse", labels
    )
    structs = ", ".join(
        f"struct({index} AS {position}, {name} AS positives, rows - {name} AS negatives,"
        f" try_divide({name}_ranks - {name} * ({name} / 2),"
        f" double({name}) * (rows - {name})) AS auc)"
        for index, name in enumerate(labels, start=1)
    )
    return rank_sums.selectExpr(*by, f"inline(array({structs}))")


def _join_runs(
    runs: DataFrame, keys: Sequence[str], order: str, labels: Sequence[str]
) -> DataFrame:
    """Merge sorted score runs into one per key, offsetting ranks by the preceding row count."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    agg_exprs = [f"sum({name}) AS {name}" for name in ("rows", *labels)] + [
        f"sum({name}_ranks + double({name}) * (rows_through - rows)) AS {name}_ranks"
        for name in labels
    ]
    cumulative = runs.withColumn("rows_through", F.sum("rows").over(window))
    return cumulative.groupBy(*keys).agg(*map(expr, agg_exprs))


def fill_missing_groups(
    aucs: DataFrame, cells: Sequence[Sequence], schema: str
) -> DataFrame:
    """Return one AUC row per group in ``cells``, with zero counts for groups that had no rows."""
    grid = create_literal_df(aucs.sparkSession, cells, schema)
    keys = [name for name in grid.columns if name in aucs.columns]
    return grid.join(aucs, keys, "left").fillna(0, ["positives", "negatives"])


def fold_auc_table(
    scored: DataFrame, folds: Sequence[int], score: str = "score"
) -> DataFrame:
    """Compute AUC per ``fold`` and ``target``, with 'all' rows for per-target and macro averages.

    Averages skip null AUCs. Each fold is weighted by the inverse of its target's fold count, so
    the rollup's grand total is the mean of the per-target means.
    """
    cells = [(fold, product) for fold in folds for product in PRODUCTS]
    aucs = fill_missing_groups(
        roc_auc(scored, ["fold", "target"], score), cells, "fold int, target int"
    )
    return (
        aucs.withColumn("folds", count("auc").over(Window.partitionBy("target")))
        .withColumn("weight", expr("if(auc IS NULL, NULL, 1 / folds)"))
        .rollup("target", "fold")
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr("sum(auc * weight) / sum(weight) AS auc"),
        )
        .selectExpr(
            *[f"coalesce(string({key}), 'all') AS {key}" for key in ("fold", "target")],
            "positives",
            "negatives",
            "auc",
        )
    )


def multilabel_auc(
    scored: DataFrame,
    by: Sequence[str],
    scores: Sequence[str],
    labels: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute ``row_count``, each product's ``auc_<k>`` and their mean ``macro_auc`` per group."""
    aucs = roc_auc(
        unpivot_targets(scored, by, score=scores, label=labels), [*by, "target"]
    )
    return aucs.groupBy(*by).agg(
        expr("max(positives + negatives) AS row_count"),
        *[expr(f"max(auc) FILTER (WHERE target = {k}) AS auc_{k}") for k in PRODUCTS],
        expr("avg(auc) AS macro_auc"),
    )
