"""Pairwise rank correlations between many columns with missing values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from propensa.operators.ordering import with_preceding_sums
from propensa.operators.skew import LookupTable, count_rows_by_key, max_rows_per_task
from propensa.sources.workspace import checkpoint

_VALUE_KEY = ["pos", "value"]


def with_mean_ranks(values: DataFrame) -> DataFrame:
    """Add the exact ``rank`` of each non-null ``value`` within its ``pos``, averaging tied ranks.

    Only distinct values are sorted. Skewed values are salted when the ranks are joined back.
    """
    non_null = values.filter("value IS NOT NULL")
    counts = checkpoint(count_rows_by_key(non_null, _VALUE_KEY))
    cumulative = with_preceding_sums(counts, ["pos"], ["value"], {"below": "busy_rows"})
    ranks = LookupTable(
        cumulative.selectExpr(*_VALUE_KEY, "below + (busy_rows + 1) / 2 AS rank"),
        _VALUE_KEY,
    )
    hot_keys = LookupTable(
        counts.filter(f"busy_rows > {max_rows_per_task(values)}"), _VALUE_KEY
    )
    return ranks.join(non_null, busy=hot_keys)


def rank_correlations(values: DataFrame) -> DataFrame:
    """Compute ``row_count`` and rank ``correlation`` per pair ``pos_a < pos_b`` with common rows.

    ``values`` has one ``value`` per ``row`` and column ``pos``. Each column is ranked once over all
    its values, and each pair is correlated over its pairwise-complete rows. The correlation is null
    if either column is constant on those rows. Rows are never exploded into pairs: tasks reduce
    each batch to per-pair moments, which Spark then merges.
    """
    agg_exprs = expr("collect_list(pos) AS positions"), expr(
        "collect_list(rank) AS ranks"
    )
    moments = _pair_moments(
        with_mean_ranks(values).groupBy("row").agg(*agg_exprs).drop("row")
    )
    pair_window = Window.partitionBy("pos_a", "pos_b")
    for side in "ab":
        mean = F.sum(expr(f"n * mean_{side}")).over(pair_window) / F.sum("n").over(
            pair_window
        )
        moments = moments.withColumn(f"off_{side}", col(f"mean_{side}") - mean)
    sum_squares_product = (
        "sum(squares_a + n * off_a * off_a) * sum(squares_b + n * off_b * off_b)"
    )
    pearson = (
        f"try_divide(sum(products + n * off_a * off_b), sqrt({sum_squares_product}))"
    )
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return moments.groupBy("pos_a", "pos_b").agg(
        expr("sum(n) AS row_count"),
        expr(
            f"if({has_variance}, greatest(least({pearson}, 1), -1), NULL) AS correlation"
        ),
    )


def _pair_moments(df: DataFrame) -> DataFrame:
    """Compute range, mean and centred sums per batch and pair, over its ``n`` complete rows."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, col_indices = np.unique(
                batch["positions"].flatten(), return_inverse=True
            )
            row_indices = np.arange(len(batch)).repeat(batch["ranks"].value_lengths())
            ranks = np.full((len(batch), len(positions)), np.nan)
            ranks[row_indices, col_indices] = batch["ranks"].flatten()
            present = ~np.isnan(ranks)
            filled = np.nan_to_num(ranks)
            counts = np.float64(present.T) @ np.float64(present)
            # Entry [i, j] describes column ``j`` over the rows where column ``i`` is also non-null.
            mean = np.float64(present.T) @ filled / counts.clip(1)
            low, high, squares, products = np.empty((4, *counts.shape))
            for i, row_mask in enumerate(present.T):
                subset = ranks[row_mask]
                low[i], high[i] = np.fmin.reduce(subset), np.fmax.reduce(subset)
                centred = np.where(present[row_mask], subset - mean[i], 0)
                squares[i] = np.einsum("ij,ij->j", centred, centred)
                products[i] = subset[:, i] @ centred - mean[:, i] * centred.sum(axis=0)

            a, b = np.nonzero(np.triu(counts, 1))
            columns = {
                "pos_a": positions[a],
                "pos_b": positions[b],
                "n": np.int64(counts[a, b]),
            }
            for name, stat in {
                "low": low,
                "high": high,
                "mean": mean,
                "squares": squares,
            }.items():
                columns |= {f"{name}_a": stat[b, a], f"{name}_b": stat[a, b]}
            yield pa.record_batch(columns | {"products": products[a, b]})

    stat_fields = [
        f"{name}_a double, {name}_b double"
        for name in ("low", "high", "mean", "squares")
    ]
    schema = f"pos_a int, pos_b int, n long, {', '.join(stat_fields)}, products double"
    return df.mapInArrow(reduce_batches, schema)
