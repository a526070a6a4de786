"""Ranking and running sums for groups too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from propensa.sources.workspace import checkpoint


def with_range_slices(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similar-sized slices and add the partition ID as ``slice``.

    Range boundaries vary between runs, so the result is checkpointed to fix them for all readers.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``group_rows``.

    Intended for a few large groups. Rows are numbered within their slice, then offset by the
    group's row count in the preceding slices.
    """
    sliced = with_range_slices(df, [*group_cols, *order_cols])
    window = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(*group_cols, "slice")
        .count()
        .withColumn(
            "rows_before", F.sum("count").over(window.orderBy("slice")) - col("count")
        )
        .withColumn("group_rows", F.sum("count").over(window))
    )
    local_rank = row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    )
    # Safe to broadcast: the offsets have at most (groups + partitions) rows.
    return (
        sliced.join(broadcast(offsets), [*group_cols, "slice"])
        .withColumn(rank_col, col("rows_before") + local_rank)
        .select(*df.columns, rank_col, "group_rows")
    )


def with_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running sum of each named SQL expression, excluding the current row.

    Supports any number and size of groups, including null keys. The order of tied rows is
    nondeterministic. Sums are computed within slices; only a slice's first group can start in an
    earlier slice, so each slice needs just one offset row.
    """
    # Break ties by input partition ID so that even duplicate rows spread across slices.
    sliced = with_range_slices(
        df.withColumn("tie", spark_partition_id()), [*group_cols, *order_cols, "tie"]
    )
    sliced = sliced.withColumn("group_key", struct(*group_cols))
    totals = [F.expr(f"sum({expr})").alias(name) for name, expr in exprs.items()]
    boundaries = (
        sliced.groupBy("slice", "group_key")
        .agg(struct(*totals).alias("sums"))
        .groupBy("slice")
        .agg(
            F.expr("min(group_key) AS first_group"),
            F.expr("max(group_key) AS last_group"),
            F.expr("max_by(sums, group_key) AS sums"),
        )
    )
    # Emit two rows per slice: one receives the first group's offset from earlier slices, and the
    # other contributes the last group's subtotal to later slices.
    boundary_rows = boundaries.selectExpr(
        "slice",
        """inline(array(
            struct(first_group AS group_key, false AS hands_on, if(false, sums, NULL) AS sums),
            struct(last_group AS group_key, true AS hands_on, sums)))""",
    )
    offset_window = Window.partitionBy("group_key").orderBy("slice", "hands_on")
    offset = struct(
        *[F.sum(col("sums")[name]).over(offset_window).alias(name) for name in exprs]
    )
    offsets = (
        boundary_rows.withColumn("carry", offset)
        .filter("NOT hands_on")
        .drop("hands_on", "sums")
    )

    preceding_window = Window.partitionBy("slice", *group_cols).orderBy(
        *order_cols, "tie"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = [
        zeroifnull(F.expr(f"sum({expr})").over(preceding_window))
        + zeroifnull(col("carry")[name])
        for name, expr in exprs.items()
    ]
    joined = sliced.join(broadcast(offsets), ["slice", "group_key"], "left")
    return joined.select(
        *df.columns, *(total.alias(name) for total, name in zip(sums, exprs))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``rank``."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")
