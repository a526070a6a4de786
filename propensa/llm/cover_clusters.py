"""Merge clusters that were fragmented by the upper levels of a cover tree.

In high dimensions, a cluster with no pivot of its own is roughly equidistant from all pivots. Each
level splits it further, and all its fragments would need pairwise comparison. The fragments appear
as tight balls in the block outlines, so each connected component of such balls becomes a new leaf.

No edge is lost, regardless of which balls are reassigned: two leaves form a candidate pair if any
of their balls are within the distance threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from propensa.llm.components import connected_components, with_components
from propensa.llm.cover_levels import (
    PivotPartitioner,
    UpperLevels,
    find_candidate_child_pairs,
)
from propensa.llm.cover_tree import INITIAL_RADIUS
from propensa.llm.frames import IntermediateTables

BALLS_PER_OUTLINE = 16

_BALL_ID_EXPR = f"block * {BALLS_PER_OUTLINE} + pos AS ball"
_TIGHT_BALL_PREDICATE = f"radius <= {INITIAL_RADIUS / 2!r}D"


def reunite_clusters(
    vectors: DataFrame,
    upper: UpperLevels,
    trees: DataFrame,
    partitioner: PivotPartitioner,
    tables: IntermediateTables,
) -> UpperLevels | None:
    """Reassign ``vectors`` to new leaves, or return None if rebuilding ``trees`` is not worthwhile.

    Each split shuffles two trees for one extra comparison, while a rebuild shuffles every tree once.
    """
    outlines = trees.selectExpr("node AS parent", "block", "posexplode(outline)")
    balls = outlines.selectExpr("parent", "block", _BALL_ID_EXPR, "col.*")
    num_blocks, num_tight = balls.selectExpr(
        "max(block) + 1", f"count_if({_TIGHT_BALL_PREDICATE})"
    ).first()
    if not 1 < (num_blocks or 0) < num_tight:
        return None

    ball_nodes = balls.withColumnRenamed("ball", "node")
    ball_pairs = tables.stage(
        find_candidate_child_pairs(
            partitioner.undecided(upper), ball_nodes, partitioner.reach
        )
    )
    cores = upper.leaves.filter(partitioner.core).selectExpr("node AS parent")
    fragments = _with_clusters(
        balls.filter(_TIGHT_BALL_PREDICATE).join(cores, "parent", "left_anti"),
        ball_pairs,
        partitioner,
    )
    agg_exprs = (
        "sum(size) AS total",
        "count(DISTINCT block) - 1 AS cuts",
        "min(parent) AS beside",
    )
    clusters = fragments.groupBy("component_id").agg(*map(expr, agg_exprs))
    split_clusters = tables.stage(
        clusters.filter(f"cuts > 0 AND total <= {partitioner.leaf_rows}")
    )
    if 2 * (split_clusters.agg(F.sum("cuts")).first()[0] or 0) < num_blocks:
        return None

    leaf_expr = "concat(beside, '+', component_id) AS leaf"
    joined = balls.join(
        fragments.join(split_clusters, "component_id").selectExpr("ball", leaf_expr),
        "ball",
        "left",
    )
    assignments = tables.stage(
        joined.selectExpr("ball", "coalesce(leaf, parent) AS node", "size")
    )
    return UpperLevels(
        _build_leaves(assignments, upper.leaves),
        _build_leaf_pairs(assignments, ball_pairs),
        _get_leaf_members(assignments, trees, vectors),
    )


def _with_clusters(
    balls: DataFrame, ball_pairs: DataFrame, partitioner: PivotPartitioner
) -> DataFrame:
    """Add a ``component_id`` to each ball, halving radii to keep neighbouring clusters separate."""
    inner = balls.selectExpr(
        "ball AS parent", "ball AS node", "centre", "radius / 2 AS radius"
    )
    components = connected_components(
        find_candidate_child_pairs(ball_pairs, inner, partitioner.reach)
    )
    return with_components(balls, "ball", components)


def _build_leaves(assignments: DataFrame, old_leaves: DataFrame) -> DataFrame:
    """Rebuild the leaves. Existing ones keep their radius; new ones have no pivot, so use pi."""
    sizes = assignments.groupBy("node").agg(F.sum("size").alias("size"))
    leaves = sizes.join(old_leaves.select("node", "radius", "root"), "node", "left")
    return leaves.fillna(math.pi, ["radius"])


def _build_leaf_pairs(assignments: DataFrame, ball_pairs: DataFrame) -> DataFrame:
    lookup = assignments.select("ball", "node")
    pairs = ball_pairs.join(lookup.toDF("low", "ours"), "low").join(
        lookup.toDF("high", "theirs"), "high"
    )
    return pairs.selectExpr(
        "least(ours, theirs) low", "greatest(ours, theirs) high"
    ).distinct()


def _get_leaf_members(
    assignments: DataFrame, trees: DataFrame, vectors: DataFrame
) -> DataFrame:
    exploded = trees.selectExpr(
        "block", "inline(arrays_zip(ids, balls)) AS (vec_id, pos)"
    )
    members = exploded.selectExpr("vec_id", _BALL_ID_EXPR).join(assignments, "ball")
    return members.join(vectors, "vec_id").select("node", "vec_id", "vector")
