"""Build and traverse the upper levels of a cover tree in Spark, one level at a time.

An oversized node selects pivots at least half its radius apart from a sample of its vectors, and
each vector is assigned to the nearest pivot. If many vectors lie within that half radius of a
pivot, they form their own child, separate from the outliers that no pivot covers. Each node pair is
then replaced by the child pairs whose covering balls are within the distance threshold.

Nodes, pivots and pairs are kept in tables, so tree depth scales with the data. Sampling affects the
shape of the tree but not recall, because radii are computed over all vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from propensa.llm.arrays import flat, to_numpy
from propensa.llm.cover_tree import (
    INITIAL_RADIUS,
    TOLERANCE,
    cosines_to_angles,
    normalize_vectors,
)
from propensa.llm.frames import IntermediateTables

_SAMPLE_PER_PIVOT = 8
_BLOCKS_PER_LANE = 2
_ROWS_PER_BATCH = 2048
# Stop splitting a child with over this fraction of its parent's vectors and over half its radius.
_STALLED_SPLIT_RATIO = 0.9


class UpperLevels(NamedTuple):
    """The result of partitioning vectors into leaves.

    ``leaves`` holds each ``node`` with its ``size``, ``radius`` and smallest vector id (``root``).
    ``pairs`` holds the leaf pairs (``low``, ``high``) that may contain an edge, including self-pairs.
    ``members`` holds each ``vec_id`` and ``vector`` once per ``node`` on the path to its leaf.
    """

    leaves: DataFrame
    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class PivotPartitioner:
    """Splits nodes around up to ``max_cells`` pivots until each fits in two blocks.

    Vectors within the angular distance ``reach`` share an edge. A node with at most half that
    radius (a core) is never split, because its vectors already form a clique.
    """

    reach: float
    block_rows: int
    max_cells: int

    def run(self, vectors: DataFrame, tables: IntermediateTables) -> UpperLevels:
        """Partition ``vectors``, starting from one root per dimensionality. Ids must be unique."""
        levels = [
            vectors.selectExpr("string(size(vector)) AS node", "vec_id", "vector")
        ]
        roots = _compute_node_stats(levels[0].withColumn("angle", lit(math.pi)), "node")
        nodes = tables.stage(roots.withColumn("crowded", expr(self._crowded)))
        pairs = nodes.selectExpr("node AS low", "node AS high")
        while not (oversized := nodes.filter("crowded")).isEmpty():
            num_salts_expr = (
                f"ceil(size / {_BLOCKS_PER_LANE * self.block_rows}) AS lanes"
            )
            parents = oversized.selectExpr(
                "node", "size", "radius", "root", num_salts_expr
            )
            members = (
                levels[-1].join(parents, "node").withColumnRenamed("node", "parent")
            )
            pivots = tables.stage(self._choose_pivots(members))
            assignments = tables.stage(_assign_to_pivots(members, pivots))
            leaves = nodes.filter("NOT crowded").withColumn("parent", col("node"))
            children = self._children(assignments, pivots, oversized)
            nodes = tables.stage(children.unionByName(leaves, allowMissingColumns=True))
            pairs = tables.stage(find_candidate_child_pairs(pairs, nodes, self.reach))
            levels.append(assignments.select("node", "vec_id", "vector"))
        return UpperLevels(nodes, pairs, reduce(DataFrame.union, levels))

    def undecided(self, upper: UpperLevels) -> DataFrame:
        """Return the leaf pairs whose vectors must be compared, excluding self-pairs of cores."""
        core_pairs = upper.leaves.filter(self.core).selectExpr(
            "node AS low", "node AS high"
        )
        return upper.pairs.join(core_pairs, ["low", "high"], "left_anti")

    @property
    def leaf_rows(self) -> int:
        return 2 * self.block_rows

    @property
    def core(self) -> str:
        """SQL predicate for nodes whose radius guarantees that their vectors form a clique."""
        return f"radius <= {self.reach / 2!r}D"

    @property
    def _crowded(self) -> str:
        return f"size > {self.leaf_rows} AND NOT {self.core}"

    def _choose_pivots(self, members: DataFrame) -> DataFrame:
        """Return a pivot (``centre``) and inner radius (``border``) per ``parent`` and ``cell``."""

        def select_pivots(sample: pa.Table) -> pa.Table:
            (node,) = sample.select(["parent", "lanes", "size", "radius", "cells"])[
                :1
            ].to_pylist()
            points = normalize_vectors(sample.sort_by("lot")["vector"])
            centres, radii = self._net(
                points, node["size"], node["radius"], node["cells"]
            )
            parent_cols = {
                name: [node[name]] * len(centres) for name in ("parent", "lanes")
            }
            pivot_cols = {
                "cell": np.arange(len(centres)),
                "centre": centres,
                "border": radii,
            }
            return pa.table(parent_cols | pivot_cols)

        cells_expr = f"least(ceil(1.25 * size / {self.block_rows}), {self.max_cells})::long AS cells"
        hashed = members.selectExpr("*", cells_expr, "xxhash64(parent, vec_id) AS lot")
        sample = hashed.filter(
            f"pmod(lot, size) < {_SAMPLE_PER_PIVOT} * cells OR vec_id = root"
        )
        schema = (
            "parent string, lanes long, cell long, centre array<double>, border double"
        )
        return sample.groupBy("parent").applyInArrow(select_pivots, schema)

    def _net(
        self, points: np.ndarray, node_size: int, radius: float, max_pivots: int
    ) -> tuple[list[np.ndarray], list[float]]:
        """Greedily select pivots, each with the smallest inner radius covering enough ``points``."""
        half_radius = min(radius / 2, INITIAL_RADIUS)
        core_radius = self.reach / 2
        count_threshold = 1 + len(points) / node_size * self.block_rows / 4
        centres, radii = [], []
        while len(points) and len(centres) < max_pivots:
            angles = cosines_to_angles(points @ points[0])
            inner_radius = next(
                (
                    r
                    for r in (core_radius, half_radius)
                    if (angles <= r).sum() > count_threshold
                ),
                math.inf,
            )
            centres.append(points[0])
            radii.append(inner_radius)
            # A later pivot within ``reach`` of this one could take vectors from its core.
            points = points[1:][
                angles[1:]
                > (
                    max(half_radius, self.reach)
                    if inner_radius == core_radius
                    else half_radius
                )
            ]
        return centres, radii

    def _children(
        self, assignments: DataFrame, pivots: DataFrame, parents: DataFrame
    ) -> DataFrame:
        parent_stats = parents.selectExpr(
            "node AS parent", "struct(size, radius) AS above"
        )
        made_progress = (
            f"size <= {_STALLED_SPLIT_RATIO} * above.size OR radius <= above.radius / 2"
        )
        return (
            _compute_node_stats(assignments, "parent", "cell", "node")
            .join(pivots.select("parent", "cell", "centre"), ["parent", "cell"])
            .join(parent_stats, "parent")
            .withColumn("crowded", expr(f"{self._crowded} AND ({made_progress})"))
            .drop("cell", "above")
        )


def _compute_node_stats(assignments: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = "count(*) AS size", "max(angle) AS radius", "min(vec_id) AS root"
    return assignments.groupBy(*keys).agg(*map(expr, agg_exprs))


def _assign_to_pivots(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Assign each vector to its nearest pivot, adding its ``cell``, ``angle`` and new ``node``.

    Each parent's vectors are salted by ``lane`` to bound group size, and its pivots are replicated
    for every salt value.
    """

    def assign_nearest(group: pa.Table, cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        centres = flat(cells["centre"]).reshape(len(cells), -1)
        nearest = np.empty(len(group), np.int64)
        angles = np.empty(len(group))
        for start in range(0, len(group), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            cosines = normalize_vectors(group["vector"][rows]) @ centres.T
            nearest[rows], angles[rows] = (
                cosines.argmax(axis=1),
                cosines_to_angles(cosines.max(axis=1)) + TOLERANCE,
            )
        input_cols = {name: group[name] for name in ("parent", "vec_id", "vector")}
        is_outlier = angles > to_numpy(cells["border"])[nearest]
        return pa.table(
            input_cols | {"cell": nearest, "angle": angles, "stray": is_outlier}
        )

    salted = members.selectExpr(
        "parent", "pmod(xxhash64(vec_id), lanes) lane", "vec_id", "vector"
    )
    replicated_pivots = pivots.selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    groups = salted.groupBy("parent", "lane").cogroup(
        replicated_pivots.groupBy("parent", "lane")
    )
    added_fields = "cell long, angle double, stray boolean"
    assignments = groups.applyInArrow(
        assign_nearest,
        f"parent string, vec_id long, vector array<double>, {added_fields}",
    )
    return assignments.withColumn(
        "node", expr("concat(parent, '/', 2 * cell + int(stray))")
    )


def find_candidate_child_pairs(
    pairs: DataFrame, children: DataFrame, max_angle: float
) -> DataFrame:
    """Run one dual-tree traversal step, returning distinct child pairs that may contain an edge.

    ``pairs`` and the result have the node columns ``low`` and ``high``. ``children`` has one row per
    covering ball (``parent``, ``node``, ``centre``, ``radius``). A node may have several balls.
    """
    balls = children.selectExpr("parent", "struct(node, centre, radius) AS ball")
    cosine = """aggregate(zip_with(ours.centre, theirs.centre, (x, y) -> x * y),
        0D, (total, term) -> total + term)"""
    gap = expr(
        f"acos(least(greatest({cosine}, -1D), 1D)) - ours.radius - theirs.radius"
    )
    # Expand one side and repartition first, so no single task expands a pair of high-fanout nodes.
    expanded = pairs.join(balls.toDF("low", "ours"), "low")
    repartitioned = expanded.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "ours.node"
    )
    return (
        repartitioned.join(balls.toDF("high", "theirs"), "high")
        .filter(expr("low != high OR ours.node <= theirs.node") & (gap <= max_angle))
        .selectExpr(
            "least(ours.node, theirs.node) low", "greatest(ours.node, theirs.node) high"
        )
        .distinct()
    )
