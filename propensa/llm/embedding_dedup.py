"""Find all near-duplicate embeddings above a cosine threshold using dual cover-tree traversal.

Spark builds and traverses the upper tree level by level until each node fits in a task. Each block
of such a node gets its own cover tree and is summarized by a few bounding balls. Two blocks are
compared only if their bounding balls are close enough. Trees are shuffled in groups (``groves``):
a task receives two groups and traverses all their candidate tree pairs, so each tree is sent once
per group. If the bounding balls show that partitioning split many clusters, each cluster is first
repartitioned into its own blocks.

A large cluster of near-duplicates forms a core: the vectors within half the threshold angle of one
pivot. These are all linked to each other, so their links are counted without pairwise comparison.

The result is exact. Pruning depends on the data: for uniformly distributed, very high-dimensional
vectors, any exact method has to compare nearly all pairs of blocks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    size,
)

from propensa.llm.arrays import flat, list_offsets, to_numpy
from propensa.llm.components import (
    connected_components,
    find_local_roots,
    with_components,
)
from propensa.llm.cover_clusters import BALLS_PER_OUTLINE, reunite_clusters
from propensa.llm.cover_levels import (
    PivotPartitioner,
    UpperLevels,
    find_candidate_child_pairs,
)
from propensa.llm.cover_tree import (
    CoverTree,
    count_neighbours,
    assign_nested_centres,
    normalize_vectors,
)
from propensa.llm.frames import IntermediateTables, stage
from propensa.operators.ordering import with_preceding_sums

_GROVE_BYTES = 32 * 2**20
_MOST_TREES_PER_GROVE = 64


class Forest(NamedTuple):
    """The block count, per-block trees, candidate block pairs (``tiles``) and links within cores."""

    blocks: int
    trees: DataFrame
    tiles: DataFrame
    cores: DataFrame


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 4096,
    max_cells: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors in the ``embedding`` column are linked if their double-precision cosine similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that vector is the one kept. Each vector is compared with all others of the same dimension. Null
    vectors, zero vectors and vectors with null or non-finite elements have no links. Rows with a
    null id also have no links, and are kept with a null component. Rows that share an id count
    once, using their smallest vector. Other columns are ignored, and empty input returns an empty
    result.

    ``block_rows`` controls task size, and ``max_cells`` limits the number of pivots used to split a
    node. Neither affects the result.
    """
    if not -1 < threshold < 1:
        raise ValueError(f"threshold lies between -1 and 1, not {threshold}")
    rows = embeddings.selectExpr(
        "vec_id::long AS vec_id", "embedding::array<double> AS vector"
    )
    # The NaN check returns null if an element is null, so those vectors are filtered out too.
    complete_rows = rows.filter(
        "vec_id IS NOT NULL AND NOT array_contains(vector, double('nan'))"
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    valid_rows = complete_rows.filter((max_abs > 0) & (max_abs < math.inf))
    vectors = stage(valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    edges = _find_similarity_edges(
        vectors,
        threshold,
        PivotPartitioner(math.acos(threshold), block_rows, max_cells),
    )
    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    vertices = (
        rows.select("vec_id").join(link_counts, "vec_id", "left").fillna(0, ["n_links"])
    )
    return with_components(
        vertices, "vec_id", connected_components(edges.select("vec_id", "root"))
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, partitioner: PivotPartitioner
) -> DataFrame:
    """Return edges from ``vec_id`` to a local component ``root``, with partial ``links`` counts."""
    spark = vectors.sparkSession
    tables = IntermediateTables(spark)
    forest = build_forest(vectors, partitioner, tables)
    max_dim = vectors.agg(F.max(size("vector"))).first()[0] or 1
    tree_bytes = partitioner.block_rows * max_dim * np.float64().nbytes
    group_size = _trees_per_group(
        forest.blocks, tree_bytes, spark.sparkContext.defaultParallelism
    )
    block_edges = _traverse_block_pairs(
        forest.trees, _plan_group_pairs(forest.tiles, group_size), threshold
    )
    edges = stage(block_edges.union(forest.cores))
    tables.release()
    return edges


def build_forest(
    vectors: DataFrame, partitioner: PivotPartitioner, tables: IntermediateTables
) -> Forest:
    """Partition (``vec_id``, ``vector``) rows into blocks and find the candidate block pairs.

    Blocks are numbered in tree order, so blocks in the same group are close to each other.
    """
    upper_levels = partitioner.run(vectors, tables)
    forest = _build_forest_from_leaves(upper_levels, partitioner, tables)
    regrouped = reunite_clusters(
        vectors, upper_levels, forest.trees, partitioner, tables
    )
    return (
        forest
        if regrouped is None
        else _build_forest_from_leaves(regrouped, partitioner, tables)
    )


def _build_forest_from_leaves(
    upper_levels: UpperLevels, partitioner: PivotPartitioner, tables: IntermediateTables
) -> Forest:
    num_blocks = ceil(col("size") / partitioner.block_rows).alias("blocks")
    leaves = upper_levels.leaves.select(
        "node", "size", "root", expr(partitioner.core).alias("core"), num_blocks
    )
    layout = tables.stage(
        with_preceding_sums(leaves, [], ["node"], {"first": "blocks"})
    )

    members = upper_levels.members.join(layout, "node")
    block_expr = "first + pmod(xxhash64(vec_id), blocks) AS block"
    block_vectors = members.selectExpr("node", block_expr, "vec_id", "vector")
    trees = tables.stage(_build_trees(block_vectors, partitioner.reach))
    bounding_balls = trees.selectExpr(
        "node AS parent", "block AS node", "inline(outline)"
    )
    return Forest(
        layout.agg(F.sum("blocks")).first()[0] or 0,
        trees,
        find_candidate_child_pairs(
            partitioner.undecided(upper_levels), bounding_balls, partitioner.reach
        ),
        members.filter("core").selectExpr("vec_id", "size - 1 AS links", "root"),
    )


def _trees_per_group(trees: int, tree_bytes: int, parallelism: int) -> int:
    """Return the largest group size that fits in a task and leaves two group pairs per CPU core."""
    parallelism_limit = math.ceil(trees / (2 * math.sqrt(parallelism)))
    return max(
        min(parallelism_limit, _GROVE_BYTES // tree_bytes, _MOST_TREES_PER_GROVE), 1
    )


def _build_trees(block_vectors: DataFrame, max_angle: float) -> DataFrame:
    """Build one tree per block: its ``ids``, plus unit ``points`` and ``centres`` (row-major).

    ``outline`` holds the bounding balls of the deepest level with at most ``BALLS_PER_OUTLINE``
    nodes, and ``balls`` holds the index of the ball that covers each point.
    """

    def build_tree(block: pa.Table) -> pa.Table:
        points = normalize_vectors(block["vector"])
        centres = assign_nested_centres(points, max_angle)
        levels = CoverTree(points, centres).levels
        *_, outline_level = (
            level for level in levels if len(level.radii) <= BALLS_PER_OUTLINE
        )
        balls = zip(outline_level.vectors, outline_level.radii, outline_level.sizes)
        columns = {
            "node": block["node"][:1],
            "block": block["block"][:1],
            "ids": [to_numpy(block["vec_id"])],
            "points": [points.ravel()],
            "centres": [centres.ravel()],
            "outline": [
                [dict(zip(("centre", "radius", "size"), ball)) for ball in balls]
            ],
            "balls": [outline_level.node_of.astype(np.int8)],
        }
        return pa.table(columns)

    schema = (
        "node string, block long, ids array<long>, points array<double>, centres array<int>,"
        " outline array<struct<centre: array<double>, radius: double, size: long>>,"
        " balls array<tinyint>"
    )
    return block_vectors.groupBy("block").applyInArrow(build_tree, schema)


def _plan_group_pairs(block_pairs: DataFrame, group_size: int) -> DataFrame:
    """List each required ``block`` and its ``partners`` per pair of block groups (``groves``).

    A pair's ``low`` and ``high`` blocks may be equal. Only ``low`` lists the other as a partner.
    """
    group_pair_expr = (
        f"struct(low DIV {group_size} AS low, high DIV {group_size} AS high) AS groves"
    )
    endpoints = block_pairs.selectExpr(
        group_pair_expr, "stack(2, low, high, high, NULL) AS (block, partner)"
    )
    return endpoints.groupBy("groves", "block").agg(
        collect_list("partner").alias("partners")
    )


def _traverse_block_pairs(
    trees: DataFrame, group_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Count links between each block and its partners, with one row per vector and group pair."""

    def traverse_group_pair(blocks: pa.Table) -> pa.Table:
        ids = flat(blocks["ids"])
        offsets = list_offsets(blocks["ids"])
        block_to_idx = {
            block: idx for idx, block in enumerate(blocks["block"].to_pylist())
        }

        def load_tree(idx: int) -> tuple[CoverTree, np.ndarray]:
            row = blocks[idx : idx + 1]
            members = np.arange(*offsets[idx : idx + 2])
            points = flat(row["points"]).reshape(len(members), -1)
            return (
                CoverTree(points, flat(row["centres"]).reshape(-1, len(members))),
                members,
            )

        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left_idx, partners in enumerate(blocks["partners"].to_pylist()):
            if not partners:
                continue
            left_tree, left_members = load_tree(left_idx)
            for right_idx in map(block_to_idx.get, partners):
                right_tree, right_members = load_tree(right_idx)
                counts, pair_roots = count_neighbours(left_tree, right_tree, threshold)
                members = np.append(left_members, right_members)
                if right_idx == left_idx:
                    # A self-join finds each link from both ends and matches each point to itself.
                    link_counts[left_members] += counts[: len(left_members)] - 1
                else:
                    link_counts[members] += counts
                roots = find_local_roots(
                    len(ids), roots[members], roots[members[pair_roots]]
                )[roots]
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.table(
            {"vec_id": ids, "links": link_counts, "root": min_ids[roots]}
        ).filter(link_counts > 0)

    grouped_trees = group_pairs.join(trees.drop("outline", "balls"), "block").groupBy(
        "groves"
    )
    return grouped_trees.applyInArrow(
        traverse_group_pair, "vec_id long, links long, root long"
    )
