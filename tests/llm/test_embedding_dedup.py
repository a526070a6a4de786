"""Tests for cover trees and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from propensa.llm import embedding_dedup
from propensa.llm.cover_clusters import reunite_clusters
from propensa.llm.cover_levels import PivotPartitioner
from propensa.llm.cover_tree import (
    CoverTree,
    cosines_to_angles,
    count_neighbours,
    dual_traversal,
    assign_nested_centres,
    find_overlapping_balls,
)
from propensa.llm.embedding_dedup import find_similar_embeddings, build_forest
from propensa.llm.frames import IntermediateTables
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    sort_rows,
    collect_sorted_rows,
    reference_connected_components,
)

SCHEMA = "vec_id long, embedding array<double>"
ANGULAR_RADIUS = math.acos(0.95)


def make_random_vectors(seed, count, dimensions):
    """Generate unit vectors: one third near-duplicates, ten identical, and the rest random."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, dimensions))
    points[: count // 3] = 1 + 0.05 * points[: count // 3]
    points[-10:] = points[-1]
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def make_clustered_vectors(num_clusters, cluster_size=24, dimensions=64):
    """Generate tight clusters of unit vectors in which only some pairs meet the threshold."""
    rng = np.random.default_rng(num_clusters)
    points = rng.normal(size=(num_clusters, dimensions)).repeat(cluster_size, axis=0)
    points += 0.22 * rng.normal(size=points.shape)
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def create_vector_df(spark, points):
    return create_literal_df(
        spark, enumerate(points), "vec_id long, vector array<double>"
    )


def brute_force_duplicate_groups(points, threshold=0.95):
    adjacency = points @ points.T >= threshold
    roots = reference_connected_components(np.argwhere(adjacency).tolist())
    return [
        (i, int(row.sum()) - 1, roots[i], roots[i] == i)
        for i, row in enumerate(adjacency)
    ]


def build_cover_tree(points):
    return CoverTree(points, assign_nested_centres(points, ANGULAR_RADIUS))


def test_levels_are_nested_and_their_radii_halve():
    points = make_random_vectors(1, 400, 3)
    levels = assign_nested_centres(points, ANGULAR_RADIUS)
    for depth, (parent_centres, centres) in enumerate(zip(levels, levels[1:])):
        assert set(parent_centres) <= set(centres)
        assert (parent_centres[centres] == parent_centres).all()
        assert (
            cosines_to_angles((points * points[centres]).sum(axis=1)).max()
            <= np.pi / 3 / 2**depth + 1e-4
        )


@pytest.mark.parametrize("dimensions", [2, 4, 64])
def test_dual_traversal_counts_each_similar_pair_once(dimensions):
    left = make_random_vectors(1, 900, dimensions)
    right = make_random_vectors(2, 700, dimensions)
    adjacency = left @ right.T >= 0.95
    neighbour_counts, _ = count_neighbours(
        build_cover_tree(left), build_cover_tree(right), 0.95
    )
    assert neighbour_counts.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    batches = dual_traversal(build_cover_tree(left), build_cover_tree(right), 0.95)
    assert (
        sum(len(left_indices) for _, (left_indices, _) in batches) < adjacency.sum() / 2
    )


@pytest.mark.parametrize("widest", [0.1, 1.0, 3.0])
def test_finds_all_overlapping_balls(widest):
    left = make_random_vectors(1, 900, 16)
    right = make_random_vectors(2, 700, 16)
    rng = np.random.default_rng(3)
    left_radii = rng.uniform(0, widest, 900)
    right_radii = rng.uniform(0, widest, 700)
    exact_cosines = left @ right.T
    is_candidate = np.zeros((900, 700), bool)
    for rows, columns, cosines in find_overlapping_balls(
        left, left_radii, right, right_radii
    ):
        np.testing.assert_allclose(cosines, exact_cosines[rows, columns], atol=1e-14)
        is_candidate[rows, columns] = True
    gaps = cosines_to_angles(exact_cosines) - left_radii[:, None] - right_radii
    assert is_candidate[gaps <= 0].all()
    assert 2 * widest > np.pi or not is_candidate[gaps > 0.01].any()


@pytest.mark.parametrize("dimensions", [64, 1024])
def test_distinguishes_pairs_just_above_and_below_threshold(dimensions):
    rng = np.random.default_rng(4)
    points, orthogonal = np.linalg.qr(rng.normal(size=(300, dimensions, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = 0.95 + np.resize([1e-12, -1e-12], (300, 1))
    rotated = cosines * points + np.sqrt(1 - cosines**2) * orthogonal
    neighbour_counts, _ = count_neighbours(
        build_cover_tree(points), build_cover_tree(rotated), 0.95
    )
    assert neighbour_counts.tolist() == [1, 0] * 300


@pytest.mark.parametrize(
    ("block_rows", "max_cells"), [(4096, 1024), (30, 1024), (60, 3)]
)
def test_duplicate_groups_match_brute_force(spark, block_rows, max_cells):
    points = make_random_vectors(3, 450, 4)
    expected = brute_force_duplicate_groups(points)
    scaled = points * np.geomspace(1e-200, 1e200, len(points))[:, None]
    embeddings_df = create_literal_df(spark, enumerate(scaled), SCHEMA).repartition(3)
    result_df = find_similar_embeddings(
        embeddings_df, block_rows=block_rows, max_cells=max_cells
    )
    assert collect_sorted_rows(result_df, "*") == sort_rows(expected)


@pytest.mark.parametrize("threshold", [0.95, 0.3])
def test_deep_tree_finds_all_similar_pairs(spark, threshold):
    points = make_clustered_vectors(40)
    embeddings_df = create_literal_df(spark, enumerate(points), SCHEMA)
    result_df = find_similar_embeddings(
        embeddings_df, threshold, block_rows=24, max_cells=4
    )
    assert collect_sorted_rows(result_df, "*") == sort_rows(
        brute_force_duplicate_groups(points, threshold)
    )


@pytest.fixture(scope="module")
def forests(spark):
    """Build forests of 60 and 240 clusters, far more than one level of four cells can hold."""
    vector_dfs = (
        create_vector_df(spark, make_clustered_vectors(count)) for count in (60, 240)
    )
    return [
        build_forest(
            df, PivotPartitioner(ANGULAR_RADIUS, 24, 4), IntermediateTables(spark)
        )
        for df in vector_dfs
    ]


def test_prunes_most_block_pairs_for_clustered_vectors(forests):
    assert forests[1].tiles.count() < math.comb(forests[1].blocks, 2) / 10


def test_block_pairs_scale_linearly_with_clustered_vectors(forests):
    assert forests[1].tiles.count() < 5.5 * forests[0].tiles.count()


def test_merged_clusters_contain_each_vector_once_and_yield_few_block_pairs(forests):
    forest = forests[1]
    ids = forest.trees.selectExpr("explode(ids)").toArrow()[0].to_pylist()
    assert sorted(ids) == list(range(240 * 24))
    assert forest.tiles.count() < 1.5 * 240


def test_dense_core_in_merged_cluster_is_counted_once(spark, monkeypatch):
    def spy_reunite_clusters(*args):
        merged = reunite_clusters(*args)
        core_sizes.extend(
            collect_sorted_rows(
                merged.leaves.filter(f"radius <= {ANGULAR_RADIUS / 2}"), "size"
            )
        )
        return merged

    core_sizes = []
    points = make_clustered_vectors(30)
    points = np.vstack([points, points[[0] * 70]])
    monkeypatch.setattr(embedding_dedup, "reunite_clusters", spy_reunite_clusters)
    embeddings_df = create_literal_df(spark, enumerate(points), SCHEMA)
    result_df = find_similar_embeddings(embeddings_df, block_rows=24, max_cells=4)
    assert collect_sorted_rows(result_df, "*") == sort_rows(
        brute_force_duplicate_groups(points)
    )
    assert (71,) in core_sizes


def test_partitions_cover_their_vectors_and_prune_distant_pairs(spark):
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    partitioner = PivotPartitioner(0.01, block_rows=20, max_cells=8)
    leaves_df, pairs_df, members_df = partitioner.run(
        create_vector_df(spark, points), IntermediateTables(spark)
    )
    assignments = members_df.join(leaves_df, "node").collect()
    assert sorted(row.vec_id for row in assignments) == list(range(2000))
    assert all(
        cosines_to_angles(points[row.vec_id] @ row.centre) <= row.radius
        for row in assignments
    )
    assert max(row["size"] for row in assignments) <= 40
    assert pairs_df.count() < 6 * leaves_df.count()


def test_partitioning_terminates_when_no_pivot_separates_vectors(spark):
    vectors_df = create_vector_df(spark, np.eye(200))
    leaves_df, _, members_df = PivotPartitioner(ANGULAR_RADIUS, 10, 2).run(
        vectors_df, IntermediateTables(spark)
    )
    assert members_df.count() <= 3 * 200
    assert members_df.join(leaves_df, "node").count() == 200


def test_compares_vectors_of_equal_dimension(spark):
    vectors_2d = [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]]
    other_vectors = [
        [1.0, 0.0, 0.0],
        [1.0, 0.0, 0.0],
        [3.0],
        [5.0],
        [1.0, 0.0, 0.0, 0.0],
    ]
    result_df = find_similar_embeddings(
        create_literal_df(spark, enumerate(vectors_2d + other_vectors), SCHEMA)
    )
    neighbour_counts = [1, 1, 0, 1, 1, 1, 1, 0]
    roots = [0, 0, 2, 3, 3, 5, 5, 7]
    expected = [
        (i, neighbour_counts[i], root, root == i) for i, root in enumerate(roots)
    ]
    assert collect_sorted_rows(result_df, "*") == sort_rows(expected)


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    invalid_vectors += [[-math.inf, 1.0], [-0.0, 0.0], [None, None]]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [2.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    )
    result_df = find_similar_embeddings(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS root")
    )
    expected = [*[(20, 1, 20, True)] * 2, (21, 1, 20, False), (None, 0, None, True)]
    assert collect_sorted_rows(result_df, "*") == sort_rows(
        [*((i, 0, i, True) for i in range(10)), *expected]
    )
    assert find_similar_embeddings(embeddings_df.limit(0)).collect() == []
