"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs within an angle.

The centres of each level (Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor")
include those of the parent level and cover their parent's points with half its radius. Distances
are angular: they satisfy the triangle inequality and give tighter bounds than chord distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from propensa.llm.arrays import flat, lengths_to_offsets, concat_ranges, slices_by_size
from propensa.llm.components import find_local_roots

# Radii are padded by this angle, which exceeds any arccos rounding error.
TOLERANCE = 1e-6
# Radius of the first level below the root. Separates unrelated, nearly orthogonal vectors.
INITIAL_RADIUS = np.pi / 3

_PAIRS_PER_BATCH = 2**13
_ELEMENTS_PER_MATMUL = 2**19

Pairs = tuple[np.ndarray, np.ndarray]


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = flat(vectors).reshape(len(vectors), -1)
    # Scale by a power of two first: this is exact and prevents overflow when squaring.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def assign_nested_centres(points: np.ndarray, max_angle: float) -> np.ndarray:
    """Return each point's centre, indexed by (level, point), down to radius ``max_angle / 4``."""
    points_f32 = points.astype(np.float32)
    cosines = points_f32 @ points_f32.T
    levels = [np.zeros(len(points), np.int32)]
    radius = INITIAL_RADIUS
    while radius > max(max_angle / 8, TOLERANCE):
        parents, centres = levels[-1], levels[-1].copy()
        uncovered = np.flatnonzero(
            cosines[parents, np.arange(len(points))] < np.cos(radius)
        )
        while len(uncovered):
            centre, remaining = uncovered[0], uncovered[1:]
            is_sibling = parents[remaining] == parents[centre]
            is_covered = is_sibling & (cosines[centre, remaining] >= np.cos(radius))
            centres[centre] = centres[remaining[is_covered]] = centre
            uncovered = remaining[~is_covered]
        levels.append(centres)
        radius /= 2
    return np.array(levels)


class _Level:
    """The nodes of one tree level, numbered so that each parent's children are contiguous."""

    def __init__(
        self, points: np.ndarray, centres: np.ndarray, above: np.ndarray
    ) -> None:
        nodes, self.node_of = np.unique(
            above * len(points) + centres, return_inverse=True
        )
        parents, self.centres = np.divmod(nodes, len(points))
        self.first_child = lengths_to_offsets(np.bincount(parents))
        self.vectors, self.sizes = points[self.centres], np.bincount(self.node_of)
        self.radii = np.full(len(nodes), TOLERANCE)
        members = np.flatnonzero(centres != np.arange(len(points)))
        distances = cosines_to_angles(
            row_cosines(points[members], points[centres[members]])
        )
        np.maximum.at(self.radii, self.node_of[members], distances + TOLERANCE)


class CoverTree:
    """The levels from :func:`assign_nested_centres`, plus a leaf level with one node per point."""

    def __init__(self, points: np.ndarray, centres: np.ndarray) -> None:
        self.size, self.levels = len(points), []
        parent_nodes = np.zeros(len(points), np.int64)
        for level_centres in (*centres, np.arange(len(points))):
            self.levels.append(_Level(points, level_centres, parent_nodes))
            parent_nodes = self.levels[-1].node_of


def dual_traversal(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, Pairs]]:
    """Yield (depth, node pairs) covering each point pair with cosine >= ``threshold`` exactly once.

    A node pair is pruned if the lower bound on its distance exceeds the threshold angle, accepted
    in full if the upper bound is within that angle, and otherwise expanded into its child pairs.
    """
    max_angle = np.arccos(threshold)
    leaf_depth = len(left.levels) - 1

    def traverse(depth: int, pairs: Pairs) -> Iterator[tuple[int, Pairs]]:
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        for left_idx, right_idx, cosines in _children(
            left_level, right_level, pairs, max_angle
        ):
            if depth == leaf_depth:
                yield depth, (
                    left_idx[cosines >= threshold],
                    right_idx[cosines >= threshold],
                )
                continue
            angles = cosines_to_angles(cosines)
            radii = left_level.radii[left_idx] + right_level.radii[right_idx]
            accepted = angles + radii <= max_angle
            yield depth, (left_idx[accepted], right_idx[accepted])
            undecided = ~accepted & (angles - radii <= max_angle)
            yield from traverse(depth + 1, (left_idx[undecided], right_idx[undecided]))

    return traverse(0, (np.zeros(1, np.int64), np.zeros(1, np.int64)))


def _children(
    left: _Level, right: _Level, parents: Pairs, max_angle: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the child pairs of ``parents`` and the cosines of their centres, in bounded batches.

    High-fanout nodes are compared by matrix multiplication, which prunes distant pairs early.
    """
    left_starts = left.first_child[parents[0]]
    right_starts = right.first_child[parents[1]]
    left_counts = left.first_child[parents[0] + 1] - left_starts
    right_counts = right.first_child[parents[1] + 1] - right_starts
    sizes = left_counts * right_counts

    for pair in np.flatnonzero(sizes > _PAIRS_PER_BATCH // 16):
        left_nodes = np.arange(left_counts[pair]) + left_starts[pair]
        right_nodes = np.arange(right_counts[pair]) + right_starts[pair]
        query_balls = left.vectors[left_nodes], left.radii[left_nodes] + max_angle
        overlaps = find_overlapping_balls(
            *query_balls, right.vectors[right_nodes], right.radii[right_nodes]
        )
        for rows, columns, cosines in overlaps:
            yield left_nodes[rows], right_nodes[columns], cosines

    small_pairs = np.flatnonzero(sizes <= _PAIRS_PER_BATCH // 16)
    for batch in (
        small_pairs[part]
        for part in slices_by_size(sizes[small_pairs], _PAIRS_PER_BATCH)
    ):
        pair = np.repeat(batch, sizes[batch])
        rows, columns = np.divmod(
            concat_ranges(np.zeros_like(batch), sizes[batch]), right_counts[pair]
        )
        left_idx = left_starts[pair] + rows
        right_idx = right_starts[pair] + columns
        yield left_idx, right_idx, row_cosines(
            left.vectors[left_idx], right.vectors[right_idx]
        )


def find_overlapping_balls(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of ball pairs that may overlap, with the exact cosines of their centres.

    Balls of radii a and b overlap if that cosine is >= cos(a + b) = cos a cos b - sin a sin b.
    Appending two coordinates lets a single float32 matrix product test this for every pair. The
    comparison allows for rounding error, so there are no false negatives.
    """
    left = np.column_stack([centres, -np.cos(radii), np.sin(radii)]).astype(np.float32)
    right = np.vstack(
        [other_centres.T, np.cos(other_radii), np.sin(other_radii)], dtype=np.float32
    )
    error_bound = 2 * len(right) * np.finfo(np.float32).eps
    # Balls whose radii sum to at least pi always overlap, regardless of their centres.
    cutoffs = np.where(radii + other_radii.max() < np.pi, -error_bound, -np.inf).astype(
        np.float32
    )
    batch_size = max(_ELEMENTS_PER_MATMUL // len(other_centres), 1)
    for start in range(0, len(centres), batch_size):
        batch = slice(start, start + batch_size)
        may_overlap = left[batch] @ right >= cutoffs[batch, None]
        rows, columns = np.divmod(np.flatnonzero(may_overlap), len(other_centres))
        if len(rows) <= _PAIRS_PER_BATCH:
            cosines = row_cosines(centres[batch][rows], other_centres[columns])
        else:
            cosines = (centres[batch] @ other_centres.T)[rows, columns]
        yield rows + start, columns, cosines


def count_neighbours(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each point's neighbour count in the other tree and its component's lowest index.

    The left tree's points come first. Fully linked node pairs are never expanded into point pairs.
    """
    trees, offsets = (left, right), (0, left.size)
    node_counts = [
        [np.zeros(len(level.sizes), np.int64) for level in tree.levels]
        for tree in trees
    ]
    roots = np.arange(left.size + right.size)

    def merge_components(src: np.ndarray, dst: np.ndarray) -> None:
        if len(src):
            roots[:] = find_local_roots(len(roots), roots[src], roots[dst])[roots]

    for depth, (left_idx, right_idx) in dual_traversal(left, right, threshold):
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        np.add.at(node_counts[0][depth], left_idx, right_level.sizes[right_idx])
        np.add.at(node_counts[1][depth], right_idx, left_level.sizes[left_idx])
        merge_components(
            left_level.centres[left_idx], right_level.centres[right_idx] + left.size
        )

    neighbour_counts = np.zeros(len(roots), np.int64)
    for tree, offset, tree_counts in zip(trees, offsets, node_counts):
        for level, level_counts in zip(tree.levels, tree_counts):
            members = np.flatnonzero(level_counts[level.node_of])
            neighbour_counts[members + offset] += level_counts[level.node_of[members]]
            merge_components(
                members + offset, level.centres[level.node_of[members]] + offset
            )
    return neighbour_counts, roots
