"""Inverted index from histogram bins to the training rows of one model.

The root of every tree contains the same rows, so they are sorted by bin once and each bin is summed
over a contiguous range of the index. Many features are missing or zero in most rows, so each
feature's most frequent bin is omitted: its sum is exactly the total minus the other bins.
"""

from __future__ import annotations

import numpy as np

from propensa.models.bundles import FeatureBundles
from propensa.models.trees import (
    Histograms,
    Split,
    pack_derivatives,
    unpack_derivatives,
)

_ENTRIES_PER_BATCH = 2**15
# Maximum index size as a multiple of the packed rows' size. A larger index saves little time.
_MAX_SIZE_RATIO = 2


class BinIndex:
    """Row indices for every histogram cell, except for one omitted cell per feature."""

    def __init__(
        self,
        layout: Histograms,
        bundles: FeatureBundles,
        words: np.ndarray,
        omitted_cells: np.ndarray,
    ) -> None:
        self._layout = layout
        self._unlisted = omitted_cells
        self._row_count = words.shape[1]
        blocks = bundles.in_blocks(words, layout.features)
        self._blocks = [
            (row_slice, _Block(bins, layout, omitted_cells))
            for row_slice, bins in blocks
        ]

    @classmethod
    def if_small(
        cls, layout: Histograms, bundles: FeatureBundles, words: np.ndarray
    ) -> BinIndex | None:
        """Build the index, or return None if too few rows fall in the most frequent bins."""
        counts = np.zeros(len(layout.owners), np.int64)
        for _, bins in bundles.in_blocks(words, layout.features):
            counts += _cell_counts(bins, layout)
        most_frequent_bins = [
            bin_counts.argmax() for bin_counts in np.split(counts, layout.offsets[1:-1])
        ]
        omitted_cells = layout.offsets[:-1] + most_frequent_bins
        index_bytes = np.delete(counts, omitted_cells).sum() * np.uint16().nbytes
        return (
            cls(layout, bundles, words, omitted_cells)
            if index_bytes <= _MAX_SIZE_RATIO * words.nbytes
            else None
        )

    def add_up(self, grad_hess: np.ndarray, histograms: np.ndarray) -> None:
        """Fill the single node in ``histograms`` with the histogram of all rows."""
        (root,) = histograms
        root.fill(0)
        for row_slice, block in self._blocks:
            root += unpack_derivatives(
                block.sums(pack_derivatives(grad_hess[row_slice]))
            )
        root[self._unlisted] = grad_hess.sum() - np.add.reduceat(
            root, self._layout.offsets[:-1]
        )
        self._layout.accumulate(histograms)

    def inside(self, split: Split) -> np.ndarray:
        """Return a mask of rows matching the split. Only the side without the omitted bin is read."""
        position = np.searchsorted(self._layout.features, split.feature)
        feature_start, feature_end = self._layout.offsets[
            position : position + 2
        ].tolist()
        low = feature_start + int(split.low)
        end = feature_start + int(split.end)
        omitted_matches = low <= self._unlisted[position] < end
        mask = np.full(self._row_count, omitted_matches)
        for start, stop in (
            [(feature_start, low), (end, feature_end)]
            if omitted_matches
            else [(low, end)]
        ):
            for row_slice, block in self._blocks if start < stop else ():
                mask[row_slice][block.rows(start, stop)] = not omitted_matches
        return mask


class _Block:
    """Row indices for one block, sorted by cell. Blocks are small enough for uint16 indices."""

    def __init__(
        self, bins: np.ndarray, layout: Histograms, omitted_cells: np.ndarray
    ) -> None:
        counts = _cell_counts(bins, layout)
        is_indexed = np.ones(len(layout.owners), bool)
        is_indexed[omitted_cells] = False
        rows_by_bin = np.argsort(bins, axis=1, kind="stable").astype(np.uint16)
        self._rows = rows_by_bin.ravel()[is_indexed.repeat(counts)]
        self._starts = np.append(0, np.cumsum(counts * is_indexed))

        nonempty_cells = np.flatnonzero(counts * is_indexed)
        batch_ids = self._starts[nonempty_cells] // _ENTRIES_PER_BATCH
        self._steps = [
            (
                cells,
                self.rows(cells[0], cells[-1] + 1),
                self._starts[cells] - self._starts[cells[0]],
            )
            for cells in (
                nonempty_cells[batch_ids == batch_id]
                for batch_id in np.unique(batch_ids)
            )
        ]

    def rows(self, first_cell: int, end_cell: int) -> np.ndarray:
        return self._rows[self._starts[first_cell] : self._starts[end_cell]]

    def sums(self, grad_hess: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._starts) - 1, grad_hess.dtype)
        for cells, row_indices, starts in self._steps:
            sums[cells] = np.add.reduceat(
                grad_hess.take(row_indices, mode="wrap"), starts
            )
        return sums


def _cell_counts(bins: np.ndarray, layout: Histograms) -> np.ndarray:
    sizes = np.diff(layout.offsets)
    return np.concatenate(
        [
            np.bincount(feature_bins, minlength=size)
            for feature_bins, size in zip(bins, sizes)
        ]
    )
