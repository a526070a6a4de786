"""Feature bundling: encode several features' bins as one code, so one addition updates them all.

Histogram construction dominates the cost of boosting. A bundle's joint histogram has a cell for
each combination of its features' bins, and its marginals are the per-feature histograms.
Derivatives are summed exactly, so the marginals are exact too.

Each row's codes are bit-packed into a few words to reduce memory use and reads. Rows are aggregated
for one node and a few bundles at a time, so the histograms fit in the CPU cache at any tree depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

from propensa.models.trees import Histograms

# Keeps a bundle's histogram for one node within the fastest CPU cache.
_MAX_CELLS = 2**12
_BUNDLES_PER_BATCH = 6
_ROWS_PER_BATCH = 2**14
_MAX_FETCHED_ROWS = 2**17
_WORD_BITS = 64


class FeatureBundles:
    """Bit-packing scheme that stores features in ``width`` words per row, with shape (word, row)."""

    def __init__(self, features: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes, self.members = sizes, []
        for feature in sorted(features, key=lambda feature: -sizes[feature]):
            for members in self.members:
                if sizes[members].prod() * sizes[feature] <= _MAX_CELLS:
                    members.append(feature)
                    break
            else:
                self.members.append([feature])
        self._owners = {
            feature: bundle
            for bundle, members in enumerate(self.members)
            for feature in members
        }
        self._cells = [int(sizes[members].prod()) for members in self.members]
        self._bits = np.cumsum(
            [0, *((num_cells - 1).bit_length() for num_cells in self._cells)]
        ).tolist()
        self.width = math.ceil(self._bits[-1] / _WORD_BITS)

    def pack(self, bins: np.ndarray) -> np.ndarray:
        words = np.zeros((self.width, bins.shape[1]), np.uint64)
        for first_bit, end_bit, members in zip(
            self._bits, self._bits[1:], self.members
        ):
            codes = np.ravel_multi_index(
                tuple(bins[members]), self.sizes[members]
            ).view(np.uint64)
            word, shift = divmod(first_bit, _WORD_BITS)
            words[word] |= codes << shift
            if end_bit > (word + 1) * _WORD_BITS:
                words[word + 1] |= codes >> (_WORD_BITS - shift)
        return words

    def bins(self, words: np.ndarray, feature: int) -> np.ndarray:
        """Decode one feature's bin index for each row."""
        members = self.members[bundle := self._owners[feature]]
        size, *trailing_sizes = self.sizes[members[members.index(feature) :]].tolist()
        bins = np.empty(words.shape[1], np.uint8)
        for row_slice in row_batch_slices(len(bins)):
            codes = self._codes(words[:, row_slice], bundle).astype(
                np.uint16
            ) // math.prod(trailing_sizes)
            # In NumPy, division by a constant is much faster than modulo.
            bins[row_slice] = codes - codes // size * size
        return bins

    def unpack(self, words: np.ndarray, features: Iterable[int]) -> np.ndarray:
        """Decode the bins of ``features`` with shape (feature, row), leaving other features zero."""
        bins = np.zeros((len(self.sizes), words.shape[1]), np.uint8)
        for feature in features:
            bins[feature] = self.bins(words, feature)
        return bins

    def in_blocks(
        self, words: np.ndarray, features: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice with the bins of only ``features``, shaped (feature, row)."""
        for row_slice in row_batch_slices(words.shape[1]):
            yield row_slice, self.unpack(words[:, row_slice], features)[features]

    def add_up(
        self,
        layout: Histograms,
        words: np.ndarray,
        row_indices: np.ndarray | None,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        histograms: np.ndarray,
    ) -> None:
        """Fill ``histograms`` from the rows in ``row_indices``, or from all rows at the root if None."""
        histograms.fill(0)
        self.scatter(layout, words, row_indices, nodes, grad_hess, histograms)
        layout.accumulate(histograms)

    def scatter(
        self,
        layout: Histograms,
        words: np.ndarray,
        row_indices: np.ndarray | None,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        histograms: np.ndarray,
    ) -> None:
        """Scatter-add the selected rows' derivatives into their bins, for the layout's features only."""
        offsets = dict(zip(layout.features.tolist(), layout.offsets.tolist()))
        used_bundles = sorted({self._owners[feature] for feature in offsets})
        for node, batch_words, batch_grad_hess in _iter_node_batches(
            words, row_indices, nodes, grad_hess
        ):
            for feature, marginal in self._sums_by_bin(
                used_bundles, batch_words, batch_grad_hess
            ):
                if feature in offsets:
                    histograms[
                        node, offsets[feature] : offsets[feature] + len(marginal)
                    ] += marginal

    def _sums_by_bin(
        self, bundles: Iterable[int], words: np.ndarray, grad_hess: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each feature in ``bundles`` with its histogram over all the given rows."""
        joint_histograms = np.empty((_BUNDLES_PER_BATCH, _MAX_CELLS), complex)
        for bundle_batch in batched(bundles, len(joint_histograms)):
            joint_histograms.fill(0)
            for row_slice in row_batch_slices(len(grad_hess)):
                batch_words = words[:, row_slice]
                batch_grad_hess = grad_hess[row_slice]
                for bundle, cells in zip(bundle_batch, joint_histograms):
                    np.add.at(cells, self._codes(batch_words, bundle), batch_grad_hess)
            for bundle, cells in zip(bundle_batch, joint_histograms):
                yield from self._margins(bundle, cells)

    def _codes(self, words: np.ndarray, bundle: int) -> np.ndarray:
        first_bit, end_bit = self._bits[bundle : bundle + 2]
        word, shift = divmod(first_bit, _WORD_BITS)
        codes = words[word] >> shift
        if end_bit > (word + 1) * _WORD_BITS:
            codes |= words[word + 1] << (_WORD_BITS - shift)
        codes &= 2 ** (end_bit - first_bit) - 1
        return codes.view(np.int64)

    def _margins(
        self, bundle: int, cells: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        *leading_features, last_feature = self.members[bundle]
        remaining = cells[: self._cells[bundle]]
        for feature in leading_features:
            remaining = remaining.reshape(self.sizes[feature], -1)
            yield feature, remaining.sum(axis=1)
            remaining = remaining.sum(axis=0)
        yield last_feature, remaining


def row_batch_slices(row_count: int) -> list[slice]:
    """Split ``row_count`` rows into slices small enough to fit in the CPU cache."""
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, row_count, _ROWS_PER_BATCH)
    ]


def _iter_node_batches(
    words: np.ndarray,
    row_indices: np.ndarray | None,
    nodes: np.ndarray,
    grad_hess: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (node, words, derivatives) for the selected rows, in batches that each cover one node."""
    if row_indices is None:
        yield 0, words, grad_hess
        return
    selected_nodes = nodes.take(row_indices)
    for node in range(int(selected_nodes.max(initial=0)) + 1):
        node_rows = row_indices.compress(selected_nodes == node)
        for start in range(0, len(node_rows), _MAX_FETCHED_ROWS):
            batch_rows = node_rows[start : start + _MAX_FETCHED_ROWS]
            yield node, words.take(batch_rows, axis=1, mode="wrap"), grad_hess.take(
                batch_rows
            )
