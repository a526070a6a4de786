"""Row-major layout of one model's training data, for building histograms of small, deep nodes.

The rows of a deep node are non-contiguous and slow to gather, so each row's codes are stored
contiguously and read in one access. A code packs the bins of two features into two bytes and
directly indexes their joint histogram, whose marginals are the per-feature histograms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from propensa.models.bundles import FeatureBundles
from propensa.models.trees import (
    Histograms,
    pack_derivatives,
    count_packing_chunks,
    unpack_derivatives,
)

_CODES_PER_WORD = 4
_ROWS_PER_FETCH = 2**11
_CODES_PER_BATCH = 2**15
_MAX_BATCH_ROWS = 2**15
# Many low-cardinality features fit in one bundle, in which case bundles are faster than pairs.
_MAX_PAIRS_PER_BUNDLE = 1.4


class PairedRows:
    """Bins of a layout's features, packed at one byte per feature with shape (row, word)."""

    def __init__(
        self, layout: Histograms, bundles: FeatureBundles, words: np.ndarray
    ) -> None:
        bin_counts = np.diff(layout.offsets)
        narrow, wide = _pair_features(bin_counts)
        heights = bin_counts[narrow].max(axis=1)
        widths = bin_counts[wide].max(axis=1)
        self._layout = layout
        self._shapes = list(zip(heights.tolist(), widths.tolist()))

        word_axes = zip(narrow, heights, wide, widths)
        bin_features = np.concatenate(
            [np.append(a.repeat(m), b.repeat(n)) for a, m, b, n in word_axes]
        )
        _, starts = np.unique(bin_features, return_index=True)
        self._places = (starts - layout.offsets[:-1]).repeat(bin_counts) + np.arange(
            bin_counts.sum()
        )

        strides = np.uint16(widths)[:, None, None]
        offsets = np.uint16(np.outer(heights * widths, np.arange(_CODES_PER_WORD)))[
            ..., None
        ]
        codes = np.empty((words.shape[1], *narrow.shape), np.uint16)
        for block, bins in bundles.in_blocks(words, layout.features):
            codes[block] = (offsets + bins[narrow] * strides + bins[wide]).transpose(
                2, 0, 1
            )
        self._words = codes.view(np.uint64)[..., 0]

    @staticmethod
    def suits(layout: Histograms, bundles: FeatureBundles) -> bool:
        """Return whether a word's cell indices fit in 16 bits and the pair-to-bundle ratio is low."""
        bin_counts = np.diff(layout.offsets)
        has_few_pairs = _pair_features(bin_counts)[
            0
        ].size <= _MAX_PAIRS_PER_BUNDLE * len(bundles.members)
        return has_few_pairs and _CODES_PER_WORD * bin_counts.max() ** 2 <= 2**16

    def add_up(
        self,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        hist: np.ndarray,
    ) -> None:
        """Fill ``hist`` with the histogram of the rows at ``row_indices``."""
        hist.fill(0)
        for node, rows, batch_grad_hess in _iter_node_batches(
            row_indices, nodes, grad_hess
        ):
            hist[node] += unpack_derivatives(
                self._margins(self._fetch(rows), pack_derivatives(batch_grad_hess))
            )
        self._layout.accumulate(hist)

    def _fetch(self, rows: np.ndarray) -> np.ndarray:
        """Gather the codes of the given rows, grouped by word."""
        gathered = np.empty((len(self._shapes), len(rows)), np.uint64)
        for start in range(0, len(rows), _ROWS_PER_FETCH):
            batch = slice(start, start + _ROWS_PER_FETCH)
            gathered[:, batch] = self._words.take(rows[batch], axis=0, mode="wrap").T
        return gathered.view(np.uint16)

    def _margins(self, codes_by_word: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        weights = grad_hess.repeat(_CODES_PER_WORD)
        marginals = []
        for codes, shape in zip(codes_by_word, self._shapes):
            joint = np.zeros((_CODES_PER_WORD, *shape), grad_hess.dtype)
            for start in range(0, len(codes), _CODES_PER_BATCH):
                batch = slice(start, start + _CODES_PER_BATCH)
                np.add.at(joint.ravel(), codes[batch].astype(np.intp), weights[batch])
            marginals += (
                np.add.reduce(joint, axis=2).ravel(),
                np.add.reduce(joint, axis=1).ravel(),
            )
        return np.concatenate(marginals).take(self._places)


def _pair_features(bin_counts: np.ndarray) -> np.ndarray:
    """Pair low- with high-cardinality features to minimize the number of joint histogram cells.

    Returns feature indices with shape (side, word, code), padded with the feature with fewest bins.
    """
    by_size = np.argsort(bin_counts, kind="stable")
    padded = np.pad(by_size, (-len(bin_counts) % (2 * _CODES_PER_WORD), 0), mode="edge")
    narrow, wide = padded.reshape(2, -1)
    return np.stack([narrow, wide[::-1]]).reshape(2, -1, _CODES_PER_WORD)


def _iter_node_batches(
    row_indices: np.ndarray, nodes: np.ndarray, grad_hess: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (node, row indices, derivatives) in single-node batches sized for integer packing."""
    row_nodes = nodes.take(row_indices)
    for node in range(int(row_nodes.max(initial=0)) + 1):
        node_rows = row_indices.compress(row_nodes == node)
        for batch in _equal_slices(
            len(node_rows), math.ceil(len(node_rows) / _MAX_BATCH_ROWS)
        ):
            rows = node_rows[batch]
            batch_grad_hess = grad_hess.take(node_rows[batch], mode="wrap")
            for chunk in _equal_slices(
                len(rows), count_packing_chunks(batch_grad_hess)
            ):
                yield node, rows[chunk], batch_grad_hess[chunk]


def _equal_slices(length: int, count: int) -> list[slice]:
    return [slice(length * n // count, length * (n + 1) // count) for n in range(count)]
