"""Word shingling, circulant MinHash signatures and exact Jaccard similarity checks.

Circulant MinHash (Li and Li, "C-MinHash: Improving minwise hashing with circulant permutation")
needs two permutations instead of one per coordinate. The first randomizes the set's elements, and
coordinate ``k`` is the set's minimum under the second, circularly shifted by ``k`` positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from propensa.llm.arrays import Texts, distinct
from propensa.llm.words import combine_hashes, split_words

_SHINGLES_PER_BATCH = 2048


def build_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    window_starts, offsets = words.windows(width)
    hashes = words.window_hashes(window_starts, width)
    shingle_sets = [
        _sorted_unique(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    word_counts = words.counts
    for i in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        shingle_sets[i] = words.window_hashes(words.offsets[[i]], word_counts[i])
    return shingle_sets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class CirculantMinHash:
    """The two C-MinHash permutations for signatures of length ``bands * rows``.

    ``circulant`` is padded with its own prefix, so all shifts of a position are contiguous.
    """

    initial: np.ndarray
    circulant: np.ndarray
    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls,
        threshold: float,
        rows: int,
        miss_rate: float,
        seed: int,
        universe: int = 2**21,
    ) -> CirculantMinHash:
        """Use enough bands to cap the false-negative rate at ``miss_rate`` at the threshold."""
        bands = math.ceil(
            math.log(miss_rate) / math.log(max(1 - threshold**rows, miss_rate))
        )
        rng = np.random.default_rng(seed)
        initial, circulant = (
            rng.permutation(universe).astype(np.int32) for _ in range(2)
        )
        return cls(
            initial, np.resize(circulant, universe + bands * rows - 1), bands, rows
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signatures as an array indexed by (set, coordinate)."""
        universe = len(self.initial)
        shifts = sliding_window_view(self.circulant, self.bands * self.rows)
        signatures = np.full((len(shingle_sets), shifts.shape[1]), universe, np.int32)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                positions = self.initial[
                    shingles[start : start + _SHINGLES_PER_BATCH] % universe
                ]
                np.minimum(signature, shifts[positions].min(axis=0), out=signature)
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Hash each band's number and coordinates into an LSH bucket, indexed by (set, band)."""
        banded = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(len(shingle_sets), self.bands, self.rows)
        )
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            buckets = combine_hashes(buckets, banded[:, :, row])
        return buckets.view(np.int64)


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Given non-empty sets, return the index pairs with exact Jaccard similarity >= threshold."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    _, shingles = distinct(np.concatenate(shingle_sets))

    # A set with too many unshared shingles cannot reach the threshold. This prunes most sets.
    is_shared = np.bincount(shingles)[shingles] > 1
    shared_counts = np.bincount(set_ids[is_shared], minlength=len(shingle_sets))
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    candidates = np.flatnonzero(is_candidate)
    mask = is_shared & is_candidate[set_ids]
    rows, (shared_shingles, columns) = np.searchsorted(
        candidates, set_ids[mask]
    ), distinct(shingles[mask])

    intersection = np.zeros((len(candidates), len(candidates)), np.int64)
    batch_size = max(2**22 // max(len(candidates), 1), 1)
    for start in range(0, len(shared_shingles), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(candidates), min(batch_size, len(shared_shingles) - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[candidates, None] + sizes[candidates] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    left, right = np.triu(is_similar, 1).nonzero()
    return candidates[left], candidates[right]
