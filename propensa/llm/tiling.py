"""Greedy string tiling with running Karp-Rabin matching (Wise, "String similarity via greedy
string tiling and running Karp-Rabin matching").

Each iteration records the longest common run of unmarked tokens as a tile and marks it in both
sequences. Tiles can appear in any order, so a passage still matches if its parts are reordered.
"""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from propensa.llm.arrays import lengths_to_offsets
from propensa.llm.words import GOLDEN

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks marked tokens and computes Karp-Rabin window hashes."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        terms = tokens * np.cumprod(np.full(len(tokens), GOLDEN))
        self._sums = np.append(np.uint64(0), np.cumsum(terms))
        self._rescale = np.cumprod(np.full(len(tokens), _GOLDEN_INVERSE))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows with no marked tokens."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._rescale[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_length: int) -> list[Tile]:
    """Return the tiles of two token hash sequences, longest first, then by position in ``item``."""
    sequences = (_TokenSequence(item), _TokenSequence(doc))
    tiles = []
    max_length = min(len(item), len(doc))
    while max_length >= min_length and len(_common_hashes(sequences, min_length)):
        length = min_length
        while length < max_length:
            mid = (length + max_length + 1) // 2
            n_matches = len(_common_hashes(sequences, mid))
            length, max_length = (mid, max_length) if n_matches else (length, mid - 1)
        tiles += _mark_matches(sequences, length)
        max_length = length - 1
    return tiles


def _common_hashes(
    sequences: tuple[_TokenSequence, _TokenSequence], length: int
) -> np.ndarray:
    (_, item_hashes), (_, doc_hashes) = (
        sequence.free_windows(length) for sequence in sequences
    )
    if not len(item_hashes):
        return item_hashes
    item_hashes.sort()
    return doc_hashes[
        item_hashes.take(np.searchsorted(item_hashes, doc_hashes), mode="clip")
        == doc_hashes
    ]


def _mark_matches(
    sequences: tuple[_TokenSequence, _TokenSequence], length: int
) -> list[Tile]:
    """Mark and return non-overlapping matches of this length, verified token by token."""
    item, doc = sequences
    starts, hashes = doc.free_windows(length)
    is_match = np.isin(hashes, _common_hashes(sequences, length))
    starts_by_hash, tiles = defaultdict(deque), []
    for start, window_hash in zip(starts[is_match].tolist(), hashes[is_match].tolist()):
        starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(
        *(column.tolist() for column in item.free_windows(length))
    ):
        if window_hash not in starts_by_hash or not item.is_free(start, length):
            continue
        item_tokens = item.tokens[start : start + length]
        candidates = starts_by_hash[window_hash]
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        for pos in candidates:
            if (
                doc.is_free(pos, length)
                and (doc.tokens[pos : pos + length] == item_tokens).all()
            ):
                item.marked[start : start + length] = doc.marked[pos : pos + length] = (
                    True
                )
                tiles.append(Tile(start, pos, length))
                break
    return tiles
