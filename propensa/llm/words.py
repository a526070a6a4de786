"""Tokenise batches of texts and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from propensa.llm.arrays import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
    to_texts,
    utf8_bytes,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Longer words are rare, so they are hashed individually rather than in vectorised 8-byte steps.
_LONG_WORD_BYTES = 32
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix_bits(first * GOLDEN + second)


class Words(NamedTuple):
    """A tokenised batch. Text ``t`` has the words from ``offsets[t]`` up to ``offsets[t + 1]``.

    Word ``w`` is ``data[starts[w]:ends[w]]`` and is always followed by a separator.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``width``-word windows, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def window_hashes(
        self, window_starts: np.ndarray, width: int, seed: int = 1
    ) -> np.ndarray:
        """Hash the windows at ``window_starts``. Different seeds give independent hashes."""
        hashes = np.full(len(window_starts), seed, np.uint64)
        for step in range(width):
            hashes = combine_hashes(hashes, self.hashes[step:][window_starts])
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_texts(self.data, boundaries).take(2 * indices)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        selected = self.spellings(np.flatnonzero(keep_mask))
        return pc.binary_join(
            to_lists(selected, lengths_to_offsets(keep_mask)[self.offsets]), " "
        )


def split_words(texts: Texts, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on runs of ASCII ``separators``, which must include the space.

    A null text has no words.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    data, text_offsets = utf8_bytes(padded)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        _hash_words(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        data,
        starts,
        ends,
    )


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts

    def load_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]

    hashes = combine_hashes(lengths.view(np.uint64), load_chunks(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = combine_hashes(
            hashes[pending],
            load_chunks(starts[pending] + offset, lengths[pending] - offset),
        )
        pending = pending[lengths[pending] > offset + 8]
    long_words = (data[start:end] for start, end in zip(starts[pending], ends[pending]))
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return hashes
