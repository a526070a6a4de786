"""Sentence splitting and a string subsequence kernel for comparing sentences.

The kernel (Lodhi et al., "Text classification using string kernels") sums over the fixed-length
subsequences common to two strings, with a decay factor for each skipped character. Spaces are
ordinary characters, so subsequences can cross word boundaries, and a space inside an insult is
penalized no more than an inserted letter. Gaps are bounded (Seewald and Kleedorfer, "Lambda
pruning"), which makes the running time linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from propensa.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sort_and_group_hashes,
    to_texts,
    utf8_bytes,
)
from propensa.llm.words import mix_bits

# Leetspeak substitutions and sentence-ending characters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_SENTENCE_TERMINATORS = b".!?\n"
_MIN_SPACED_LETTERS = 4
# Search batches and prefilter tables are both sized to fit in the CPU cache.
_CHARS_PER_BATCH = 2**13
_PREFILTER_BITS = 18


class Sentences(NamedTuple):
    """The sentences in a batch, with the offset of each text's first sentence."""

    strings: pa.StringArray
    offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into lowercase sentences of any length, with a single space around each word.

    Strips ASCII punctuation, maps leetspeak to letters, and merges four or more consecutive single
    letters into one word. Null text yields no sentences.
    """
    lowered = pc.utf8_lower(texts).fill_null("")
    data, byte_offsets = utf8_bytes(pc.binary_join_element_wise(lowered, "", "\n"))
    byte_values = np.frombuffer(data, np.uint8)
    is_space = byte_values <= ord(" ")
    mapped_chars = (
        _LEETSPEAK_MAP.get(character, character) for character in map(chr, range(256))
    )
    translation_table = bytes(
        ord(c) if c.isalpha() or not c.isascii() else 0 for c in mapped_chars
    )
    letters = np.frombuffer(data.translate(translation_table), np.uint8)

    # Each whitespace byte ends a possibly empty word. From here on, offsets count letters only.
    non_letter_positions = np.flatnonzero(letters == 0)
    separators = np.flatnonzero(is_space[non_letter_positions])
    space_positions = non_letter_positions[separators]
    word_ends = space_positions - separators
    is_terminator = np.isin(np.arange(256), list(_SENTENCE_TERMINATORS))
    sentence_ends = word_ends[
        is_terminator[byte_values[space_positions]]
        | is_terminator[byte_values[space_positions - 1]]
    ]
    text_offsets = byte_offsets - np.searchsorted(non_letter_positions, byte_offsets)

    word_ends = word_ends[np.diff(word_ends, prepend=0) > 0]
    letters = letters.compress(letters != 0)
    word_offsets = np.append(
        0, word_ends[~_spaced_letter_mask(word_ends, text_offsets)]
    )
    first_words = np.unique(np.searchsorted(word_offsets, np.append(0, sentence_ends)))
    sentence_starts = word_offsets[first_words]
    spaced = np.insert(
        letters, np.append(word_offsets[:-1], sentence_starts[1:]), ord(" ")
    )
    strings = to_texts(
        spaced, sentence_starts + first_words + np.arange(len(first_words))
    )
    return Sentences(strings, np.searchsorted(sentence_starts, text_offsets))


def _spaced_letter_mask(word_ends: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Flag word ends that fall inside a long run of single-letter words in the same text."""
    is_single_letter = np.diff(word_ends, prepend=0) == 1
    inner_indices = np.flatnonzero(is_single_letter[:-1] & is_single_letter[1:])
    inner_indices = inner_indices[~np.isin(word_ends[inner_indices], text_offsets)]
    run_ids = np.cumsum(np.diff(inner_indices, prepend=-2) > 1)
    mask = np.zeros(len(word_ends), bool)
    mask[inner_indices[np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS - 1]] = True
    return mask


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel parameters: subsequence ``length``, ``decay`` per skip and ``max_gap`` total skips."""

    length: int = 6
    decay: float = 0.6
    max_gap: int = 3


class Matches(NamedTuple):
    """Landmark subsequence matches, each with its string index and first and last position."""

    strings: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


class Landmarks:
    """Index of short reference strings, for evaluating the kernel against all of them at once.

    The search extends all subsequences of a text one character at a time. A hash prefilter for each
    prefix length prunes nearly all candidates that are not a prefix of a landmark subsequence.
    """

    def __init__(self, strings: list[str], kernel: SubsequenceKernel) -> None:
        self.strings, self.kernel = strings, kernel
        self._sieves = np.ones((kernel.length, 2**_PREFILTER_BITS), bool)
        for length, prefilter in enumerate(self._sieves, start=1):
            # A prefix must leave enough characters in the landmark to complete the subsequence.
            prefixes = [
                string[: max(len(string) - kernel.length + length, 0)]
                for string in strings
            ]
            landmark_ids, _, _, hashes, weights = self._search(
                pa.array(prefixes, pa.string()), length
            )
            prefilter[:] = False
            prefilter[_prefilter_slots(hashes)] = True
        order, self._offsets = sort_and_group_hashes(hashes)
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._known = pd.Index(hashes[order[self._offsets[:-1]]])

    def matches(self, strings: pa.Array) -> Matches:
        """Find all landmark subsequence matches in the strings, each with its subsequence index."""
        candidates = self._search(strings, self.kernel.length)
        indices = self._known.get_indexer(candidates.subsequences)
        return Matches(
            *(
                column[indices >= 0]
                for column in candidates._replace(subsequences=indices)
            )
        )

    def similarities(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix of shape (n_strings, n_landmarks)."""
        matches = self.matches(strings)
        kernel_matrix = np.zeros((len(strings), len(self.strings)))
        counts = np.diff(self._offsets)[matches.subsequences]
        entries = concat_ranges(self._offsets[matches.subsequences], counts)
        products = matches.weights.repeat(counts) * self._weights[entries]
        np.add.at(
            kernel_matrix,
            (matches.strings.repeat(counts), self._owners[entries]),
            products,
        )
        return kernel_matrix

    def subsequence_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute each subsequence's contribution to a weighted sum of the kernel values."""
        return segment_sums(self._weights * coefficients[self._owners], self._offsets)

    def _search(self, strings: pa.Array, length: int) -> Matches:
        """Find the subsequences within each string that pass the prefilters, identified by hash."""
        (chars, offsets), kernel = code_points(strings), self.kernel
        span = _CHARS_PER_BATCH + length + kernel.max_gap
        padded = np.append(chars, np.zeros(span - _CHARS_PER_BATCH, chars.dtype))
        batch_starts = range(0, len(chars) + 1, _CHARS_PER_BATCH)
        batch_results = (
            self._grow(padded[start : start + span], start, length)
            for start in batch_starts
        )
        starts, gaps, hashes = map(np.concatenate, zip(*batch_results))

        string_ids = np.searchsorted(offsets, starts, side="right") - 1
        starts -= offsets[string_ids]
        candidates = Matches(
            string_ids, starts, starts + length - 1 + gaps, hashes, kernel.decay**gaps
        )
        in_bounds = candidates.lasts < np.diff(offsets)[string_ids]
        return Matches(*(column[in_bounds] for column in candidates))

    def _grow(
        self, chars: np.ndarray, batch_start: int, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start positions, gap sizes and hashes of candidates, ordered by gap size."""
        n_gap_sizes = self.kernel.max_gap + 1
        hash_terms = (
            mix_bits(np.arange(1, length + 1, dtype=np.uint64))[:, None] * chars
        )
        starts = np.arange(len(chars) - length - self.kernel.max_gap)
        hashes = hash_terms[0, starts]
        counts = [len(starts)] + [0] * (n_gap_sizes - 1)
        for position in range(1, length):
            extended = []
            # Any prefix with at most `gap` skips can be extended by the character at this offset.
            for gap, end in enumerate(np.cumsum(counts)):
                new_hashes = hashes[:end] + hash_terms[position, position + gap :].take(
                    starts[:end]
                )
                (passed,) = (
                    self._sieves[position].take(_prefilter_slots(new_hashes)).nonzero()
                )
                extended.append((starts.take(passed), new_hashes.take(passed)))
            counts = [len(group_starts) for group_starts, _ in extended]
            starts, hashes = map(np.concatenate, zip(*extended))
        return batch_start + starts, np.arange(n_gap_sizes).repeat(counts), hashes


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _PREFILTER_BITS).view(np.int64)


class Passages:
    """Sliding windows over sentences, up to ``2 * stride`` characters long, with one stride overlap.

    A short sentence is a single passage. In a longer one, every span of ``stride`` characters is
    fully contained in some passage, so an insult is neither split nor diluted by a long sentence.
    """

    def __init__(self, sentences: Sentences, stride: int) -> None:
        self.sentences = sentences.strings
        self.stride = stride
        lengths = pc.utf8_length(sentences.strings).to_numpy()
        self._firsts = lengths_to_offsets(np.maximum((lengths - 1) // stride, 1))
        self.offsets = self._firsts[sentences.offsets]

    def sums(self, matches: Matches, values: np.ndarray) -> np.ndarray:
        """Sum the values of the matches fully contained in each passage."""
        n_passages = np.diff(self._firsts)[matches.strings]
        sums = np.zeros(self._firsts[-1])
        for index in (matches.firsts // self.stride - 1, matches.firsts // self.stride):
            is_contained = (
                (0 <= index)
                & (index < n_passages)
                & (matches.lasts < (index + 2) * self.stride)
            )
            np.add.at(
                sums,
                (self._firsts[matches.strings] + index)[is_contained],
                values[is_contained],
            )
        return sums

    def string(self, passage_id: int) -> str:
        sentence_id = np.searchsorted(self._firsts, passage_id, side="right") - 1
        start = (passage_id - self._firsts[sentence_id]) * self.stride
        return self.sentences[sentence_id].as_py()[start : start + 2 * self.stride]
