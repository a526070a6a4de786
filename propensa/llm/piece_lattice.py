"""Viterbi decoding over a text's piece lattice, using max-plus algebra.

The state at a chunk boundary is the piece covering the preceding character, together with its
overhang past the boundary. A chunk's transfer matrix holds the best path weight from each entry
state to each exit state. Max-plus multiplication is associative, so the matrices can be combined by
tree reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensa.llm.arrays import (
    code_points,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    to_lists,
    to_texts,
    utf8_bytes,
)
from propensa.llm.piece_vocabulary import SPACE_MARKER, NO_PIECE, PieceVocabulary

_LATTICE_BYTES = 2**17


class TransferMatrix(NamedTuple):
    """A chunk's ``weights[entry, exit]`` and each exit state's overhang in characters."""

    weights: np.ndarray
    overhangs: np.ndarray


def encode(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    """Return the best-path piece ids of each normalized text, encoding each distinct word once."""
    data, offsets = utf8_bytes(texts)
    word_starts = _find_word_starts(data) if vocabulary.splits_words else offsets[:0]
    bounds = np.sort(np.concatenate([word_starts, offsets]), kind="stable")
    words = to_texts(data, bounds).dictionary_encode()
    batches = (
        words.dictionary[span] for span in text_slices(words.dictionary, _LATTICE_BYTES)
    )
    paths = pa.concat_arrays(
        [_viterbi_backtrack(vocabulary, batch) for batch in batches]
    ).take(words.indices)
    return to_lists(
        pc.list_flatten(paths), list_offsets(paths)[np.searchsorted(bounds, offsets)]
    )


def build_transfer_matrix(
    vocabulary: PieceVocabulary, text: str, start: int, end: int
) -> TransferMatrix:
    """Build the transfer matrix for the chunk ``text[start:end]``.

    ``text`` must include one maximum piece length of context around the chunk. Complete words
    inside the chunk add the same weight to every matrix entry, so they are skipped.
    """
    first_space = text.find(SPACE_MARKER, start + vocabulary.longest)
    last_space = text.rfind(SPACE_MARKER, 0, max(end - vocabulary.longest, 0))
    has_inner_words = 0 < first_space < last_space and SPACE_MARKER not in (
        text[first_space - 1],
        text[last_space - 1],
    )
    if has_inner_words and vocabulary.splits_words:
        text, end = text[:first_space] + text[last_space:], end - (
            last_space - first_space
        )
    entry_ends, entry_ids = _get_boundary_states(vocabulary, text, start)
    exit_ends, exit_ids = _get_boundary_states(vocabulary, text, end)

    suffixes = pa.array([text[entry_end:end] for entry_end in entry_ends], pa.string())
    scores, last_ids, start_nodes = _viterbi_forward(
        vocabulary, *code_points(suffixes), entry_ids
    )
    nodes = (
        (start_nodes - entry_ends)[:, None] + exit_ends - vocabulary.lengths[exit_ids]
    ).ravel()
    allowed = vocabulary.may_follow(last_ids[nodes], np.tile(exit_ids, len(entry_ids)))
    weights = np.where(allowed, scores[nodes], -np.inf).reshape(
        len(entry_ids), len(exit_ids)
    )
    return TransferMatrix(weights + vocabulary.weights[exit_ids], exit_ends - end)


def find_best_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path from the text's single entry state.

    Adjacent matrices are multiplied pairwise, halving their number. As the recursion unwinds, each
    product's known entry and exit states determine the best state between its two factors.
    """
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    product_exits = find_best_exit_states([*products, *matrices[2 * len(pairs) :]])
    exits = []
    for (left, right), entry_state, exit_state in zip(
        pairs, [0, *product_exits], product_exits
    ):
        exits += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return exits + product_exits[len(pairs) :]


def _get_boundary_states(
    vocabulary: PieceVocabulary, text: str, boundary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and id of each piece covering the character before the boundary."""
    if not boundary:
        return np.array([0]), np.array([NO_PIECE])
    context_start = max(boundary - vocabulary.longest, 0)
    char_codes = np.array(
        [ord(char) for char in text[context_start : boundary + vocabulary.longest]]
    )
    matches = vocabulary.occurrences(char_codes, np.arange(len(char_codes), 0, -1))
    starts, ids = map(np.concatenate, zip(*matches))
    ends = context_start + starts + vocabulary.lengths[ids]
    covers_boundary = (context_start + starts < boundary) & (ends >= boundary)
    return ends[covers_boundary], ids[covers_boundary]


def _viterbi_forward(
    vocabulary: PieceVocabulary,
    char_codes: np.ndarray,
    offsets: np.ndarray,
    entry_ids: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best score and last piece id at each lattice node, and each text's start node.

    A text of n characters has n + 1 nodes. All texts advance by one character per step.
    """
    lengths = np.diff(offsets)
    text_ids = np.arange(len(offsets) - 1)
    positions = np.arange(len(char_codes)) - np.repeat(offsets[:-1], lengths)
    matches = vocabulary.occurrences(
        char_codes, np.repeat(lengths, lengths) - positions
    )
    starts, ids = map(np.concatenate, zip(*matches))
    steps = positions.astype(np.min_scalar_type(lengths.max()))[starts]
    order = np.argsort(steps, kind="stable")
    sources = (starts + np.repeat(text_ids, lengths)[starts])[order]
    ids = ids[order]
    targets = sources + vocabulary.lengths[ids]
    weights = vocabulary.weights[ids]

    start_nodes = offsets[:-1] + text_ids
    scores = np.full(len(char_codes) + len(lengths), -np.inf)
    last_ids = np.full(len(scores), NO_PIECE, np.int32)
    scores[start_nodes], last_ids[start_nodes] = 0, entry_ids
    step_offsets = lengths_to_offsets(np.bincount(steps))
    for step in map(slice, step_offsets[:-1], step_offsets[1:]):
        source, target = sources[step], targets[step]
        new_scores = scores[source] + weights[step]
        allowed = vocabulary.may_follow(last_ids[source], ids[step])
        improved = np.flatnonzero(allowed & (new_scores > scores[target]))
        scores[target[improved]], last_ids[target[improved]] = (
            new_scores[improved],
            ids[step][improved],
        )
    return scores, last_ids, start_nodes


def _viterbi_backtrack(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    """Backtrack each text's best path. Unknown characters use byte fallback where available."""
    char_codes, offsets = code_points(texts)
    _, last_ids, _ = _viterbi_forward(vocabulary, char_codes, offsets, NO_PIECE)
    ids_by_start = np.full(len(char_codes), NO_PIECE, np.int32)
    text_ids = np.arange(len(texts))
    positions = offsets[1:]
    while (active := positions > offsets[text_ids]).any():
        text_ids = text_ids[active]
        positions = positions[active]
        ids = last_ids[positions + text_ids]
        positions = positions - vocabulary.lengths[ids]
        ids_by_start[positions] = ids

    counts = (ids_by_start != NO_PIECE).astype(np.int64)
    if vocabulary.byte_ids is None:
        return to_lists(
            np.repeat(ids_by_start, counts), lengths_to_offsets(counts)[offsets]
        )
    unk_positions = np.flatnonzero(ids_by_start == vocabulary.unknown)
    counts[unk_positions] += np.searchsorted(
        [0x80, 0x800, 0x10000], char_codes[unk_positions], side="right"
    )
    ids = np.repeat(ids_by_start, counts)
    id_offsets = lengths_to_offsets(counts)
    unk_bytes = np.frombuffer(
        char_codes[unk_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[concat_ranges(id_offsets[unk_positions], counts[unk_positions])] = (
        vocabulary.byte_ids[unk_bytes]
    )
    return to_lists(ids, id_offsets[offsets])


def _find_word_starts(data: bytes) -> np.ndarray:
    """Return the byte offsets of space markers not directly preceded by another space marker."""
    values = np.frombuffer(data, np.uint8)
    marker = SPACE_MARKER.encode()
    positions = np.flatnonzero(values == marker[0])
    positions = positions[
        (values[positions + 1] == marker[1]) & (values[positions + 2] == marker[2])
    ]
    return positions[np.diff(positions, prepend=-len(marker)) != len(marker)]
