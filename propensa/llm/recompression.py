"""Recompression of word sequences, used to compute anchors and signatures for window matching.

Recompression (Jez, "Recompression: a simple and powerful technique for word equations") compresses
a sequence in rounds. Run compression replaces each maximal run of a symbol with a single symbol.
Pair compression partitions the alphabet into left and right symbols and replaces each adjacent
left-right pair. Here a new symbol is the hash of what it replaces, and one bit of that hash decides
its side, so all tasks produce the same symbols without sharing a dictionary.

Surrounding context only affects how a window is rewritten at its two ends. Trimming the
context-dependent symbol from each end in every round leaves the window's interior, which is
identical wherever the window occurs. The anchor, a high-level symbol of that interior, identifies
candidate duplicates. The symbols trimmed until the interior is empty encode the entire window, so
they are used to verify the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from propensa.llm.words import combine_hashes, mix_bits

# Runs are rare in prose and run compression trims both window ends, so most rounds compress pairs.
_ROUNDS_PER_RUN_ROUND = 4


class Rewrite(NamedTuple):
    """Result of one compression round.

    ``names`` holds the output symbols, and ``opens`` flags each input symbol that starts one.
    ``joins_left`` and ``joins_right`` flag input symbols that could merge with a neighbour on
    that side.
    """

    names: np.ndarray
    opens: np.ndarray
    joins_left: np.ndarray
    joins_right: np.ndarray


class Border(NamedTuple):
    """Symbols (``names``) trimmed from one end of each window in a round, and their ``counts``."""

    names: np.ndarray
    counts: np.ndarray


def compress_runs(symbols: np.ndarray) -> Rewrite:
    is_start = np.append(True, symbols[1:] != symbols[:-1])
    run_starts = np.flatnonzero(is_start)
    lengths = np.diff(run_starts, append=len(symbols))
    compressed = symbols[run_starts]
    is_run = lengths > 1
    compressed[is_run] = combine_hashes(
        compressed[is_run], lengths[is_run].astype(np.uint64)
    )
    can_merge = np.ones(len(symbols), bool)
    return Rewrite(compressed, is_start, can_merge, can_merge)


def compress_pairs(symbols: np.ndarray, bit: int) -> Rewrite:
    is_right = symbols & np.uint64(1 << bit % 64) != 0
    is_start = np.append(True, is_right[:-1] | ~is_right[1:])
    pair_ends = np.flatnonzero(~is_start)
    merged = symbols.copy()
    merged[pair_ends - 1] = combine_hashes(symbols[pair_ends - 1], symbols[pair_ends])
    return Rewrite(merged.compress(is_start), is_start, is_right, ~is_right)


def apply_rewrite_round(symbols: np.ndarray, round_index: int) -> Rewrite:
    """Apply pair or run compression, depending on the zero-based round index."""
    return (
        compress_pairs(symbols, round_index)
        if round_index % _ROUNDS_PER_RUN_ROUND
        else compress_runs(symbols)
    )


def compute_window_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute an anchor hash for each window of ``width`` words; equal windows share an anchor.

    Compression continues while a window's interior covers at least half of its words. The anchor
    is then the hash of the leading interior symbols that cover that many words. Adjacent windows
    often share an anchor, and anchors cover enough words to make chance matches rare.
    """
    span = max(width // 2, 1)
    anchors = np.zeros(len(window_starts), np.uint64)
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    window_ids = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + width - 1
    for round_index in count():
        if not len(window_ids):
            return anchors
        rewrite = apply_rewrite_round(symbols, round_index)
        parents = np.cumsum(rewrite.opens) - 1
        new_offsets = offsets.compress(np.append(rewrite.opens, True))
        new_low = (parents + rewrite.joins_left)[low]
        new_high = (parents - rewrite.joins_right)[high]
        covers_span = new_offsets[new_high + 1] - new_offsets[new_low] >= span

        done = np.flatnonzero(~covers_span)
        active = np.flatnonzero(covers_span)
        anchors[window_ids[done]] = _hash_spans(symbols, offsets, low[done], span)
        symbols, offsets = rewrite.names, new_offsets
        window_ids = window_ids[active]
        low = new_low[active]
        high = new_high[active]


def _hash_spans(
    symbols: np.ndarray, offsets: np.ndarray, low: np.ndarray, span: int
) -> np.ndarray:
    """Hash the shortest symbol sequence that starts at each ``low`` and covers ``span`` words."""
    hashes = mix_bits(symbols[low])
    active = np.arange(len(low))
    cursors = low + 1
    ends = offsets[low] + span
    while len(active):
        incomplete = np.flatnonzero(offsets[cursors] < ends)
        active = active[incomplete]
        cursors = cursors[incomplete]
        ends = ends[incomplete]
        hashes[active] = combine_hashes(hashes[active], symbols[cursors])
        cursors += 1
    return hashes


def iter_window_borders(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, Border, Border]]:
    """Yield, per round, the windows with a non-empty interior and their left and right borders.

    A window equals its left borders in order followed by its right borders in reverse order. The
    number of borders is logarithmic in ``width``.
    """
    symbols = word_hashes
    window_ids = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + width - 1
    for round_index in count():
        if not len(window_ids):
            return
        rewrite = apply_rewrite_round(symbols, round_index)
        parents = np.cumsum(rewrite.opens) - 1
        first_children = np.flatnonzero(np.append(rewrite.opens, True))
        new_low = (parents + rewrite.joins_left)[low]
        new_high = (parents - rewrite.joins_right)[high]
        # If the interior is a single run, assign all of it to the left border.
        start = np.minimum(first_children[new_low], high + 1)
        end = np.maximum(first_children[new_high + 1], start)
        yield window_ids, Border(symbols[low], start - low), Border(
            symbols[high], high + 1 - end
        )

        active = np.flatnonzero(start < end)
        symbols = rewrite.names
        window_ids = window_ids[active]
        low = new_low[active]
        high = new_high[active]


def compute_window_signatures(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window's left and right borders into an array of shape (2, n_windows).

    Two windows are equal if and only if both hashes match, barring a 64-bit hash collision.
    """
    signatures = np.ones((2, len(window_starts)), np.uint64)
    for window_ids, *borders in iter_window_borders(word_hashes, window_starts, width):
        for side_hashes, (symbols, counts) in zip(signatures, borders):
            side_hashes[window_ids] = combine_hashes(
                side_hashes[window_ids], symbols + counts.astype(np.uint64)
            )
    return signatures
