"""Detect and collapse periodic runs: spans of text made of consecutive repeats.

Such runs come from scrapers stuck in a loop, menus and degenerate generated text. A run has a
smallest period ``q``, so words ``q`` apart are identical, and cannot be extended in either
direction. All runs of any period are found, including overlapping and nested ones.

Every short window of a run occurs in it at least twice. A vectorized prefilter therefore extracts
the spans of repeated windows, which fully contain every run, and the suffix automaton scans only
those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from propensa.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    text_slices,
    to_lists,
    to_numpy,
)
from propensa.llm.frames import sanitize_utf8, with_struct_fields
from propensa.llm.suffix_automaton import iter_periodic_runs
from propensa.llm.words import GOLDEN, Words, split_words

_OUTPUT_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "n_dropped": "long",
    "collapsed": "string",
}
# Sized so that a slice's windows fit in the CPU cache during duplicate detection.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class PeriodicRunConfig:
    """A run must span at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.min_repeats < 2:
            raise ValueError(
                f"a run has at least two words and two periods, got {self}"
            )

    @property
    def window(self) -> int:
        """The largest width at which every window of a run repeats one period earlier or later."""
        slack = (
            max(self.min_length, self.min_repeats * period) - 2 * period
            for period in range(1, self.min_length + 1)
        )
        return min(slack) + 1


def find_periodic_runs(
    docs: DataFrame, settings: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` columns without a shuffle.

    ``runs`` lists the ``start`` (0-based word index), ``length`` and ``period`` of every run in
    the whole ``text``, sorted by start and then period. ``collapsed`` drops every word past a
    run's first period and joins the rest with single spaces. Matching is exact and case-sensitive.

    A null or empty text has no words, no runs and an empty ``collapsed``. Other columns pass
    through, including nulls and duplicate rows, unless their names collide with the new ones. Empty
    input gives an empty result. A task needs about 500 bytes per word of its longest repetitive
    span.
    """

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_FIELDS.items()))
    def analyze_texts(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_analyze_runs(split_words(texts[batch]), settings) for batch in slices]
        )

    return with_struct_fields(
        docs, analyze_texts(sanitize_utf8()), list(_OUTPUT_FIELDS)
    )


def _analyze_runs(words: Words, settings: PeriodicRunConfig) -> pa.StructArray:
    starts, lengths, periods = _find_runs(words, settings)
    coverage_deltas = np.zeros(len(words.hashes) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    drop_mask = np.cumsum(coverage_deltas[:-1]) > 0

    run_offsets = np.searchsorted(starts, words.offsets)
    columns = [
        starts - words.offsets[offsets_to_segment_ids(run_offsets)],
        lengths,
        periods,
    ]
    runs = to_lists(
        pa.StructArray.from_arrays(columns, ["start", "length", "period"]), run_offsets
    )
    n_dropped = segment_sums(drop_mask, words.offsets, np.int64)
    fields = [words.counts, runs, n_dropped, words.joined(~drop_mask)]
    return pa.StructArray.from_arrays(fields, list(_OUTPUT_FIELDS))


def _find_runs(words: Words, settings: PeriodicRunConfig) -> np.ndarray:
    """Return each run's batch-relative start, length and period, sorted by start and period."""
    span_starts, span_lengths = _find_candidate_spans(words, settings)
    symbols = to_numpy(
        words.spellings(concat_ranges(span_starts, span_lengths))
        .dictionary_encode()
        .indices
    )
    runs = [
        (span_start + start, length, period)
        for span_start, (low, high) in zip(
            span_starts, pairwise(lengths_to_offsets(span_lengths))
        )
        for start, length, period in iter_periodic_runs(
            symbols[low:high].tolist(), settings.min_length, settings.min_repeats
        )
    ]
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3).T


def _find_candidate_spans(
    words: Words, settings: PeriodicRunConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each long span whose windows all repeat in the same text.

    Hash collisions can only extend a span, so they do not affect the runs found.
    """
    window_starts, offsets = words.windows(settings.window)
    rolling_hashes = offsets_to_segment_ids(words.offsets).astype(np.uint64)
    for shift in range(min(settings.window, len(rolling_hashes))):
        rolling_hashes *= GOLDEN
        rolling_hashes[: len(rolling_hashes) - shift] += words.hashes[shift:]
    is_repeated = (
        pd.Series(rolling_hashes[window_starts]).duplicated(keep=False).to_numpy()
    )

    positions = window_starts[is_repeated]
    text_ids = offsets_to_segment_ids(offsets)[is_repeated]
    span_offsets = np.flatnonzero(np.diff(positions + text_ids, prepend=-2) > 1)
    lengths = np.diff(span_offsets, append=len(positions)) + settings.window - 1
    long_enough = lengths >= settings.min_length
    return positions[span_offsets][long_enough], lengths[long_enough]
