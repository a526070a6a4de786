"""Substring deduplication: use recompression to remove passages seen in an earlier document.

Spark makes three passes over the corpus blocks. The first recompresses them and counts the
documents per anchor. The second fully recompresses the windows whose anchor occurs in multiple
documents and finds the earliest document with the same border symbols at every level. The third
removes the duplicate passages from the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from propensa.llm.arrays import (
    distinct,
    flat,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_lists,
    to_numpy,
)
from propensa.llm.blocks import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    DocumentBlocks,
    build_responses,
    build_requests,
    unpack_responses,
)
from propensa.llm.frames import select_id_and_text
from propensa.llm.recompression import compute_window_anchors, compute_window_signatures
from propensa.llm.words import Words, combine_hashes, split_words

_ANCHOR_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, documents array<tinyint>"
_WINDOW_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, checks array<long>, doc_ids array<long>"
_RESPONSE_SCHEMA = "block int, bucket int, answers array<boolean>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, end: long>>"
)
_WINDOWS_PER_BATCH = 2**16


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, and duplicates are
    detected on the original input. For each input row, returns ``doc_id``, ``text`` (the remaining
    words joined by single spaces), ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based,
    end-exclusive word positions).

    Null text has no words and becomes an empty string; text shorter than a window keeps all its
    words. Duplicates within a document, or between rows with the same id, are kept. Rows with a
    null id are excluded from matching. Extra columns are ignored, and empty input returns an empty
    result. ``block_bytes`` controls task size and does not affect the output. Each text is loaded
    in full by one task, which needs memory for a few dozen numeric values per word.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    blocks = DocumentBlocks(select_id_and_text(docs), block_bytes)
    n_buckets = blocks.count

    def build_anchor_requests(block: pa.Table) -> pa.Table:
        return _BlockWindows(block, window).anchor_questions(n_buckets)

    def build_window_requests(block: pa.Table, anchor_flags: pa.Table) -> pa.Table:
        return _BlockWindows(block, window).window_questions(
            n_buckets, unpack_responses(anchor_flags)
        )

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        anchor_flags, duplicate_flags = (
            responses.filter(pc.field("topic") == topic) for topic in (0, 1)
        )
        return _BlockWindows(block, window).cut(
            unpack_responses(anchor_flags), unpack_responses(duplicate_flags)
        )

    anchors = blocks.apply(build_anchor_requests, _ANCHOR_REQUEST_SCHEMA)
    anchor_flags_df = blocks.buckets(anchors).applyInArrow(
        _flag_shared_anchors, _RESPONSE_SCHEMA
    )
    windows = blocks.apply(
        build_window_requests, _WINDOW_REQUEST_SCHEMA, anchor_flags_df
    )
    duplicate_flags_df = blocks.buckets(windows).applyInArrow(
        _flag_duplicate_windows, _RESPONSE_SCHEMA
    )
    responses_df = anchor_flags_df.withColumn("topic", lit(0)).union(
        duplicate_flags_df.withColumn("topic", lit(1))
    )
    return blocks.apply(deduplicate_block, _RESULT_SCHEMA, responses_df)


def _flag_shared_anchors(anchors: pa.Table) -> pa.Table:
    _, group_ids = distinct(flat(anchors["keys"]))
    return build_responses(
        anchors, (np.bincount(group_ids, flat(anchors["documents"])) > 1)[group_ids]
    )


def _flag_duplicate_windows(windows: pa.Table) -> pa.Table:
    """Flag windows that occur in an earlier document in another block."""
    unique_indices, group_ids = distinct(flat(windows["keys"]), flat(windows["checks"]))
    doc_ids = flat(windows["doc_ids"])
    return build_responses(
        windows, _min_by_group(doc_ids, unique_indices, group_ids)[group_ids] < doc_ids
    )


def _min_by_group(
    values: np.ndarray, unique_indices: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    min_values = values[unique_indices]
    np.minimum.at(min_values, group_ids, values)
    return min_values


class _BlockWindows:
    """Sliding word windows over a block's documents, with each window's document id and anchor."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.docs = docs
        self.width = width
        self.number = docs["block"][0].as_py()
        self.words = split_words(docs["text"])
        window_starts, offsets = self.words.windows(width)
        has_doc_id = np.repeat(to_numpy(docs["doc_id"].is_valid()), np.diff(offsets))
        self.firsts = window_starts[has_doc_id]
        self.doc_ids = np.repeat(to_numpy(docs["doc_id"], 0), np.diff(offsets))[
            has_doc_id
        ]

        self.anchors = np.empty(len(self.firsts), np.uint64)
        for start in range(0, len(self.firsts), _WINDOWS_PER_BATCH):
            batch = self.firsts[start : start + _WINDOWS_PER_BATCH]
            word_hashes = self.words.hashes[batch[0] : batch[-1] + width]
            self.anchors[start : start + len(batch)] = compute_window_anchors(
                word_hashes, batch - batch[0], width
            )

    def anchor_questions(self, n_buckets: int) -> pa.Table:
        """Build requests for the distinct anchors, each with its document count capped at 2."""
        unique_indices, group_ids = distinct(self.anchors)
        doc_counts = np.ones(len(unique_indices), np.int8)
        doc_counts[
            group_ids[self.doc_ids != self.doc_ids[unique_indices][group_ids]]
        ] = 2
        return build_requests(
            n_buckets, self.number, self.anchors[unique_indices], documents=doc_counts
        )

    def window_questions(self, n_buckets: int, is_shared: np.ndarray) -> pa.Table:
        """Build requests for distinct candidate windows, each with its lowest local ``doc_id``."""
        candidates, keys, checks = self._suspects(is_shared)
        unique_indices, group_ids = distinct(keys, checks)
        doc_ids = _min_by_group(self.doc_ids[candidates], unique_indices, group_ids)
        checks = checks[unique_indices].view(np.int64)
        return build_requests(
            n_buckets, self.number, keys[unique_indices], checks=checks, doc_ids=doc_ids
        )

    def cut(
        self, is_shared: np.ndarray, is_cross_block_duplicate: np.ndarray
    ) -> pa.Table:
        candidates, *signatures = self._suspects(is_shared)
        doc_ids, (unique_indices, group_ids) = self.doc_ids[candidates], distinct(
            *signatures
        )
        is_local_duplicate = (
            _min_by_group(doc_ids, unique_indices, group_ids)[group_ids] < doc_ids
        )
        duplicate_starts = self.firsts[
            candidates[is_cross_block_duplicate[group_ids] | is_local_duplicate]
        ]
        coverage_deltas = np.zeros(len(self.words.hashes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "text": self.words.joined(~is_removed),
                "n_words": self.words.counts,
                "n_removed": segment_sums(is_removed, self.words.offsets, np.int64),
                "removed_spans": _get_removed_spans(self.words, is_removed),
            }
        )

    def _suspects(
        self, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of windows with a shared anchor, and their key and check hashes."""
        _, group_ids = distinct(self.anchors)
        candidates = np.flatnonzero(is_shared[group_ids])
        left, right = np.empty((2, len(candidates)), np.uint64)
        for start in range(0, len(candidates), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            left[batch_slice], right[batch_slice] = self._signatures(
                self.firsts[candidates[batch_slice]]
            )
        # The key determines the bucket. Hash both sides to avoid skew from common window prefixes.
        return candidates, combine_hashes(left, right), right

    def _signatures(self, window_starts: np.ndarray) -> np.ndarray:
        """Compute signatures, skipping words between windows since context does not affect them."""
        lengths = np.append(np.minimum(np.diff(window_starts), self.width), self.width)
        word_hashes = self.words.hashes[concat_ranges(window_starts, lengths)]
        return compute_window_signatures(
            word_hashes, lengths_to_offsets(lengths)[:-1], self.width
        )


def _get_removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive removed words in each text."""
    positions = np.flatnonzero(is_removed)
    text_ids = offsets_to_segment_ids(np.searchsorted(positions, words.offsets))
    run_starts = np.flatnonzero(np.diff(positions + text_ids, prepend=-2) > 1)
    starts = positions[run_starts] - words.offsets[text_ids[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_lists(spans, np.searchsorted(positions[run_starts], words.offsets))
