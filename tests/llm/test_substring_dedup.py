"""Tests for recompression and substring deduplication against a brute-force window comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm.recompression import (
    compress_pairs,
    compress_runs,
    apply_rewrite_round,
    compute_window_anchors,
    iter_window_borders,
    compute_window_signatures,
)
from propensa.llm.substring_dedup import remove_repeated_passages
from propensa.llm.words import mix_bits
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    words_of,
)

SYMBOLS = st.lists(st.integers(1, 4), max_size=30)


def hashes(symbols):
    return mix_bits(np.array(symbols, np.uint64))


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, SYMBOLS.filter(bool), SYMBOLS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    standalone = compute_window_anchors(hashes(window), np.array([0]), len(window))
    in_context = compute_window_anchors(
        hashes(prefix + window + suffix), np.array([len(prefix)]), len(window)
    )
    assert standalone == in_context


def test_compression_shortens_text_and_windows_share_anchors():
    assert len(compress_runs(hashes([1, 1, 1, 2, 1, 1])).names) == 3
    word_hashes = hashes(range(1, 4001))
    assert len(compress_pairs(word_hashes, 1).names) == pytest.approx(3000, rel=0.05)
    assert len(set(compute_window_anchors(word_hashes, np.arange(3951), 50))) < 1600


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, SYMBOLS.filter(bool), SYMBOLS)
def test_borders_reconstruct_window(prefix, window, suffix):
    text = prefix + window + suffix
    symbol_ids = hashes(text)
    expansions = [[symbol] for symbol in text]
    head = []
    tail = []
    rounds = iter_window_borders(symbol_ids, np.array([len(prefix)]), len(window))
    for round_index, (_, left, right) in enumerate(rounds):
        expansion_by_id = dict(zip(symbol_ids, expansions))
        head = head + expansion_by_id[left.names[0]] * int(left.counts[0])
        tail = expansion_by_id[right.names[0]] * int(right.counts[0]) + tail
        rewrite = apply_rewrite_round(symbol_ids, round_index)
        groups = np.split(symbol_ids, np.flatnonzero(rewrite.opens)[1:])
        expansions = [
            [word for symbol_id in group for word in expansion_by_id[symbol_id]]
            for group in groups
        ]
        symbol_ids = rewrite.names
    assert head + tail == window


@pytest.mark.parametrize("width", [1, 2, 3, 13, 50])
def test_signatures_are_equal_iff_windows_are_equal(width):
    rng = random.Random(width)
    phrases = [rng.choices([1, 1, 2, 3], k=rng.randint(1, 40)) for _ in range(6)]
    text = [
        word
        for _ in range(200)
        for word in rng.choice([*phrases, [1] * 60, [1, 2] * 30])
    ]
    starts = np.arange(len(text) - width + 1)
    windows = [tuple(text[start : start + width]) for start in starts]
    signatures = list(zip(*compute_window_signatures(hashes(text), starts, width)))
    assert (
        len(set(windows)) == len(set(signatures)) == len(set(zip(windows, signatures)))
    )
    assert len(set(windows)) < len(windows)


def test_long_window_needs_few_border_symbols():
    assert (
        len(
            list(iter_window_borders(hashes(range(1, 100_001)), np.array([0]), 100_000))
        )
        < 60
    )


def reference_substring_dedup(rows, width):
    def get_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        first_doc_ids = (
            dict.fromkeys(get_windows(words_of(text)), doc_id) | first_doc_ids
        )
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start, window in enumerate(get_windows(words)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removed |= set(range(start, start + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), sorted(removed)


def make_overlapping_texts():
    rng = random.Random(3)
    source_words = generate_text(0, 300).split()

    def sample_excerpt():
        start = rng.randrange(250)
        return source_words[start : start + rng.choice([5, 12, 13, 14, 60])]

    spliced = [
        [*sample_excerpt(), generate_text(seed, 3), *sample_excerpt()]
        for seed in range(1, 40)
    ]
    low_entropy = [rng.choices("aab", k=rng.randint(10, 150)) for _ in range(20)]
    periodic = [
        ["la"] * 70,
        ["la"] * 13,
        ["la", "li"] * 40,
        ["li", "la"] * 30,
        ["La"] * 20,
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in spliced + low_entropy + periodic
    ]
    return [*texts, f"{generate_text(99, 70_000)} {texts[0]}", texts[3]]


@pytest.mark.parametrize("width", [1, 13, 50])
def test_substring_dedup_matches_reference(spark, width):
    rows = with_edge_case_rows(make_overlapping_texts())
    deduped = remove_repeated_passages(
        documents(spark, rows), width, block_bytes=40_000
    ).collect()
    actual = [
        (*row[:4], [pos for span in row.removed_spans for pos in range(*span)])
        for row in deduped
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, width))
    assert any(0 < row.n_removed < row.n_words for row in deduped)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
