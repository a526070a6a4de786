"""Tests for circulant MinHash and near-duplicate groups against brute-force Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from propensa.llm import near_dedup
from propensa.llm.minhash import CirculantMinHash
from propensa.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from propensa.llm.words import mix_bits
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    reference_connected_components,
    with_edge_case_rows,
    words_of,
)


def reference_duplicate_groups(rows, shingle_size, threshold_percent):
    def extract_shingles(text):
        words = words_of(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = reference_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["one", "two"])
    return " ".join(words)


def make_near_duplicate_texts():
    original = generate_text(1, 100)
    edit_chain = [generate_text(2, 100)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    variants = [apply_random_edits(original, seed, seed % 5) for seed in range(60)]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 140)
    ]
    # With three-word shingles, these pairs have a Jaccard similarity of exactly 17 / 20 and just below.
    borderline = [
        generate_text(4, 22),
        generate_text(4, 19),
        generate_text(5, 21),
        generate_text(5, 18),
    ]
    short_texts = ["Hi there", "hi\tTHERE", "there hi", "É", "é", original.upper()]
    long_texts = [generate_text(6, 30_000), generate_text(6, 29_000)]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *borderline,
        *short_texts,
        *long_texts,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "lane_bytes"), [(5, 80, 2**21), (3, 85, 40_000)]
)
def test_duplicate_groups_match_brute_force(spark, width, percent, lane_bytes):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    config = NearDedupConfig(width, percent / 100, lane_bytes=lane_bytes)
    result_df = find_near_duplicates(documents(spark, rows), config)
    assert collect_sorted_rows(result_df, "*") == sort_rows(
        reference_duplicate_groups(rows, width, percent)
    )


def make_templated_text(doc_id, num_unique_words):
    return " ".join(
        [
            generate_text(1, 200 - num_unique_words),
            *(f"w{doc_id}x{n}" for n in range(num_unique_words)),
        ]
    )


def test_finds_all_near_duplicates_among_templated_texts(spark):
    texts = [make_templated_text(i, 22 + i % 3 * 9) for i in range(90)]
    rows = with_edge_case_rows(
        [
            *texts,
            apply_random_edits(texts[5], 1, 2),
            apply_random_edits(texts[6], 2, 2),
            generate_text(1, 172),
        ]
    )
    result_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(3, 0.85, lane_bytes=40_000)
    )
    assert collect_sorted_rows(result_df, "*") == sort_rows(
        reference_duplicate_groups(rows, 3, 85)
    )


def test_verification_input_scales_linearly_with_templated_texts(spark, monkeypatch):
    def spy_verify(tiles_df, *args, verify=near_dedup._verify):
        row_counts[-1] += tiles_df.count()
        return verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", spy_verify)
    config = NearDedupConfig(3, 0.85, lane_bytes=100_000)
    row_counts = []
    for num_docs in (400, 800):
        row_counts.append(0)
        rows = [(i, make_templated_text(i, 40 - i % 2 * 15)) for i in range(num_docs)]
        assert (
            find_near_duplicates(documents(spark, rows), config)
            .filter("NOT kept")
            .isEmpty()
        )
    assert row_counts[1] < 2.3 * row_counts[0]


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash.for_threshold(0.8, 4, 0.01, seed=1, universe=64)
    assert sorted(minhash.initial) == sorted(minhash.circulant[:64]) == list(range(64))
    members = np.array([3, 17, 40, 63], np.uint64)
    shifts = range(minhash.bands * minhash.rows)
    expected = [
        np.roll(minhash.circulant[:64], -k)[minhash.initial[members]].min()
        for k in shifts
    ]
    assert minhash.signatures([members])[0].tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash.for_threshold(0.7, 6, 1e-9, seed=1)
    values = mix_bits(np.arange(1, 1001, dtype=np.uint64))
    first, second = minhash.signatures([values[:800], values[200:]])
    assert (first == second).mean() == pytest.approx(0.6, abs=0.05)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 50)
    docs_df = documents(
        spark, [(3, text), (2, text), (2, text), (4, None), (5, None), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (4,), (5,), (None,)]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
