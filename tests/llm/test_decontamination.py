"""Tests for greedy string tiling and benchmark decontamination against a brute-force reference."""

import random
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from propensa.llm.tiling import greedy_tiles
from propensa.llm.words import mix_bits
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(doc))):
            length = 0
            while (
                i + length < len(item)
                and item[i + length] in doc[j + length : j + length + 1]
            ):
                length += 1
            best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_length:
            return tiles
        item[i : i + length], doc[j : j + length] = ["<item>"] * length, [
            "<doc>"
        ] * length
        tiles.append(best)


@settings(deadline=None, max_examples=200)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_length):
    hashes = [mix_bits(np.array(tokens, np.uint64)) for tokens in (item, doc)]
    assert greedy_tiles(*hashes, min_length) == reference_greedy_tiling(
        item, doc, min_length
    )


def shuffle_passages(text, seed, passage_length, fraction):
    """Sample passages from a text and join them in random order, separated by filler words."""
    words = text.split()
    passages = [
        " ".join(words[start : start + passage_length])
        for start in range(0, len(words), passage_length)
    ]
    sampled = random.Random(seed).sample(passages, round(fraction * len(passages)))
    return f", {generate_text(seed, 2)}. ".join(sampled).title()


def test_benchmark_matches_equal_all_pairs_reference(spark):
    common_prefix = "which of the following words best fits the gap in"
    items = [(n, f"{common_prefix} {generate_text(n, 4 + 3 * n)}") for n in range(8)]
    items += [(8, None), (9, "too short"), (None, generate_text(50, 20)), items[0]]
    cases = product([*items[:8:3], items[10]], (3, 4, 7), (0.3, 0.5, 1))
    texts = [
        shuffle_passages(text, 100 + n, *params)
        for n, ((_, text), *params) in enumerate(cases)
    ]
    rows = with_edge_case_rows([items[5][1], *texts, common_prefix])

    expected = set()
    for (doc_id, text), (item_id, item_text) in product(rows, items):
        item, doc = (
            re.findall(r"\w+", (raw_text or "").lower())
            for raw_text in (item_text, text)
        )
        tiles = reference_greedy_tiling(item, doc, 4)
        if tiles and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
            expected.add((doc_id, item_id, coverage, tuple(tiles)))
    benchmark = create_literal_df(spark, items, ITEM_SCHEMA)
    actual = find_benchmark_matches(
        documents(spark, rows), benchmark, TilingConfig(common_seed=2)
    )
    assert {
        (r.doc_id, r.item_id, r.coverage, tuple(r.tiles)) for r in actual.collect()
    } == expected
    assert len(expected) > 10


def test_detects_item_at_end_of_long_document(spark):
    item = generate_text(1, 30)
    contaminated_row = (None, f"{generate_text(2, 100_000)} {item}")
    docs = documents(
        spark,
        [contaminated_row, contaminated_row, (1, generate_text(3, 500)), (2, None)],
    )
    benchmark = create_literal_df(spark, [(0, item)], ITEM_SCHEMA)
    flags = collect_sorted_rows(flag_contaminated(docs, benchmark), "*")
    assert flags == [
        (1, False, 0, 0.0),
        (2, False, 0, 0.0),
        *[(None, True, 1, 1.0)] * 2,
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_docs, "*") == collect_sorted_rows(
        docs.filter("doc_id > 0"), "*"
    )


def test_empty_tables(spark):
    text = generate_text(1, 30)
    empty_benchmark = create_literal_df(spark, [], ITEM_SCHEMA)
    benchmark = create_literal_df(spark, [(0, text)], ITEM_SCHEMA)
    assert flag_contaminated(
        documents(spark, [(1, text)]), empty_benchmark
    ).first() == (1, False, 0, 0.0)
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
