"""Tests for chunked SentencePiece encoding: round trips and parity with the SentencePiece library."""

import os
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from propensa.llm.piece_lattice import find_best_exit_states, encode
from propensa.llm.piece_vocabulary import SPACE_MARKER, PieceVocabulary
from propensa.llm.pieces import decode_texts, encode_and_verify, encode_texts
from propensa.llm.queries import PIECE_MODEL
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "e",
    " ",
    "   ",
    "\n",
    "=",
    "-",
    "0",
    "語",
    "\U0001fae8",
    "<s>",
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def vocabulary(model):
    return PieceVocabulary(model)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_sentencepiece(library, vocabulary, texts):
    ids = encode(vocabulary, vocabulary.normalize(pa.array(texts)))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        text.replace(SPACE_MARKER, " ") for text in texts
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 6, 7])
def test_best_exit_states_match_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(2, 4, count)]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(exit_states):
        return sum(
            matrix[a, b]
            for matrix, a, b in zip(matrices, (0, *exit_states), exit_states)
        )

    assert tuple(find_best_exit_states(matrices)) == max(
        product(*map(range, sizes[1:])), key=score_path
    )


@pytest.mark.parametrize(
    ("chunk_chars", "words"), [(37, 200), (101, 400), (2**14, 40_000)]
)
def test_chunking_preserves_token_ids(spark, library, vocabulary, chunk_chars, words):
    random_text = "".join(random.Random(1).choices(FRAGMENTS, k=600))
    repetitive_texts = [" " * 333, "=" * 301, "internationalization" * 20, "語" * 40]
    rows = with_edge_case_rows(
        [
            generate_text(1, words),
            random_text,
            *repetitive_texts,
            generate_text(2, 100).replace(" ", ""),
        ]
    )
    encoded_df = encode_texts(documents(spark, rows), vocabulary, chunk_chars)
    expected = [
        (i, None if text is None else library.encode(text), text) for i, text in rows
    ]
    assert collect_sorted_rows(
        decode_texts(encoded_df, vocabulary), "doc_id", "ids", "text"
    ) == sort_rows(expected)


def build_unigram_model(scores):
    """Serialize a synthetic SentencePiece unigram model from a piece-to-score mapping."""

    def encode_field(field_number, data):
        return bytes([field_number << 3 | 2, len(data)]) + data

    def encode_piece(text, score, piece_type):
        entry = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        return encode_field(1, entry)

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in scores.items()
    )


def test_unigram_encoding_finds_most_likely_path_across_chunks(spark):
    rng = random.Random(2)
    alphabet = f"ab{SPACE_MARKER}"
    pieces = [
        "".join(p) for size in (1, 2, 3, 4) for p in product(alphabet, repeat=size)
    ]
    model = build_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    processor = SentencePieceProcessor(model_proto=model)
    text = generate_text(3, 150, "a b ab")
    ids = (
        encode_texts(documents(spark, [(1, text)]), PieceVocabulary(model), 11)
        .first()
        .ids
    )
    assert processor.decode(ids) == text
    best_score = sum(map(processor.get_score, processor.encode(text)))
    assert sum(map(processor.get_score, ids)) == pytest.approx(best_score)


def test_decode_handles_special_and_invalid_token_ids(spark, library, vocabulary):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        ([1, *word_ids, 2],),
        ([*word_ids, lead_byte_id],),
        ([*word_ids, None, -1, 10**6],),
        ([],),
        (None,),
    ]
    decoded_df = decode_texts(
        create_literal_df(spark, rows, "ids array<int>"), vocabulary
    )
    expected = ["word", "word�", "word" + library.decode([0]) * 3, "", None]
    assert [row.text for row in decoded_df.collect()] == expected


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert encode_and_verify(documents(spark, []), vocabulary).collect() == []


def test_counts_tokens_and_round_trips_texts_without_space_marker(
    spark, library, vocabulary
):
    long_text = generate_text(1, 8000)
    rows = with_edge_case_rows(
        ["plain text", f"a{SPACE_MARKER}b", long_text, f"{long_text}{SPACE_MARKER}b"]
    )
    result_df = encode_and_verify(documents(spark, rows), vocabulary)
    expected = [
        (i, len(library.encode(text or "")), SPACE_MARKER not in (text or ""))
        for i, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "round_trip"
    ) == sort_rows(expected)
