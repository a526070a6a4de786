"""Tests for chunked byte-pair encoding against the tokenizers library. All texts are synthetic."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensa.llm.bpe import decode_documents, encode_documents
from propensa.llm.bpe_vocabulary import load_bpe, parse_bpe
from propensa.llm.chunking import Chunker, rolling_hashes
from propensa.llm.queries import BYTE_PAIR_MODEL, get_tokenizer_path
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_edge_case_rows,
)

END = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *" \n\t\xa0　'srtela01-=.é語\U0001f600\x00",
    "'re",
    "'ll",
    "  ",
    "the",
    END,
    "<|end",
]
BPE_EDGE_CASES = [
    "They'll say we're  done,\n\n\n it's 12345678901234567890 o'clock   ",
    f"a{END}{END} b {END}\n<|endoftext",
    *(
        unit * 3001
        for unit in (" ", "\n", "a", "-", "語", "\U0001f600", "0", "ab", "'s")
    ),
    generate_text(9, 3000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], BYTE_PAIR_MODEL)))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_bpe(spark, get_tokenizer_path(BYTE_PAIR_MODEL))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_rolling_hashes_match_bytewise_reference():
    values = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    byte_hashes = [int(rolling_hashes(values[[i]])[0]) for i in range(len(values))]
    expected = [0]
    for byte_hash in byte_hashes:
        expected.append((2 * expected[-1] + byte_hash) % 2**16)
    assert rolling_hashes(values).tolist() == expected[1:]


def test_chunks_are_size_bounded_and_stable_after_edit():
    text = generate_text(1, 5000)
    texts = [text, f"a new beginning {text}", "語" * 2000, None]
    original, edited, uniform, null_chunks = Chunker(128).split(pa.array(texts))
    assert b"".join(original).decode() == text and null_chunks == []
    assert 100 < np.mean([len(chunk) for chunk in original]) < 160
    assert all(
        32 <= len(chunk) <= 1026 and chunk.decode()
        for chunk in original[:-1] + uniform[:-1]
    )
    assert len(set(original) - set(edited)) <= 2


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40])
        ),
        max_size=60,
    ),
    st.sampled_from([4, 16, 64]),
)
def test_chunk_boundary_repair_matches_full_text_encoding(
    library, vocabulary, fragments, chunk_bytes
):
    text = "".join(fragment * count for fragment, count in fragments)
    ids = []
    (chunks,) = Chunker(chunk_bytes, (END.encode(),)).split(pa.array([text]))
    for chunk in chunks:
        vocabulary.extend(ids, vocabulary.encode(chunk))
    assert ids == reference_token_ids(library, text)


@pytest.mark.parametrize("chunk_bytes", [8, 512])
def test_encoding_matches_reference_and_round_trips(
    spark, library, vocabulary, chunk_bytes
):
    overlapping_texts = [
        f"{generate_text(seed, seed)}{generate_text(100, 400)} {generate_text(seed, 30)}"
        for seed in range(8)
    ]
    rows = with_edge_case_rows(
        [*overlapping_texts, *BPE_EDGE_CASES, generate_text(7, 40_000)]
    )
    encoded = encode_documents(
        documents(spark, rows), vocabulary, chunk_bytes, with_decoded=True
    )
    actual = collect_sorted_rows(
        decode_documents(encoded, vocabulary), "doc_id", "ids", "decoded", "text"
    )
    assert actual == sort_rows(
        (doc_id, reference_token_ids(library, text), *[text or ""] * 2)
        for doc_id, text in rows
    )


def test_duplicate_chunks_are_not_reencoded(spark, vocabulary):
    text = generate_text(1, 3000)
    rows = enumerate(
        [text, text, f"{generate_text(2, 50)} {text}", generate_text(3, 3000)]
    )
    encoded = (
        encode_documents(documents(spark, rows), vocabulary).orderBy("doc_id").collect()
    )
    original_misses, duplicate_misses, near_duplicate_misses, _ = (
        row.n_chunks - row.n_reused for row in encoded
    )
    assert original_misses == duplicate_misses == 0 < near_duplicate_misses <= 4
    assert encoded[3].n_reused == 0 and encoded[0].n_chunks > 20


def test_decoding_edge_case_ids_matches_reference(spark, library, vocabulary):
    partial_char_ids = reference_token_ids(library, "a語")[:-1]
    id_lists = [[], [50256, 64], partial_char_ids, partial_char_ids + [64], [64, 10**6]]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        None,
        "a",
    ]
    rows = [(ids, "old") for ids in [*id_lists, None, [None, -1, 64]]]
    decoded = decode_documents(
        create_literal_df(spark, rows, "ids array<int>, text string"), vocabulary
    )
    assert [row.text for row in decoded.collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = encode_documents(documents(spark, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []


def test_rejects_unsupported_tokenizers(library):
    config = json.loads(library.to_str())
    with pytest.raises(InvalidInputError, match="normalizer"):
        parse_bpe(json.dumps(config | {"normalizer": {"type": "NFC"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(InvalidInputError, match="order of their merges"):
        parse_bpe(json.dumps(config))


def test_tokenizer_dir_accepts_uri(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "hdfs://cluster/models")
    assert get_tokenizer_path("a.json") == "hdfs://cluster/models/a.json"
