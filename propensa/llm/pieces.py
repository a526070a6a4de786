"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

Large documents are split into chunks at fixed offsets, regardless of token boundaries. Spark
distributes the chunks, computes a transfer matrix for each, and groups only these small matrices
by document for a sequential scan. The scan finds where each chunk's first token starts and its
last token ends, so that chunks can be encoded independently. Smaller documents are encoded as a
single chunk without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from propensa.llm.arrays import text_batches, text_slices
from propensa.llm.frames import (
    broadcast_model,
    select_id_and_text,
    stage,
    with_struct_fields,
)
from propensa.llm.piece_lattice import (
    find_best_exit_states,
    encode,
    build_transfer_matrix,
)
from propensa.llm.piece_vocabulary import PieceVocabulary

CHUNK_CHARS = 2**14

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_CHUNK_BOUNDARY_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, chunk long, skip long, extra long"
)
# Intermediate arrays use about 25 times the memory of the text slice being encoded.
_SLICE_BYTES = 2**20


def encode_texts(
    docs: DataFrame, vocabulary: PieceVocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and token ``ids`` for each row.

    The ids match the SentencePiece library's output without BOS and EOS tokens, except that a
    model without byte fallback emits one unknown id per character. Null text yields null ids and
    empty text yields an empty array. Rows with a null ``doc_id`` and duplicate rows are encoded
    normally, extra columns are ignored, and empty input returns an empty result. ``chunk_chars``
    does not affect the output.
    """
    unchunked_df, chunked_df = _encode(docs, vocabulary, chunk_chars, verify=False)
    return unchunked_df.union(chunked_df)


def decode_texts(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Null ids yield null text. Control tokens are skipped, null or out-of-vocabulary ids decode as
    the unknown token, and invalid UTF-8 bytes become U+FFFD. Decoding reverses encoding up to the
    model's normalization, which also treats U+2581 as a space.
    """
    broadcast_vocab = broadcast_model(df, vocabulary)

    @arrow_udf("text string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [broadcast_vocab.value.decode(id_lists)], ["text"]
        )

    return with_struct_fields(df, decode("ids"), ["text"])


def encode_and_verify(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Encode each document and check that its ids decode back to the original text.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``. Null text yields null ids and
    empty text yields an empty array; both have 0 tokens and pass the round-trip check. Text changed
    by the model's normalization fails it. All other cases behave as in :func:`encode_texts`.
    """
    unchunked_df, chunked_df = _encode(docs, vocabulary, CHUNK_CHARS, verify=True)
    hash_matches = xxhash64("text") == col("text_hash")
    verified_df = decode_texts(chunked_df, vocabulary).select(
        *chunked_df.columns, hash_matches.alias("round_trip")
    )
    n_tokens = "bigint(coalesce(array_size(ids), 0)) AS n_tokens"
    return unchunked_df.union(verified_df).selectExpr(
        "doc_id", "ids", n_tokens, "round_trip"
    )


def _encode(
    docs: DataFrame, vocabulary: PieceVocabulary, chunk_chars: int, verify: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded (unchunked, chunked) documents; ``verify`` applies only to the former."""
    if chunk_chars < 2 * vocabulary.longest:
        raise ValueError(
            f"a chunk must have at least {2 * vocabulary.longest} characters"
        )
    broadcast_vocab = broadcast_model(docs, vocabulary)

    def encode_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            ids = encode(
                broadcast_vocab.value, broadcast_vocab.value.normalize(batch["text"])
            )
            columns = {name: batch[name] for name in _DOCUMENT_KEYS}
            columns["ids"] = pc.if_else(batch["text"].is_valid(), ids, None)
            if verify:
                decoded = broadcast_vocab.value.decode(ids)
                columns["round_trip"] = pc.equal(decoded, batch["text"].fill_null(""))
            yield pa.record_batch(columns)

    docs = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    is_large = coalesce(octet_length("text"), lit(0)) >= 2 * chunk_chars
    schema = (
        "doc_id long, text_hash long, ids array<int>" + verify * ", round_trip boolean"
    )
    unchunked_df = docs.filter(~is_large).mapInArrow(encode_unchunked, schema)
    return unchunked_df, _encode_in_chunks(
        docs.filter(is_large), broadcast_vocab, chunk_chars
    )


def _encode_in_chunks(
    docs: DataFrame, broadcast_vocab: Broadcast, chunk_chars: int
) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        margin = broadcast_vocab.value.longest
        for doc in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            text = broadcast_vocab.value.normalize(doc["text"])[0].as_py()
            # Merge the remainder into the last chunk so that no token spans an entire chunk.
            starts = np.arange(max(len(text) // chunk_chars, 1)) * chunk_chars
            ends, context_starts = np.append(starts[1:], len(text)), np.maximum(
                starts - margin, 0
            )
            texts = [
                text[context_start : end + margin]
                for context_start, end in zip(context_starts, ends)
            ]
            keys = {
                name: pa.repeat(doc[name][0], len(starts)) for name in _DOCUMENT_KEYS
            }
            positions = {
                "chunk": np.arange(len(starts)),
                "start": starts - context_starts,
                "end": ends - context_starts,
            }
            yield pa.record_batch(keys | positions | {"text": texts})

    @arrow_udf("weights array<double>, overhangs array<long>")
    def build_transfer_matrices(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        weights, overhangs = zip(
            *(build_transfer_matrix(broadcast_vocab.value, *row) for row in rows)
        )
        columns = [
            pa.array([matrix.ravel() for matrix in weights]),
            pa.array(overhangs),
        ]
        return pa.StructArray.from_arrays(columns, ["weights", "overhangs"])

    @arrow_udf("array<int>")
    def encode_chunks(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                encode(broadcast_vocab.value, texts[batch_slice])
                for batch_slice in slices
            ]
        )

    schema = (
        "doc_id long, text_hash long, chunk long, start long, end long, text string"
    )
    chunks = docs.mapInArrow(split_into_chunks, schema)
    # The shuffle that counts duplicate rows also distributes a document's chunks across partitions.
    deduped_df = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    matrix = build_transfer_matrices("text", "start", "end")
    matrices_df = stage(
        with_struct_fields(deduped_df, matrix, ["weights", "overhangs"])
    )

    # A struct join key is null-safe: it matches even when doc_id is null.
    keyed_df = matrices_df.withColumn("document", struct(*_DOCUMENT_KEYS))
    by_document = keyed_df.select("document", "chunk", "weights", "overhangs").groupBy(
        "document"
    )
    boundaries_df = by_document.applyInArrow(_scan, _CHUNK_BOUNDARY_SCHEMA)
    aligned_text = expr("substring(text, start + skip + 1, end + extra - start - skip)")
    encoded_df = keyed_df.join(boundaries_df, ["document", "chunk"]).withColumn(
        "ids", encode_chunks(aligned_text)
    )
    merged_df = encoded_df.groupBy(*_DOCUMENT_KEYS, "copies").agg(
        expr("flatten(sort_array(collect_list(struct(chunk, ids))).ids) AS ids")
    )
    return merged_df.selectExpr(
        *_DOCUMENT_KEYS, "ids", "explode(sequence(1, copies))"
    ).drop("col")


def _scan(chunks: pa.Table) -> pa.Table:
    """Compute how far best-path tokens extend into (``skip``) and past (``extra``) each chunk."""
    chunks = chunks.sort_by("chunk")
    weights = chunks["weights"].to_pylist()
    overhangs = chunks["overhangs"].to_pylist()
    matrices = [
        np.reshape(flat, (-1, len(exits))) for flat, exits in zip(weights, overhangs)
    ]
    extra = [
        exits[state] for exits, state in zip(overhangs, find_best_exit_states(matrices))
    ]
    keys = {"document": chunks["document"], "chunk": chunks["chunk"]}
    return pa.table(keys | {"skip": [0, *extra[:-1]], "extra": extra})
