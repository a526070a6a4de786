"""Byte-level BPE encoding and decoding, with text shared across documents encoded only once.

1. Split each text into content-defined chunks and count the rows that contain each chunk.
2. Deduplicate the chunks found in multiple rows and encode each once for the whole corpus.
3. For each text, reuse the ids of its shared chunks, encode the rest, and re-encode around each
   chunk boundary until the tokens match.

Only texts that contain a shared chunk are shuffled. Hashes serve only as join keys: a text matches
pre-encoded chunks by their decoded bytes, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, xxhash64
from xxhash import xxh3_64_intdigest

from propensa.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    slices_by_size,
    text_batches,
    to_lists,
)
from propensa.llm.bitmaps import build_bitmap_filter, split_by_keys
from propensa.llm.bpe_vocabulary import BpeVocabulary
from propensa.llm.chunking import Chunker
from propensa.llm.frames import (
    broadcast_model,
    select_id_and_text,
    releasing_shuffles,
    stage,
    with_struct_fields,
)

CHUNK_BYTES = 512

_SLICE_BYTES = 2**20
_IDS_PER_BATCH = 2**20


def encode_documents(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_chunks`` and ``n_reused``.

    Regardless of ``chunk_bytes``, the ids match the ``tokenizers`` library's output for the full
    text with no special tokens added. ``n_reused`` counts the chunks whose encoding was reused.
    ``with_decoded`` decodes the ids in the same task and adds the text as a ``decoded`` column.

    Null or empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Duplicate rows and rows
    with a null ``doc_id`` are encoded normally, extra columns are ignored, and empty input gives an
    empty result. Each task needs about 50 bytes of memory per token of its longest text.
    """
    model = broadcast_model(docs, vocabulary)
    chunker = Chunker(
        chunk_bytes, tuple(token.encode() for token in vocabulary.special)
    )
    docs = select_id_and_text(docs).withColumn("document", xxhash64("doc_id", "text"))

    doc_chunks = stage(_extract_chunk_hashes(docs, chunker))
    shared_hashes = stage(
        doc_chunks.groupBy("chunk").count().filter("count > 1").drop("count")
    )
    encoded_chunks = stage(_encode_shared_chunks(docs, shared_hashes, chunker, model))
    chunks_by_doc = doc_chunks.join(encoded_chunks, "chunk").groupBy("document")
    shared_encodings = stage(chunks_by_doc.agg(collect_set("ids").alias("supplies")))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            rows = zip(chunker.split(batch["text"]), batch["supplies"])
            id_lists, *counts = zip(
                *(_assemble_token_ids(model.value, *row) for row in rows)
            )
            columns = {"doc_id": batch["doc_id"], "ids": _to_id_list_array(id_lists)}
            columns |= dict(zip(["n_chunks", "n_reused"], counts))
            if with_decoded:
                columns["decoded"] = model.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    candidate_docs, unmatched_docs = split_by_keys(docs, shared_encodings, "document")
    joined_docs = candidate_docs.join(shared_encodings, "document", "left")
    schema = "doc_id long, ids array<int>, n_chunks long, n_reused long"
    return joined_docs.unionByName(unmatched_docs, allowMissingColumns=True).mapInArrow(
        encode_partition, schema + with_decoded * ", decoded string"
    )


def decode_documents(df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Special tokens are included in the text. A null array decodes to null, null or out-of-vocabulary
    ids are skipped, and invalid UTF-8 becomes U+FFFD. Other columns and duplicate rows pass through,
    empty input gives an empty result, and no shuffle is needed.
    """
    model = broadcast_model(df, vocabulary)

    @arrow_udf("text string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slices_by_size(np.diff(list_offsets(id_lists)), _IDS_PER_BATCH)
        texts = pa.concat_arrays(
            [model.value.decode(id_lists[rows]) for rows in slices]
        )
        return pa.StructArray.from_arrays([texts], ["text"])

    return with_struct_fields(df, decode("ids"), ["text"])


def _extract_chunk_hashes(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the ``document`` key and ``chunk`` hash for each distinct chunk in each row."""

    def extract_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            doc_chunks = [
                dict.fromkeys(chunks) for chunks in chunker.split(batch["text"])
            ]
            doc_keys = (
                batch["document"]
                .to_numpy()
                .repeat([len(chunks) for chunks in doc_chunks])
            )
            hashes = _hash_chunks(chain.from_iterable(doc_chunks)).view(np.int64)
            yield pa.record_batch({"document": doc_keys, "chunk": hashes})

    return docs.select("document", "text").mapInArrow(
        extract_hashes, "document long, chunk long"
    )


def _encode_shared_chunks(
    docs: DataFrame, shared_hashes: DataFrame, chunker: Chunker, model: Broadcast
) -> DataFrame:
    """Return the token ``ids`` of each shared ``chunk``, deduplicating before the shuffle."""
    with releasing_shuffles(docs.sparkSession):
        may_be_shared = build_bitmap_filter(shared_hashes)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            chunks = list(
                dict.fromkeys(chain.from_iterable(chunker.split(batch["text"])))
            )
            hashes = _hash_chunks(chunks)
            columns = {
                "chunk": hashes.view(np.int64),
                "text": pa.array(chunks, pa.binary()),
            }
            yield pa.record_batch(columns).filter(may_be_shared(hashes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            ids = _to_id_list_array(
                [model.value.encode(chunk) for chunk in batch["text"].to_pylist()]
            )
            yield pa.record_batch({"chunk": batch["chunk"], "ids": ids})

    candidates = docs.select("text").mapInArrow(
        extract_candidates, "chunk long, text binary"
    )
    shared_chunks = candidates.distinct().join(shared_hashes, "chunk")
    return shared_chunks.mapInArrow(encode, "chunk long, ids array<int>")


def _assemble_token_ids(
    vocabulary: BpeVocabulary, chunks: list[bytes], shared_encodings: pa.ListScalar
) -> tuple[list[int], int, int]:
    """Return a text's token ids, its chunk count and the number of chunks already encoded."""
    cache, ids = {}, []
    for encoding in shared_encodings.values or ():
        chunk_ids = encoding.values.to_numpy().tolist()
        cache[vocabulary.spell(chunk_ids)] = chunk_ids
    num_shared = len(cache)
    for chunk in chunks:
        if chunk not in cache:
            cache[chunk] = vocabulary.encode(chunk)
        vocabulary.extend(ids, cache[chunk])
    return ids, len(chunks), len(chunks) - len(cache) + num_shared


def _hash_chunks(chunks: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64)


def _to_id_list_array(id_lists: Sequence[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) for ids in id_lists])
    return to_lists(
        np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
    )
