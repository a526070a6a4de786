"""Detect documents that contain a benchmark item, even if its fragments are reordered.

Every tile contains a seed: an n-gram of ``min_tile`` tokens. Documents and items are joined on
their seeds, and pairs whose shared seeds could meet the coverage threshold are tiled. Neither
table needs to be small: only bounded-size bitmap filters are broadcast, which avoids shuffling
most seeds and texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    struct,
    xxhash64,
)

from propensa.llm.arrays import (
    Texts,
    distinct,
    offsets_to_segment_ids,
    text_batches,
    text_slices,
)
from propensa.llm.bitmaps import HashPredicate, build_bitmap_filter, split_by_keys
from propensa.llm.frames import (
    select_id_and_text,
    stage,
    sanitize_utf8,
    with_struct_fields,
)
from propensa.llm.tiling import Tile, greedy_tiles
from propensa.llm.words import WHITESPACE, Words, split_words

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_TILES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
_TILING_SCHEMA = "coverage double, tiles array<struct<item_start: long, doc_start: long, length: long>>"


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching documents to benchmark items.

    A document matches if tiles of at least ``min_tile`` tokens cover ``min_coverage`` of the item.
    Seeds in more than ``common_seed`` items, such as a common question prefix, are excluded from
    the join where that cannot drop a match. This optimization does not affect the result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    common_seed: int = 8

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"min_tile is positive and min_coverage lies in (0, 1], got {self}"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair, with its ``coverage`` and ``tiles``.

    Pairs are identified by ``doc_id``, ``doc_key`` (a hash of id and text) and ``item_id``. Text is
    lowercased and split on ASCII whitespace and punctuation; tile positions are zero-based token
    offsets. Text that is null or shorter than a tile never matches, on either side. Null ids are
    treated like any other id, rows are deduplicated by id and text, and other columns are ignored.
    """
    docs = _with_hash_key(select_id_and_text(docs), "doc")
    benchmark = benchmark.select("item_id", sanitize_utf8().alias("text"))
    items = stage(_with_hash_key(benchmark.distinct(), "item"))
    item_seeds = stage(_select_item_seeds(items, config))
    doc_seeds = _extract_seeds(
        docs, "doc_key", config, build_bitmap_filter(item_seeds.select("seed"))
    )

    seeds_by_pair = doc_seeds.join(item_seeds, "seed").groupBy(
        "doc_key", "item_key", "needed"
    )
    candidates = seeds_by_pair.agg(F.sum("reach").alias("reach")).filter(
        "reach >= needed"
    )
    renamed_items = items.withColumnRenamed("text", "item_text")
    pairs = stage(
        candidates.select("doc_key", "item_key").join(renamed_items, "item_key")
    )

    @arrow_udf(_TILING_SCHEMA)
    def compute_tiling(item_texts: pa.Array, doc_texts: pa.Array) -> pa.Array:
        coverages, tilings = [], []
        for item, doc in zip(
            _iter_token_hashes(item_texts), _iter_token_hashes(doc_texts)
        ):
            tilings.append(greedy_tiles(item, doc, config.min_tile))
            coverages.append(sum(tile.length for tile in tilings[-1]) / len(item))
        columns = [
            pa.array(coverages, pa.float64()),
            pa.array(tilings, _TILES_ARROW_TYPE),
        ]
        return pa.StructArray.from_arrays(columns, ["coverage", "tiles"])

    candidate_docs, _ = split_by_keys(docs, pairs, "doc_key")
    text_pairs = pairs.join(candidate_docs, "doc_key")
    tiled = with_struct_fields(
        text_pairs, compute_tiling("item_text", "text"), ["coverage", "tiles"]
    )
    matches = tiled.filter(col("coverage") >= config.min_coverage)
    return matches.select(
        "doc_id", "doc_key", "item_id", "coverage", "tiles"
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and maximum ``coverage`` per row.

    Clean documents have a coverage of 0. Null or empty text is clean, as is every document when the
    benchmark is empty. Null ids and duplicate rows each produce an output row, other columns are
    ignored, and empty input returns an empty result.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, config).groupBy("doc_key")
    stats = stage(
        matches_by_doc.agg(
            count("*").alias("n_items"), F.max("coverage").alias("coverage")
        )
    )
    scored_docs = _with_hash_key(select_id_and_text(docs), "doc").join(
        stats, "doc_key", "left"
    )
    scored_docs = scored_docs.fillna(0, ["n_items", "coverage"])
    return scored_docs.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "coverage"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged.

    Null or empty text and duplicates of clean rows are kept. Empty input returns an empty result.
    """
    matches = stage(find_benchmark_matches(docs, benchmark, config).select("doc_key"))
    doc_key = xxhash64(col("doc_id").cast("long"), sanitize_utf8()).alias("doc_key")
    keyed_docs = docs.select(struct("*").alias("row"), doc_key)
    candidates, clean_docs = split_by_keys(keyed_docs, matches, "doc_key")
    return clean_docs.unionByName(
        candidates.join(matches, "doc_key", "left_anti")
    ).select("row.*")


def _with_hash_key(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumn(f"{prefix}_key", xxhash64(f"{prefix}_id", "text"))


def _tokenize(texts: Texts) -> Words:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _iter_token_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch_slice in text_slices(texts):
        tokens = _tokenize(texts[batch_slice])
        yield from np.split(tokens.hashes, tokens.offsets[1:-1])


def _extract_seeds(
    df: DataFrame,
    key_col: str,
    config: TilingConfig,
    seed_filter: HashPredicate | None = None,
) -> DataFrame:
    """Return each row's distinct seeds passing ``seed_filter``, with occurrence and token counts."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            tokens = _tokenize(batch["text"])
            starts, offsets = tokens.windows(config.min_tile)
            seeds = tokens.window_hashes(starts, config.min_tile)
            row_ids = offsets_to_segment_ids(offsets)
            if seed_filter is not None:
                mask = seed_filter(seeds)
                seeds, row_ids = seeds[mask], row_ids[mask]
            unique_idx, inverse_idx = distinct(row_ids, seeds)
            columns = {
                key_col: batch[key_col].take(row_ids[unique_idx]),
                "seed": seeds[unique_idx].view(np.int64),
                "occurrences": np.bincount(inverse_idx),
                "tokens": tokens.counts[row_ids[unique_idx]],
            }
            yield pa.record_batch(columns)

    schema = f"{key_col} long, seed long, occurrences long, tokens long"
    return df.select(key_col, "text").mapInArrow(extract_partition, schema)


def _select_item_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Select the seeds to join on, each with ``reach``, the maximum item tokens it can cover.

    The most frequent seeds are skipped and assumed to occur in every document, as long as they
    cannot meet the coverage threshold alone. ``needed`` is the token count left to cover.
    """
    seeds = stage(_extract_seeds(items, "item_key", config))
    common_seeds = (
        seeds.groupBy("seed").count().filter(col("count") > config.common_seed)
    )
    item_window = Window.partitionBy("item_key")
    required_tokens = floor(col("tokens") * config.min_coverage)
    cumulative_tokens = F.sum("reach").over(item_window.orderBy(desc("count"), "seed"))
    return (
        seeds.join(stage(common_seeds), "seed", "left")
        .withColumn("reach", col("occurrences") * config.min_tile)
        .withColumn(
            "granted", isnotnull("count") & (cumulative_tokens < required_tokens)
        )
        .withColumn(
            "needed",
            required_tokens - F.sum(expr("if(granted, reach, 0)")).over(item_window),
        )
        .filter("NOT granted")
        .select("item_key", "seed", "reach", "needed")
    )
