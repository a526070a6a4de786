"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

Candidate pairs are never materialized. Documents that share an LSH bucket are grouped into tiles of
bounded size. Each tile compares full shingle sets and emits at most one edge per document:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Buckets with the same smallest member (the leader) form a star. Nearly every star fits one tile.
3. A larger star is hash-partitioned into shards (``lanes``) that each include its leader, which
   connects a large cluster of near duplicates in linear time.
4. Buckets of such stars that still span several components are compared exhaustively, shard against
   shard, without comparing the members of the largest component with each other.
5. Templated texts can skew a bucket without being near duplicates. Before splitting a bucket into
   many tiles, Spark counts each member's unshared shingles. Members with too many of those cannot
   reach the threshold and are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from propensa.llm.arrays import text_batches, to_lists, to_numpy
from propensa.llm.bitmaps import split_by_keys
from propensa.llm.components import (
    connected_components,
    find_local_roots,
    with_components,
)
from propensa.llm.frames import broadcast_model, select_id_and_text, stage
from propensa.llm.minhash import (
    CirculantMinHash,
    build_shingle_sets,
    find_similar_pairs,
)

# Fixed overhead added to each document's text size, which caps the documents per shard.
_DOCUMENT_BYTES = 4096
# Tolerance added to overlap ratios so that rounding errors cannot prune a valid match.
_ROUNDING = 1e-5


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if their ``shingle_words``-word shingle sets reach a Jaccard ``threshold``.

    A pair exactly at the threshold shares no band with a probability of about ``miss_rate``; more
    similar pairs are missed far less often. ``lane_bytes`` is the target shard size, which
    determines the task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 1
    lane_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"threshold lies in (0, 1] and miss_rate in (0, 1), got {self}"
            )
        if min(self.shingle_words, self.band_rows, self.lane_bytes) < 1:
            raise ValueError(
                f"shingle_words, band_rows and lane_bytes are positive, got {self}"
            )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Every match is verified on the full shingle sets of the whole texts. A text that is null or has
    no words never matches. Neither does a row with a null id, which is kept with a null component.
    Rows that share an id count as one document with the matches of all its texts. Other columns
    are ignored, and empty input gives an empty result.
    """
    docs = select_id_and_text(docs)
    signatures = stage(_compute_signatures(docs, settings))
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = stage(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    exact_edges = eligible.join(
        representatives.toDF("digest", "root"), "digest"
    ).select("doc_id", "root")

    members = _get_bucket_members(
        eligible.join(representatives, ["digest", "doc_id"], "left_semi")
    )
    candidate_ids = stage(members.select("doc_id").distinct())
    prefiltered_docs, _ = split_by_keys(docs, candidate_ids, "doc_id")
    texts = stage(prefiltered_docs.join(candidate_ids, "doc_id"))
    stars = members.select("leader", "doc_id", "bytes").distinct()
    n_shards = expr(
        f"least(ceil(sum(bytes) / {settings.lane_bytes}), count(*) - 1) AS lanes"
    )
    oversized_stars = stage(stars.groupBy("leader").agg(n_shards).filter("lanes > 1"))
    edges = _verify(_build_star_tiles(stars, oversized_stars), texts, settings)

    if not oversized_stars.isEmpty():
        partial_components = connected_components(edges)
        unresolved = with_components(
            members.join(oversized_stars, "leader", "left_semi"),
            "doc_id",
            partial_components,
        )
        unresolved = _prune_low_overlap_members(stage(unresolved), texts, settings)
        edges = partial_components.union(
            _verify(_build_bucket_tiles(unresolved, settings), texts, settings)
        )
    components = connected_components(edges.union(exact_edges))
    return with_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the original rows of the kept documents, deduplicated by id and text.

    Only rows that may be dropped or duplicated are shuffled.
    """
    labels = find_near_duplicates(docs, settings).filter("doc_id IS NOT NULL")
    affected_ids = stage(
        labels.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
    )
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long").alias("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(
        expr("string(row)")
    )
    candidates, unaffected = split_by_keys(
        rows.filter("doc_id IS NOT NULL"), affected_ids, "doc_id"
    )
    retained = candidates.join(affected_ids.filter("NOT kept"), "doc_id", "left_anti")
    deduplicated = retained.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return (
        unaffected.unionByName(deduplicated.drop("copy"))
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_signatures(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest and one LSH bucket per band."""
    lsh_params = settings.threshold, settings.band_rows, settings.miss_rate
    minhash_bc = broadcast_model(
        docs, CirculantMinHash.for_threshold(*lsh_params, settings.seed)
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            buckets = minhash_bc.value.buckets(shingle_sets)
            columns = {
                "doc_id": batch["doc_id"],
                "bytes": pc.add(
                    pc.binary_length(batch["text"]).cast("int64"), _DOCUMENT_BYTES
                ),
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "buckets": to_lists(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * buckets.shape[1]
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, bytes long, n_shingles long, digest binary, buckets array<long>"
    )
    return docs.mapInArrow(hash_batches, schema)


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with its smallest id as ``leader``."""
    entries = representatives.select(
        "doc_id", "bytes", explode("buckets").alias("bucket")
    )
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    leaders = (
        entries.groupBy("bucket").agg(*id_bounds).filter("leader < last").drop("last")
    )
    return stage(entries.join(stage(leaders), "bucket"))


def _build_star_tiles(stars: DataFrame, oversized_stars: DataFrame) -> DataFrame:
    """Build one tile per shard of each star, replicating the leader to every shard."""
    with_shard_counts = stars.join(oversized_stars, "leader", "left").fillna(
        {"lanes": 1}
    )
    shards_expr = "if(doc_id = leader, sequence(0, lanes - 1), array(pmod(xxhash64(doc_id), lanes)))"
    return with_shard_counts.selectExpr(
        "doc_id", "leader", f"explode({shards_expr}) AS lane"
    )


def _prune_low_overlap_members(
    members: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Drop members of skewed buckets that share too few shingles to match any other member.

    Both sets in a match share at least a fraction ``t`` (the threshold) of their shingles, so
    members below that are dropped. The smaller set shares at least ``2t / (1 + t)``; members below
    that are flagged ``aloof`` and cannot match each other.
    """
    members = members.withColumn("aloof", lit(False))
    skewed_buckets = stage(
        _plan_bucket_shards(members, settings).filter("minor > 1").select("bucket")
    )
    if skewed_buckets.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_columns = {
                "doc_id": to_numpy(batch["doc_id"]).repeat(sizes),
                "size": sizes.repeat(sizes),
            }
            yield pa.record_batch(
                doc_columns | {"shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    unshared_ratios = (
        texts.join(skewed_members.select("doc_id").distinct(), "doc_id")
        .mapInArrow(explode_shingles, "doc_id long, size long, shingle long")
        .groupBy("shingle")
        .agg(
            expr("count(*) AS n"),
            expr("min(doc_id) AS doc_id"),
            expr("min(size) AS size"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(expr("count(*) / max(size) AS own_share"))
    )
    # An id with several texts can match through any of them, so it is never pruned.
    single_text_ids = texts.groupBy("doc_id").count().filter("count = 1")
    unshared_ratios = stage(
        unshared_ratios.join(single_text_ids, "doc_id", "left_semi")
    )
    overlap = 1 + _ROUNDING - zeroifnull("own_share")
    t = settings.threshold
    candidates = skewed_members.join(unshared_ratios, "doc_id", "left").filter(
        overlap >= t
    )
    candidates = candidates.withColumn("aloof", overlap < 2 * t / (1 + t)).drop(
        "own_share"
    )
    return stage(
        candidates.unionByName(members.join(skewed_buckets, "bucket", "left_anti"))
    )


def _plan_bucket_shards(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Compute the ``major`` and ``minor`` shard counts for each bucket.

    Major shards hold members that need no comparison with each other: the ``largest`` component
    or, where that is null, all ``aloof`` members. Minor shards hold the rest.
    """
    capped_bytes = f"least(bytes, {settings.lane_bytes})"
    component_sizes = members.groupBy("bucket", "component_id").agg(
        expr(f"sum({capped_bytes}) AS weight"),
        expr(f"sum(if(aloof, {capped_bytes}, 0)) AS aloof"),
    )
    major_bytes = "greatest(max(weight), sum(aloof))"
    return component_sizes.groupBy("bucket").agg(
        expr(
            "if(max(weight) < sum(aloof), NULL, max_by(component_id, weight)) AS largest"
        ),
        expr(f"ceil({major_bytes} / {settings.lane_bytes}) AS major"),
        expr(f"ceil((sum(weight) - {major_bytes}) / {settings.lane_bytes}) AS minor"),
    )


def _build_bucket_tiles(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Build one tile for each pair of a bucket's shards that could yield a new edge.

    Minor shards are numbered first.
    """
    shard_expr = """if(coalesce(component_id = largest, aloof),
        minor + pmod(xxhash64(doc_id), major), pmod(xxhash64(doc_id), minor))"""
    shard_plans = stage(_plan_bucket_shards(members, settings).filter("minor > 0"))
    sharded = members.join(shard_plans, "bucket").withColumn("own", expr(shard_expr))
    paired_shards_expr = (
        "explode(sequence(0, minor + if(own < minor, major, 0) - 1)) AS other"
    )
    return sharded.selectExpr("doc_id", "bucket", "own", paired_shards_expr).selectExpr(
        "doc_id", "bucket", "least(own, other) AS low", "greatest(own, other) AS high"
    )


def _verify(tiles: DataFrame, texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Verify matches per tile and link each document to the smallest id in its local component.

    All columns of ``tiles`` except ``doc_id`` form the tile's grouping key.
    """
    threshold = Fraction(settings.threshold).limit_denominator(10**6)

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = to_numpy(tile["doc_id"])
        pairs = find_similar_pairs(
            build_shingle_sets(tile["text"], settings.shingle_words), threshold
        )
        roots = ids[find_local_roots(len(ids), *pairs)]
        return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

    tile_texts = tiles.join(texts.filter(col("text").rlike(r"\S")), "doc_id")
    return tile_texts.groupBy(*tiles.drop("doc_id").columns).applyInArrow(
        find_edges, "node long, root long"
    )
