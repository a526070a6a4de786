"""Score texts with a word-level probabilistic suffix tree.

The tree (Ron, Singer and Tishby, "The power of amnesia") grows one level per pass over the corpus.
A context is a candidate if it is frequent enough, and is retained if its next-token distribution
diverges from that of its suffix. A token is scored using its longest retained context:

    P(w | s) = max(count(s w) - 1, 0) / count(s) + escape(s) * P(w | next shorter retained suffix)

``escape(s)`` is the probability mass freed by discounting. The root backs off to a uniform
distribution over the vocabulary plus one unknown token, so every distribution sums to one and no
token has zero probability.

The vocabulary, contexts and next-token counts grow with the corpus, so they stay in DataFrames.
Only bitmap filters are broadcast. They drop most non-matching keys before the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, pmod

from propensa.llm.arrays import (
    Texts,
    distinct,
    lengths_to_offsets,
    packed,
    segment_sums,
    sort_and_group_hashes,
    text_batches,
    text_slices,
    to_numpy,
    unpacked,
)
from propensa.llm.bitmaps import HashPredicate, build_bitmap_filter
from propensa.llm.blocks import BLOCK_BYTES, DocumentBlocks, build_requests
from propensa.llm.frames import (
    IntermediateTables,
    select_id_and_text,
    releasing_shuffles,
    stage,
)
from propensa.llm.words import GOLDEN, mix_bits, split_words
from propensa.operators.skew import LookupTable, max_rows_per_task

# An n-gram's key is the polynomial hash of its token hashes, with base GOLDEN.
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64)).view(np.int64)
(_END,) = mix_bits(np.array([2], np.uint64))
_REQUEST_SCHEMA = "block int, bucket int, keys binary"
_RESPONSE_SCHEMA = "block int, bucket int, counts binary, followers binary"
# Small enough for word hashing to stay within the CPU cache.
_SLICE_BYTES = 2**17
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_depth double"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Thresholds that control which contexts the tree retains.

    A candidate has at most ``max_depth`` tokens and precedes at least ``min_count`` training
    tokens, regardless of corpus size. It is retained if its count times its Kullback-Leibler
    divergence from its suffix's distribution is at least ``min_divergence`` nats.
    """

    max_depth: int = 3
    min_count: int = 4
    min_divergence: float = 2.0

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_count < 2:
            raise ValueError(f"need max_depth >= 0 and min_count >= 2, got {self}")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree, stored as DataFrames of n-grams with a ``key`` and a training count ``n``.

    ``states[depth]`` holds the retained contexts and their distinct next-token counts
    (``followers``). ``transitions`` holds the n-grams formed by a state and a next token.
    """

    states: list[DataFrame]
    transitions: DataFrame
    train_tokens: int
    vocabulary: int


class _TokenBatch:
    """Hashes of the lower-cased words in a batch of texts, with an end token after each text."""

    def __init__(self, texts: Texts) -> None:
        hashes, counts = [], []
        for text_slice in text_slices(texts, _SLICE_BYTES):
            words = split_words(pc.ascii_lower(texts[text_slice]))
            hashes.append(np.insert(words.hashes, words.offsets[1:], _END))
            counts.append(words.counts + 1)
        self.hashes = np.concatenate(hashes)
        self.offsets = lengths_to_offsets(np.concatenate(counts))

    def sequences(self, max_length: int) -> np.ndarray:
        """Return the n-gram keys ending at each position, one row per n from 0 to ``max_length``.

        The end token of one text also serves as the start token of the next.
        """
        keys = np.zeros((max_length + 1, len(self.hashes)), np.uint64)
        for length in range(max_length):
            keys[length + 1] = np.roll(keys[length], 1) * GOLDEN + self.hashes
        return keys


def fit_suffix_tree(
    docs: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Fit a tree on all texts in full, using ASCII-lower-cased words and one end token per text.

    Null texts are treated as empty, duplicate rows count each time, and ids and other columns do
    not affect the result. With empty input, the tree has only the unknown token, with probability
    one. Each text is processed by a single task, which needs about 200 bytes per word for both
    fitting and scoring.
    """
    docs, spark = select_id_and_text(docs), docs.sparkSession
    blocks = DocumentBlocks(docs, block_bytes)
    end_token = int(_END.view(np.int64))
    fit_tables = IntermediateTables(spark)
    depth_tables = IntermediateTables(spark)
    counts = fit_tables.stage(
        _count_next_tokens(docs, blocks, None, 0, block_bytes).drop("suffix")
    )
    n_tokens, vocab_size = (
        size or 0 for size in counts.agg(F.sum("n"), count("*")).first()
    )

    total = max(n_tokens, 1)
    followers = max(vocab_size, 1)
    states = [
        spark.createDataFrame(
            pa.table({"key": [0], "n": [total], "followers": [followers]})
        )
    ]
    transitions = candidates = counts
    probability = (col("n") - 1 + followers / (vocab_size + 1)) / total
    backoff = counts.where("n > 1").select(
        "key", col("key").alias("token"), probability
    )

    @arrow_udf("long")
    def get_context_keys(keys: pa.Array, last_tokens: pa.Array) -> pa.Array:
        return pa.array((to_numpy(keys) - to_numpy(last_tokens)) * _GOLDEN_INVERSE)

    for depth in range(1, config.max_depth + 1):
        totals = candidates.where(col("n") >= config.min_count).toDF("context", "total")
        if totals.isEmpty():
            break
        with releasing_shuffles(spark):
            context_filter = build_bitmap_filter(totals.select("context"))
        counts = depth_tables.stage(
            _count_next_tokens(docs, blocks, context_filter, depth, block_bytes)
        )
        counts = counts.join(
            backoff.toDF("suffix", "token", "inherited"), "suffix"
        ).drop("suffix")
        counts = depth_tables.stage(
            counts.withColumn("context", get_context_keys("key", "token"))
        )
        is_retained = col("divergence") >= config.min_divergence
        scored = with_divergence(counts, totals).withColumn("retained", is_retained)

        state = "if(retained AND leads, struct(context AS key, total AS n, followers), NULL)"
        probability = (
            "if(retained, (n - 1 + followers * inherited) / total, inherited) AS chance"
        )
        next_depth_columns = ["token", probability] if depth < config.max_depth else []
        columns = "key", "n", "retained", f"{state} AS state", *next_depth_columns
        ngrams = fit_tables.stage(scored.selectExpr(*columns))
        depth_tables.release()
        states.append(ngrams.where("state IS NOT NULL").select("state.*"))
        transitions = transitions.union(ngrams.where("retained").select("key", "n"))
        if next_depth_columns:
            backoff = ngrams.select("key", "token", "chance")
            # Contexts must not cross document boundaries.
            candidates = ngrams.where(col("token") != end_token).select("key", "n")
    tree = SuffixTree(
        list(map(stage, states)), stage(transitions), n_tokens, vocab_size
    )
    fit_tables.release()
    return tree


def _count_next_tokens(
    docs: DataFrame,
    blocks: DocumentBlocks,
    context_filter: HashPredicate | None,
    depth: int,
    block_bytes: int,
) -> DataFrame:
    """Count (context, next token) n-grams whose context passes ``context_filter``.

    ``key`` identifies the n-gram, and ``suffix`` identifies it without its first token. Below the
    root, singletons are dropped because discounting reduces their count to zero.
    """
    n_buckets = blocks.count

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, block_bytes):
            suffixes, ngrams = _TokenBatch(batch["text"]).sequences(depth + 1)[-2:]
            if context_filter:
                mask = context_filter(np.roll(suffixes, 1))
                suffixes, ngrams = suffixes[mask], ngrams[mask]
            order, group_offsets = sort_and_group_hashes(ngrams)
            indices = order[group_offsets[:-1]]
            keys = ngrams[indices]
            extra_columns = {"counts": np.int32(np.diff(group_offsets))}
            if depth:
                # The first token's hash term repeats more than the suffix, so it compresses better.
                extra_columns["oldest"] = keys - suffixes[indices]
            yield from build_requests(
                n_buckets, 0, keys, packed, **extra_columns
            ).to_batches()

    def merge_counts(bucket: pa.Table) -> pa.Table:
        ngrams = unpacked(bucket["keys"], np.int64)
        order, group_offsets = sort_and_group_hashes(ngrams.view(np.uint64))
        counts = segment_sums(
            unpacked(bucket["counts"], np.int32)[order], group_offsets, np.int64
        )
        keep_mask = counts > min(depth, 1)
        indices = order[group_offsets[:-1][keep_mask]]
        leading_terms = unpacked(bucket["oldest"], np.int64) if depth else ngrams
        keys = ngrams[indices]
        return pa.table(
            {
                "key": keys,
                "suffix": keys - leading_terms[indices],
                "n": counts[keep_mask],
            }
        )

    schema = f"{_REQUEST_SCHEMA}, counts binary" + bool(depth) * ", oldest binary"
    partial_counts = docs.select("text").mapInArrow(count_ngrams, schema)
    return blocks.buckets(partial_counts).applyInArrow(
        merge_counts, "key long, suffix long, n long"
    )


def with_divergence(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each context's ``followers`` and count-weighted ``divergence`` from ``inherited``.

    Each occurrence is scored with a leave-one-out estimate. Otherwise every rare context would
    appear to diverge, because the probabilities of its few tokens are overestimated. A context with
    no repeated next token therefore has zero divergence and needs no row. Every other context has
    exactly one row where ``leads`` is true.

    ``totals`` holds the counts of the candidate contexts. Most contexts use a window function in a
    single task. Hot keys stay distributed and use partial aggregates that are joined back.
    """

    def context_stats_exprs(over: str) -> list[str]:
        return [f"total - sum(n - 1) {over} AS followers", f"min(key) {over} AS leader"]

    def divergence_expr(over: str) -> str:
        repeated_term = f"sum(n * ln(((n - 2) / inherited + followers) / total)) {over}"
        return f"{repeated_term} + (total - sum(n) {over}) * ln(followers / total) AS divergence"

    def with_window_stats(df: DataFrame) -> DataFrame:
        window = "OVER (PARTITION BY context)"
        with_stats = df.join(totals, "context").selectExpr(
            "*", *context_stats_exprs(window)
        )
        return with_stats.selectExpr("*", divergence_expr(window))

    hot_totals = totals.where(col("total") > max_rows_per_task(counts))
    hot_keys = hot_stats = LookupTable(
        hot_totals.selectExpr("*", "total AS busy_rows"), ["context"]
    )
    if hot_keys.count:
        for agg_exprs in (context_stats_exprs(""), [divergence_expr("")]):
            by_context = hot_stats.join(counts, busy=hot_keys).groupBy(
                hot_stats.table.columns
            )
            hot_stats = LookupTable(by_context.agg(*map(expr, agg_exprs)), ["context"])
        hot_rows = hot_stats.join(counts, busy=hot_keys).drop("busy_rows")
        scored = with_window_stats(
            hot_keys.join(counts, "left_anti", hot_keys)
        ).unionByName(hot_rows)
    else:
        scored = with_window_stats(counts)
    return scored.withColumn("leads", col("key") == col("leader"))


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    block_bytes: int = BLOCK_BYTES,
    n_batches: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_depth``.

    ``score`` is the tree's log10 probability of the whole text, and ``base_score`` is that of an
    add-one smoothed unigram model. ``n_known`` counts the tokens seen in training, and
    ``mean_depth`` is the mean length of the contexts used. A null or empty text has only its end
    token. Null ids and duplicate rows are scored like any other row, extra columns are ignored, and
    empty input gives an empty result.

    The lookup data is larger than the text, so documents are scored in ``n_batches`` batches, each
    releasing its shuffle files before the next starts. Results do not depend on ``n_batches`` or
    ``block_bytes``.
    """
    docs, batch_id = select_id_and_text(docs), pmod(F.hash("doc_id"), lit(n_batches))
    entries = tree.transitions.selectExpr("key", "n", "0L AS followers")
    entries = reduce(DataFrame.union, tree.states[1:], entries)
    with releasing_shuffles(docs.sparkSession):
        key_filter = build_bitmap_filter(entries.select("key"))
    batches = (docs.where(batch_id == i) for i in range(n_batches))
    scored = (
        stage(_score(batch, tree, entries, key_filter, block_bytes))
        for batch in batches
    )
    return reduce(DataFrame.union, scored)


def _score(
    docs: DataFrame,
    tree: SuffixTree,
    entries: DataFrame,
    key_filter: HashPredicate,
    block_bytes: int,
) -> DataFrame:
    """Score documents, using each n-gram lookup as a transition and as the next token's context."""
    blocks = DocumentBlocks(docs, block_bytes)
    n_buckets = blocks.count
    n_levels = len(tree.states)
    train_tokens = tree.train_tokens
    n_outcomes = tree.vocabulary + 1
    root_total = max(train_tokens, 1)
    root_followers = max(tree.vocabulary, 1)

    def extract_lookup_keys(
        block: pa.Table,
    ) -> tuple[_TokenBatch, np.ndarray, np.ndarray]:
        tokens = _TokenBatch(block["text"])
        keys = tokens.sequences(n_levels)[1:]
        # Always request unigrams so that every block gets a response.
        lookup_mask = np.vstack(
            [np.ones(len(tokens.hashes), bool), *map(key_filter, keys[1:])]
        )
        # Skip keys that span two texts: they depend on row order, which may differ between passes.
        for level in range(2, n_levels):
            for lag in range(1, level):
                lookup_mask[level] &= np.roll(tokens.hashes != _END, lag)
        return tokens, lookup_mask, keys[lookup_mask]

    def build_block_requests(block: pa.Table) -> pa.Table:
        *_, keys = extract_lookup_keys(block)
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        return build_requests(n_buckets, block["block"][0].as_py(), keys, packed)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, lookup_mask, keys = extract_lookup_keys(block)
        order, group_offsets = sort_and_group_hashes(keys)
        indices = np.flatnonzero(lookup_mask)[order]
        responses = responses.sort_by("bucket")
        counts, followers = np.zeros((2, *lookup_mask.shape), np.int64)
        for values, name in ((counts, "counts"), (followers, "followers")):
            values.ravel()[indices] = _unpack_counts(responses[name]).repeat(
                np.diff(group_offsets)
            )
        probs = (
            np.maximum(counts[0] - 1, 0) + root_followers / n_outcomes
        ) / root_total
        depths = np.zeros(len(probs))
        for depth in range(1, n_levels):
            positions = np.flatnonzero(np.roll(followers[depth - 1], 1))
            state_idx = depth - 1, positions - 1
            discounted = np.maximum(counts[depth, positions] - 1, 0)
            probs[positions] = (
                discounted + followers[state_idx] * probs[positions]
            ) / counts[state_idx]
            depths[positions] = depth
        lengths = np.diff(tokens.offsets)
        base_probs = (counts[0] + 1) / (train_tokens + n_outcomes)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": segment_sums(counts[0] > 0, tokens.offsets, np.int64),
                "base_score": segment_sums(np.log10(base_probs), tokens.offsets),
                "score": segment_sums(np.log10(probs), tokens.offsets),
                "mean_depth": segment_sums(depths, tokens.offsets) / lengths,
            }
        )

    requests = blocks.buckets(blocks.apply(build_block_requests, _REQUEST_SCHEMA))
    cogrouped = requests.cogroup(blocks.buckets_of(entries, "key"))
    return blocks.apply(
        score_block,
        _SCORE_SCHEMA,
        cogrouped.applyInArrow(_look_up_counts, _RESPONSE_SCHEMA),
    )


def _look_up_counts(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the count and follower count of each requested key, or zeros if it is missing.

    A state that is also a transition has two rows in ``entries``.
    """
    keys = to_numpy(entries["key"])
    unique_rows, ranks = distinct(keys)
    indices = pd.Index(keys[unique_rows]).get_indexer(
        unpacked(questions["keys"], np.int64)
    )
    counts = np.append(to_numpy(entries["n"])[unique_rows], 0)[indices]
    followers = np.int64(
        np.append(np.bincount(ranks, to_numpy(entries["followers"])), 0)
    )[indices]
    offsets = lengths_to_offsets(
        to_numpy(pc.binary_length(questions["keys"])) // keys.itemsize
    )
    responses = {
        "counts": _pack_counts(counts, offsets),
        "followers": _pack_counts(followers, offsets),
    }
    return pa.table({name: questions[name] for name in ("block", "bucket")} | responses)


def _pack_counts(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment in the smallest dtype that fits all counts, after an itemsize byte."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    header = bytes([values.itemsize])
    buffers = (header + values[start:end].tobytes() for start, end in pairwise(offsets))
    return pa.array(buffers, pa.binary())


def _unpack_counts(buffers: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(buf, f"u{buf[0]}", offset=1) for buf in buffers.to_pylist()]
    )
