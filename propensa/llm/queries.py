"""Predefined queries that run each corpus operator on a full table from a data directory.

The directory contains ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as
Parquet tables. Models are evaluated on held-out documents, selected by the CRC-32 of ``doc_id``.
"""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from propensa.llm.bpe import encode_documents
from propensa.llm.bpe_vocabulary import load_bpe
from propensa.llm.decontamination import flag_contaminated
from propensa.llm.embedding_dedup import find_similar_embeddings
from propensa.llm.html_text import extract_text
from propensa.llm.language_id import fit_language_model, identify_languages
from propensa.llm.line_dedup import remove_repeated_lines
from propensa.llm.manifest import audit_documents, build_manifest
from propensa.llm.near_dedup import NearDedupConfig, find_near_duplicates
from propensa.llm.periodic_runs import find_periodic_runs
from propensa.llm.piece_vocabulary import PieceVocabulary
from propensa.llm.pieces import encode_and_verify
from propensa.llm.substring_dedup import remove_repeated_passages
from propensa.llm.suffix_tree import fit_suffix_tree, score_texts
from propensa.llm.toxicity import fit_toxicity_model, labelled_texts, score_toxicity
from propensa.sources.files import read_bytes

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the URI of a file in ``TOKENIZER_DIR`` (a path on the submitting machine or a URI)."""
    base_dir = os.environ["TOKENIZER_DIR"]
    base_dir = (
        base_dir if urlsplit(base_dir).scheme else f"file:{Path(base_dir).absolute()}"
    )
    return f"{base_dir}/{name}"


def load_vocabulary(
    spark: SparkSession, model_path: str | None = None
) -> PieceVocabulary:
    """Load the given SentencePiece model, or the default one from ``TOKENIZER_DIR``."""
    return PieceVocabulary(
        read_bytes(spark, model_path or get_tokenizer_path(PIECE_MODEL))
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(7, 2)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labelled training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(labelled_texts(docs, labels))
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with three-word shingle Jaccard similarity >= 0.85."""
    config = NearDedupConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), config)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a text digest."""
    deduped_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def sentence_pieces(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that decoding restores its text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_and_verify(docs, load_vocabulary(spark, model_path))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus."""
    deduped_df = remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.drop("removed_lines")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking pairs with cosine similarity >= 0.95."""
    return find_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repetitive run, with digests of its runs and collapsed text.

    Runs are ranked by exponent (length / period). Ties go to the earliest run, then the shortest.
    """
    top_run_expr = """aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))"""
    lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    runs_df = find_periodic_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn("strongest", expr(top_run_expr)).selectExpr(
        "doc_id",
        "bigint(array_size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def manifest_audit_report(original_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Verify each document in a copy of a corpus against the original's manifest."""
    siblings_expr = "array_join(transform(proof, step -> step.left || step.right), '')"
    return audit_documents(copy_df, build_manifest(original_df)).selectExpr(
        *("key AS doc_id", "leaf", "subroot", "root"),
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        *("folded_root", "verified", "status"),
    )


def byte_pair_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = load_bpe(spark, model_path or get_tokenizer_path(BYTE_PAIR_MODEL))
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(docs, vocabulary, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(array_size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_chunks",
        "n_reused",
    )
