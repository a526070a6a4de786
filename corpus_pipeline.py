"""Filter by language, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Every stage returns empty output for empty input.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from propensa.llm.decontamination import drop_contaminated
from propensa.llm.frames import stage
from propensa.llm.language_id import fit_language_model, filter_by_language_score
from propensa.llm.line_dedup import remove_repeated_lines
from propensa.llm.near_dedup import drop_near_duplicates
from propensa.llm.pieces import encode_and_verify
from propensa.llm.queries import load_vocabulary, read_table
from propensa.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training, and
    duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of three-line windows and drop documents with no lines left.

    Updates ``n_chars``, if present, for modified texts. Null and empty texts are kept, null ids
    sort last, and duplicate rows are not deduplicated against each other.
    """
    metadata = struct("*").dropFields("text").alias("rest")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.select(*[expr.alias(name) for name, expr in columns.items()])


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Texts without words and rows with a null id are not clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of any item in the ``benchmark`` table under ``sf_dir``.

    Null and empty texts are kept. Null ids and duplicate rows get no special handling.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Every row is encoded regardless of its id. ``ids`` is null for null text and empty for empty text.
    """
    return encode_and_verify(docs, load_vocabulary(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
