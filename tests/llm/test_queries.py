"""Tests for the predefined corpus queries and the pipeline on the sample tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from propensa.llm import queries, queries_sql
from propensa.llm.frames import stage
from propensa.llm.pieces import decode_texts
from propensa.sources.tables import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, collect_sorted_rows

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_exact_queries_match_reference_sql(spark, tiny_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{tiny_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, tiny_dir), expected)


def held_out_mean(spark, data_dir, query, table_name, condition):
    joined_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table_name), "doc_id"
    )
    return joined_df.where("held_out").agg(avg(expr(f"int({condition})"))).first()[0]


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    is_correct = "lang_pred IN (lang, 'und')"
    assert (
        held_out_mean(
            spark, small_dir, queries.document_languages, "documents", is_correct
        )
        > 0.97
    )


def test_toxicity_accuracy_on_held_out_documents(spark, small_dir):
    is_correct = "predicted = toxic"
    assert (
        held_out_mean(spark, small_dir, queries.toxicity_scores, "labels", is_correct)
        > 0.93
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    results = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives > 0.8 * results.toxic.sum()
        and true_positives > 0.85 * results.predicted.sum()
    )


def test_suffix_tree_outperforms_frequency_baseline_on_held_out_documents(
    spark, small_dir
):
    beats_baseline = "score > base_score"
    assert (
        held_out_mean(
            spark, small_dir, queries.suffix_tree_scores, "documents", beats_baseline
        )
        > 0.9
    )


def test_page_texts_strips_markup_and_preserves_footers(spark, tiny_dir):
    pages_df = queries.page_texts(spark, tiny_dir)
    assert pages_df.where(
        "text RLIKE '<p>|track\\\\(|margin:' OR text NOT LIKE '%©%'"
    ).isEmpty()


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    benchmark_text = generate_text(1, 30)
    footer = "kalo mine\nsura tevo\ndipu kalo"
    duplicate_text = generate_text(2, 200)
    rows = [
        (1, f"{generate_text(3, 40)}\n{footer}"),
        (2, f"{generate_text(4, 40)}\n{footer}"),
        (3, footer),
        *[(4, duplicate_text)] * 2,
        (5, f"{duplicate_text} kalo"),
        (6, f"{generate_text(5, 40)} {benchmark_text}"),
        (7, "12345"),
        (8, None),
        (9, ""),
        (None, generate_text(6, 9000)),
    ]
    extra_columns = (
        "if(doc_id = 1, NULL, 'aa') AS lang",
        "bigint(length(text)) AS n_chars",
        "1 AS n_lines",
    )
    docs_df = documents(spark, rows).selectExpr("*", *extra_columns)
    data_dir = str(tmp_path)
    create_literal_df(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")

    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage(stage_fn(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids.append(
            collect_sorted_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id")), "*"
            )
        )
    assert dropped_ids == [[(7,), (8,), (9,)], [(3,)], [(4,), (5,)], [(6,)]]
    assert docs_df.where("n_chars != length(text) OR n_lines != 1").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    texts = collect_sorted_rows(
        decode_texts(encoded_df, queries.load_vocabulary(spark)), "doc_id", "text"
    )
    assert texts == [rows[0], (2, generate_text(4, 40)), (4, duplicate_text), rows[-1]]


def test_pipeline_handles_empty_tables(spark, tiny_dir, tmp_path):
    for table_name in ("documents", "benchmark"):
        df = queries.read_table(spark, tiny_dir, table_name)
        df.limit(0).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
