"""Tests for Naive Bayes language identification on synthetic languages."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from propensa.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import documents, sort_rows, generate_text, collect_sorted_rows

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im ène us", "cc": "жа ло ми не су"}
SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    *(
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ),
    (None, "no label"),
    ("dd", None),
    ("ee", "123"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_literal_df(spark, TRAINING_ROWS, SCHEMA).repartition(3)
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    assert model.languages == list(SYLLABLES)
    texts = [
        generate_text(77, 5, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(1, 30_000, SYLLABLES['aa'])} {generate_text(2, 90_000, SYLLABLES['bb'])}"
    )
    result_df = identify_languages(documents(spark, enumerate(texts)), model).filter(
        "score > 0.99"
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred") == list(
        enumerate(["aa", "bb", "cc", "bb"])
    )


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]

    rows = [("aa", "abc ab"), ("bb", "cab b"), ("bb", "bc")]
    joint_probs = {}
    for lang, prior in (("aa", 1 / 3), ("bb", 2 / 3)):
        counts = Counter(
            ngram
            for label, text in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        denominator = counts.total() + 0.1 * 2**17
        joint_probs[lang] = prior * math.prod(
            (counts[ngram] + 0.1) / denominator for ngram in extract_ngrams("ab c")
        )
    fitted_model = fit_language_model(create_literal_df(spark, rows, SCHEMA))
    predictions, scores = fitted_model.classify(pa.array(["b", "", "AB, 7 c!", "c"]))
    assert predictions[2] == max(joint_probs, key=joint_probs.get)
    assert scores[2] == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    valid_row = (None, generate_text(5, 9, SYLLABLES["aa"]))
    invalid_rows = [(1, None), (2, ""), (3, "12 _ ½ \U0001f600")]
    docs_df = documents(spark, [valid_row, valid_row, *invalid_rows]).selectExpr(
        "*", "'old' AS score"
    )
    actual = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert actual == sort_rows(
        [*[(None, "aa", 1.0)] * 2, *((i, "und", 0.0) for i, _ in invalid_rows)]
    )
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id IS NULL").collect()
    )


def test_breaks_ties_alphabetically_by_language(spark):
    fitted_model = fit_language_model(
        create_literal_df(spark, [("zz", "same"), ("bb", "same")], SCHEMA)
    )
    result_df = identify_languages(documents(spark, [(1, "same")]), fitted_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [
        ("bb", pytest.approx(0.5))
    ]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(create_literal_df(spark, [], SCHEMA))
    result_df = identify_languages(documents(spark, [(1, "word")]), empty_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    filtered_df = filter_by_language_score(
        documents(spark, [(1, "word"), (2, "12"), (3, None)]), empty_model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_raises_when_language_count_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="allow 2 languages"):
        fit_language_model(
            create_literal_df(spark, TRAINING_ROWS, SCHEMA), NgramHasher(bits=24)
        )
