"""Tests for the string kernel and the toxicity model. All texts and insults are synthetic."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from propensa.llm.string_kernel import Landmarks, SubsequenceKernel, split_sentences
from propensa.llm.toxicity import fit_toxicity_model, nystrom_features, score_toxicity
from propensa.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)

INSULTS = ["blockhead", "nincompoop", "dunderhead", "numbskull"]
SCHEMA = "text string, toxic int"


def reference_kernel(left, right, kernel=SubsequenceKernel()):
    a, b = (plain_features(text, kernel) for text in (left, right))
    return sum(a[key] * b[key] for key in a.keys() & b.keys())


@cache
def plain_features(text, kernel):
    weights = Counter()
    for start in range(len(text)):
        candidates = range(
            start + 1, min(start + kernel.length + kernel.max_gap, len(text))
        )
        for positions in combinations(candidates, kernel.length - 1):
            gap = positions[-1] - start + 1 - kernel.length
            weights["".join(text[pos] for pos in (start, *positions))] += (
                kernel.decay**gap
            )
    return weights


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(3, 0.8, 2)])
def test_kernel_values_match_sum_over_all_subsequences(kernel):
    landmarks = ["a", " banana ", " go to hell ", "ü語ü語ü語 x"]
    texts = [
        "",
        " ban ana ",
        " go xto hell ",
        " hell to go ",
        "ü語" * 9,
        "b" + "an" * 3000,
    ]
    actual = Landmarks(landmarks, kernel).similarities(pa.array(texts))
    expected = [
        [reference_kernel(text, landmark, kernel) for landmark in landmarks]
        for text in texts
    ]
    assert actual == pytest.approx(np.array(expected))
    assert actual[2, 2] > actual[3, 2]


def test_nystrom_features_reproduce_kernel_projected_onto_landmarks():
    landmarks = [" kalomi", "kalomine", "kalomine", "nesura "]
    texts = [generate_text(n, 300) for n in range(4)]
    kernel_matrix = np.array(
        [[reference_kernel(a, b) for b in landmarks] for a in texts + landmarks]
    )
    cross, gram = np.split(kernel_matrix, [len(texts)])
    features, _ = nystrom_features(texts, Landmarks(landmarks, SubsequenceKernel()))
    assert cross.any()
    assert features @ features.T == pytest.approx(
        cross @ np.linalg.pinv(gram) @ cross.T, rel=1e-4
    )


def test_split_sentences_normalizes_simple_obfuscation():
    texts = ["You F.O.O.L! so 5illy\nf o o l a", None, "b c", "...", "word " * 30]
    sentences, offsets = split_sentences(pa.array(texts))
    assert sentences.to_pylist() == [
        " you fool ",
        " so silly ",
        " foola ",
        " b c ",
        f" {texts[-1]}",
    ]
    assert offsets.tolist() == [0, 3, 3, 4, 4, 5]


def make_document(seed, insult=""):
    sentences = [generate_text(seed * 10 + i, 8) for i in range(5)]
    sentences[seed % 5] += f" {insult} {generate_text(seed, 2)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [(make_document(seed, rng.choice(INSULTS)), 1) for seed in range(60)]
    clean = [
        (make_document(seed, rng.choice(["", "head", "number"])), 0)
        for seed in range(60, 200)
    ]
    edge_cases = [(None, 1), ("", 1), ("unlabelled", None), toxic[0]]
    return fit_toxicity_model(
        create_literal_df(spark, [*toxic, *clean, *edge_cases], SCHEMA)
    )


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    obfuscated = [
        "BLOCKHEAD",
        "blockxhead",
        "dunder-head",
        "n u m b s k u l l",
        "nincompooop",
    ]
    toxic = [
        make_document(300 + n, insult) for n, insult in enumerate(INSULTS + obfuscated)
    ]
    toxic.append(f"{generate_text(1, 50_000)} numbskull")
    clean = [
        *(make_document(seed, "head number") for seed in range(400, 420)),
        generate_text(2, 50_000),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    predicted = [row.predicted for row in scored_df.orderBy("doc_id").collect()]
    assert predicted == [1] * len(toxic) + [0] * len(clean)


def test_scores_match_reference_kernel_on_overlapping_passages(model):
    def compute_margin(passage):
        similarities = [
            reference_kernel(passage, landmark) for landmark in model.landmarks.strings
        ]
        return np.dot(similarities, model.coefficients) - 1

    sentences = [
        f"{generate_text(1, 17)} numb skull {generate_text(2, 9)}",
        "blockhead",
        generate_text(3, 4),
    ]
    margins = np.array(
        [
            compute_margin(f" {sentence} "[start : start + 2 * model.stride])
            for sentence in sentences
            for start in range(
                0, max(len(sentence) + 2 - model.stride, 1), model.stride
            )
        ]
    )
    calibration_features = [
        margins.max(),
        10 * np.clip((margins + 1) / 2, 0, 1).mean(),
        1,
    ]
    text = pa.array([". ".join(sentences)])
    assert model.margins(text)[1] == pytest.approx(margins)
    log_odds = np.dot(calibration_features, model.calibration)
    assert model.scores(text) == pytest.approx(1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize("inserted", ["x", " "])
def test_detects_most_insults_with_inserted_letter_or_space(model, inserted):
    obfuscated = [
        word[:pos] + inserted + word[pos:]
        for word in INSULTS
        for pos in range(1, len(word))
    ]
    scores = model.scores(
        pa.array([make_document(500 + n, word) for n, word in enumerate(obfuscated)])
    )
    assert np.mean(scores >= 0.5) >= 0.9


def test_detects_insult_at_any_offset_in_text_without_spaces(spark):
    def make_unspaced_text(seed, insult=""):
        letters = generate_text(seed, 400).replace(" ", "")
        return letters[: 1000 + seed % 70] + insult + letters[1000 + seed % 70 :]

    rows = [
        (make_unspaced_text(seed, "blockhead" * (seed % 2)), seed % 2)
        for seed in range(120)
    ]
    fitted_model = fit_toxicity_model(create_literal_df(spark, rows, SCHEMA))
    for insult in ("", "blockhead"):
        scores = fitted_model.scores(
            pa.array([make_unspaced_text(seed, insult) for seed in range(200, 270)])
        )
        assert set(scores >= 0.5) == {bool(insult)}


def test_edge_case_rows_get_low_scores(spark, model):
    docs_df = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).selectExpr("*", "7 AS score")
    scored_rows = collect_sorted_rows(
        score_toxicity(docs_df, model), "text", "score", "predicted"
    )
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score < 0.5 and not predicted for _, score, predicted in scored_rows
    )
    assert {score for text, score, _ in scored_rows if not text} == {0.0}


def test_handles_empty_input_and_single_class_training_data(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    for rows, expected in (([], 0), ([("blockhead", 0)], 0), ([("blockhead", 1)], 1)):
        fitted_model = fit_toxicity_model(create_literal_df(spark, rows, SCHEMA))
        scored_df = score_toxicity(documents(spark, [(1, "blockhead")]), fitted_model)
        assert scored_df.first().predicted == expected
