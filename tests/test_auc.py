"""Tests for exact and approximate ROC AUC against a brute-force pairwise reference."""

import numpy as np
import pytest

from propensa.columns import TARGETS
from propensa.operators import auc
from propensa.operators.auc import fold_auc_table, roc_auc
from propensa.operators.sketches import estimated_auc
from propensa.sources.tables import create_literal_df
from tests.compare import pairwise_auc

ROWS = 4000
RNG = np.random.default_rng(5)
LABELS = (RNG.random(ROWS) < 0.4).astype(int)
SCORES = {
    "smooth": RNG.normal(LABELS, 1),
    "tied": np.round(RNG.normal(LABELS, 1)) * (RNG.random(ROWS) < 0.5),
    "narrow": 0.5 + 1e-12 * RNG.normal(-LABELS, 1),
    "vast": RNG.choice([-1, 1], ROWS) * 10 ** RNG.uniform(-300, 300, ROWS),
}


def test_saturated_scores_are_ranked_exactly_without_group_skew(spark, monkeypatch):
    def checked_join_runs(runs, keys, order, labels):
        if order == "score":
            assert runs.groupBy(keys).count().filter("count > 20").isEmpty()
        return original_join_runs(runs, keys, order, labels)

    original_join_runs = auc._join_runs
    scores = 0.9999 + 1e-6 * SCORES["smooth"]
    monkeypatch.setattr(auc, "_join_runs", checked_join_runs)
    actual = roc_auc(
        create_literal_df(spark, zip(scores, LABELS), "score double, label int"), []
    ).first()
    assert actual.auc == pytest.approx(pairwise_auc(LABELS, scores), abs=1e-12)


def test_auc_is_exact_across_score_distributions(spark):
    rows = [
        (name, *row) for name, scores in SCORES.items() for row in zip(scores, LABELS)
    ]
    scored_df = create_literal_df(spark, rows, "shape string, score double, label int")
    actual = {row.shape: row[1:] for row in roc_auc(scored_df, ["shape"]).collect()}
    assert actual == {
        name: (
            LABELS.sum(),
            ROWS - LABELS.sum(),
            pytest.approx(pairwise_auc(LABELS, scores), abs=1e-12),
        )
        for name, scores in SCORES.items()
    }


def test_estimated_auc_is_within_error_bound(spark):
    ddl = ", ".join(
        [
            *(f"{name} double" for name in SCORES),
            *(f"{target} int" for target in TARGETS),
        ]
    )
    labelled_df = create_literal_df(spark, zip(*SCORES.values(), *[LABELS] * 4), ddl)
    estimates = estimated_auc(labelled_df, list(SCORES)).orderBy("target").collect()
    for row, scores in zip(estimates, SCORES.values(), strict=True):
        assert (row.positives, row.negatives) == (LABELS.sum(), ROWS - LABELS.sum())
        assert row.auc == pytest.approx(pairwise_auc(LABELS, scores), abs=0.002)


def test_overall_auc_is_macro_average_excluding_single_class_folds(spark):
    folds = {
        (0, 1): [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)],
        (1, 1): [(0.1, 0), (0.9, 1), (None, 1)],
        (0, 2): [(0.5, 0), (0.5, 1)],
        (1, 2): [(0.3, 0)],
    }
    rows = [(*key, *row) for key, fold_rows in folds.items() for row in fold_rows]
    scored_df = create_literal_df(
        spark, rows, "fold int, target int, score double, label int"
    )
    actual = {row[:2]: row[2:] for row in fold_auc_table(scored_df, [0, 1]).collect()}
    assert len(actual) == 2 * 4 + 4 + 1
    assert actual["0", "1"] == (2, 2, 0.875)
    assert actual["1", "2"] == (0, 1, None)
    assert actual["all", "1"] == (3, 3, 0.9375)
    assert actual["all", "4"] == (0, 0, None)
    assert actual["all", "all"] == (4, 5, (0.9375 + 0.5) / 2)
