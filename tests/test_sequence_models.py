"""Tests for what sequence models learn from event order and for scoring with saved models."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from propensa.columns import ROUND_SCORES, TARGETS
from propensa.jobs.saved_sequences import score_new_sequences, score_saved_sequences
from propensa.plans.sequences_sql import SEQUENCE_SAMPLE
from propensa.settings import DEFAULTS
from propensa.sources.schemas import InvalidInputError
from tests.compare import mean_auc, run_duckdb_sql
from tests.deliveries import flags

NOVEMBER_CUTOFF = DEFAULTS.cutoffs[1]


@pytest.fixture(scope="module")
def saved_run(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sequences")
    return output_dir, score_new_sequences(spark, small_dir, output_dir).toPandas()


def test_saved_model_generalizes_to_later_cutoff(small_dir, saved_run):
    query = """
        SELECT client_id || '_2022-12-31' AS id, least(count(*), 4096) AS kept_count
        FROM trx_{0} WHERE event_time < '2023-01-01'
            AND client_id IN (SELECT client_id FROM target_{0} WHERE mon < '2023') GROUP BY ALL"""
    expected = run_duckdb_sql(
        " UNION ALL ".join(map(query.format, ["train", "test"])), small_dir
    )
    scores = saved_run[1]
    assert len(scores) == len(scores.merge(expected.to_pandas())) == len(expected)
    # December was not a training cutoff, so that field is an unseen category in every event.
    assert (scores.unseen_count >= scores.kept_count).all()

    labels_query = f"""SELECT DISTINCT client_id || '_2022-12-31' AS id, {', '.join(TARGETS)}
        FROM target_train WHERE mon = '2023-01-31'"""
    assert (
        mean_auc(
            scores.merge(run_duckdb_sql(labels_query, small_dir).to_pandas()),
            ROUND_SCORES,
        )
        > 0.7
    )


def test_saved_model_reproduces_final_round_scores(spark, small_dir, saved_run):
    def get_artifact_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in output_dir.glob("saved_*/**/*")
        }

    output_dir = saved_run[0]
    mtimes_before = get_artifact_mtimes()
    actual = (
        score_saved_sequences(spark, small_dir, output_dir, NOVEMBER_CUTOFF)
        .toPandas()
        .set_index("id")
    )
    expected = pd.read_parquet(
        output_dir / "sequence_scores/round=4/split=test"
    ).set_index("id")
    expected = expected[expected.index.str.endswith(str(NOVEMBER_CUTOFF))]
    assert len(expected)
    np.testing.assert_allclose(
        actual.loc[expected.index, ROUND_SCORES], expected, atol=1e-9
    )
    assert get_artifact_mtimes() == mtimes_before


def test_scoring_requires_saved_model_and_month_end_cutoff(spark, tiny_dir, tmp_path):
    with pytest.raises(InvalidInputError, match="no saved sequence model"):
        score_saved_sequences(spark, tiny_dir, tmp_path, NOVEMBER_CUTOFF)
    with pytest.raises(ValueError, match="last day"):
        score_saved_sequences(spark, tiny_dir, tmp_path, date(2022, 11, 29))
