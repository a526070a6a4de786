"""Tests for learned code embeddings: the output table, similarity and mean-pooled features."""

import json
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from propensa.columns import ROUND_SCORES, SEQUENCE_FIELDS, TARGETS
from propensa.jobs.field_embeddings import event_field_embeddings
from propensa.plans.sequences_sql import SEQUENCE_SAMPLE
from propensa.sources.tables import create_literal_df
from tests.compare import mean_auc, pairwise_auc, run_duckdb_sql

SIZES = {"event_type": 12, "hour": 6}
WIDTHS = {"event_type": 4, "hour": 2}


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("embeddings")
    embeddings_pdf = event_field_embeddings(spark, small_dir, output_dir).toPandas()
    return output_dir, dict(list(embeddings_pdf.sort_values("code").groupby("field")))


@pytest.fixture(scope="module")
def sample(small_dir):
    pdf = (
        run_duckdb_sql(SEQUENCE_SAMPLE, small_dir).to_pandas().query("split != 'test'")
    )
    return pdf.assign(control=4 * pdf.event_type - pdf.event_time % 4)


@pytest.fixture(scope="module")
def habits(spark):
    """Generate sequences for three client segments, each with three exclusive event types."""
    rng, rows = np.random.default_rng(1), []
    for client_id in range(300):
        length = rng.integers(1, 40)
        event_types = 1 + client_id % 3 * 3 + rng.integers(0, 3, length)
        rows.append(
            (str(client_id), event_types.tolist(), rng.integers(1, 5, length).tolist())
        )
    return create_literal_df(
        spark, rows, "id string, event_type array<int>, hour array<int>"
    )


def test_equivalent_codes_have_similar_embeddings(run):
    output_dir, embeddings_by_field = run
    vectors = np.stack(embeddings_by_field["control"].vector)[1:21]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [
        (a // 4 == b // 4, vectors[a] @ vectors[b])
        for a, b in combinations(range(20), 2)
    ]
    report = json.loads((output_dir / "reports" / "embedding_control.json").read_text())
    assert report["auc"] == pytest.approx(pairwise_auc(*zip(*pairs)))
    assert report["auc"] > 0.85


def test_linear_model_on_mean_embeddings_generalizes_to_unseen_clients(run, sample):
    embeddings = {
        field: np.stack(field_pdf.vector) for field, field_pdf in run[1].items()
    }
    means = [
        [embeddings[f][codes].mean(axis=0) for codes in sample[f]]
        for f in SEQUENCE_FIELDS
    ]
    features = np.column_stack([*means, np.ones(len(sample))])
    assert features.shape[1] == 125 + 1
    labels = np.stack(sample.target)
    is_train = np.array(sample.split == "train")
    scores = features @ np.linalg.lstsq(features[is_train], labels[is_train])[0]
    held_out_pdf = pd.DataFrame(
        np.hstack([labels, scores])[~is_train], columns=TARGETS + ROUND_SCORES
    )
    assert mean_auc(held_out_pdf, ROUND_SCORES) > 0.72
