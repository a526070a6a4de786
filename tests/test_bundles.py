"""Tests that feature bundling produces identical trees with less compute and memory."""

import tracemalloc

import numpy as np
import pytest

from propensa.models import boosting, by_models
from propensa.models.boosting import Task
from propensa.models.bundles import FeatureBundles
from propensa.models.growth import GrowingModel
from propensa.models.trees import Histograms, derivatives
from propensa.operators.skew import BROADCAST_BYTES
from propensa.settings import BoostingConfig
from tests.test_boosting import assert_same_trees, fit, make_synthetic_data, to_spark


def test_bundle_marginals_match_per_feature_histograms():
    rng = np.random.default_rng(1)
    bin_counts = np.array([64, 2, 127, 64, 5, 32, 9, 3, 12])
    features = np.delete(np.arange(len(bin_counts)), 4)
    num_rows = 40_000
    bins = rng.integers(0, bin_counts[:, None], (len(bin_counts), num_rows)).astype(
        np.int8
    )
    grad_hess = derivatives(rng.normal(size=num_rows), rng.integers(0, 2, num_rows))
    node_ids = rng.integers(0, 32, num_rows, np.uint8)
    row_indices = np.flatnonzero(bins[1])
    layout = Histograms(features, bin_counts, bin_counts == 32)
    bundles = FeatureBundles(features, bin_counts)

    expected, actual = np.empty((2, 32, len(layout.owners)), complex)
    layout.add_up(
        layout.cells(bins)[row_indices],
        node_ids[row_indices],
        grad_hess[row_indices],
        expected,
    )
    bundles.add_up(layout, bundles.pack(bins), row_indices, node_ids, grad_hess, actual)
    np.testing.assert_array_equal(actual, expected)
    assert len(bundles.members) == 3


def test_bundled_training_matches_data_parallel_training(spark, set_conf, monkeypatch):
    df = to_spark(spark, make_synthetic_data(900, seed=5))
    tasks = [
        Task("all", "by_place", BoostingConfig(trees=2, depth=3, rate=0.5)),
        Task(
            "some",
            "if(noise > 0, additive, NULL)",
            BoostingConfig(2, 3, 0.5),
            ["a", "b", "place"],
        ),
    ]
    monkeypatch.setattr(by_models, "_FEWEST_LEAF_ROWS", 0)
    bundled = fit(df, tasks)
    set_conf({BROADCAST_BYTES: 0})
    for name, data_parallel in fit(df, tasks).boosters.items():
        assert_same_trees(bundled.boosters[name], data_parallel)


def test_broadcast_budget_counts_only_rows_used_by_model(spark, set_conf, monkeypatch):
    df = to_spark(spark, make_synthetic_data(900, seed=5))
    tasks = [
        Task(f"m{n}", "if(noise > 0, additive, NULL)", BoostingConfig(1, 1, 0.5))
        for n in range(6)
    ]
    set_conf({BROADCAST_BYTES: 5000})
    monkeypatch.setattr(
        boosting, "grow_by_rows", lambda *_: pytest.fail("one job per level")
    )
    assert fit(df, tasks).boosters["m5"].trees.values.any()


def test_boosting_peak_memory_is_below_binned_data_size():
    rng = np.random.default_rng(1)
    bin_counts = np.full(64, 64)
    num_rows = 200_000
    bins = rng.integers(0, 64, (64, num_rows), np.int8)
    labels = rng.integers(0, 2, num_rows, np.int8)
    model = GrowingModel(
        BoostingConfig(2, 2, 0.1), bin_counts > 0, num_rows, int(labels.sum())
    )
    layout = Histograms(model.features, bin_counts, bin_counts < 0)
    bundles = FeatureBundles(model.features, bin_counts)
    packed_bins = bundles.pack(bins)
    tracemalloc.start()
    try:
        by_models._boost(model, layout, bundles, packed_bins, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.finished
    assert peak_bytes < bins.nbytes
