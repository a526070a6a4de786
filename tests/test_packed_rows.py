"""Tests that bit-packing training rows is lossless and keeps histogram memory usage low."""

import tracemalloc

import numpy as np

from propensa.models import by_models
from propensa.models.binning import FeatureBins
from propensa.models.bundles import FeatureBundles
from propensa.models.growth import GrowingModel
from propensa.models.trees import Histograms, derivatives
from propensa.settings import BoostingConfig


def test_packed_bins_round_trip():
    rng = np.random.default_rng(1)
    sizes = rng.integers(2, 128, 60)
    bins = rng.integers(0, sizes[:, None], (60, 20_000)).astype(np.int8)
    bins[:, 0] = sizes - 1
    bundles = FeatureBundles(np.arange(60), sizes)
    np.testing.assert_array_equal(bundles.unpack(bundles.pack(bins), range(60)), bins)


def test_feature_with_64_bins_uses_six_bits_of_memory_budget():
    bins = FeatureBins([f"f{n}" for n in range(64)], [list(range(62))] * 64, {})
    model = GrowingModel(BoostingConfig(1, 1, 0.1), bins.sizes > 0, 1000, 500)
    words = FeatureBundles(model.features, bins.sizes).pack(
        np.zeros((64, 1000), np.int8)
    )
    assert by_models.max_task_bytes(bins, [model]) == words.nbytes + 1000 == 49_000


def test_histogram_peak_memory_is_bounded_for_many_nodes():
    rng = np.random.default_rng(1)
    sizes = np.full(2, 64)
    num_rows = 2000
    layout = Histograms(np.arange(2), sizes, sizes < 0)
    bundles = FeatureBundles(np.arange(2), sizes)
    words = bundles.pack(rng.integers(0, 64, (2, num_rows), np.int8))
    grad_hess = derivatives(rng.normal(size=num_rows), rng.integers(0, 2, num_rows))
    nodes = rng.integers(0, 64, num_rows, np.uint8)
    sums = np.empty((64, 128), complex)
    tracemalloc.start()
    try:
        bundles.add_up(layout, words, np.arange(num_rows), nodes, grad_hess, sums)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums[:, -1].sum() == grad_hess.sum()
    assert peak_bytes < 2**19


def test_each_node_aggregates_only_its_smaller_child(monkeypatch):
    def spy_add_up(
        self, layout, words, row_indices, *args, original=FeatureBundles.add_up
    ):
        row_counts.append(words.shape[1] if row_indices is None else len(row_indices))
        original(self, layout, words, row_indices, *args)

    # The three features are highly correlated, so every split below the root is unbalanced.
    rng = np.random.default_rng(1)
    sizes = np.full(3, 2)
    num_rows = 20_000
    row_counts = []
    bins = np.int8(rng.integers(0, 2, num_rows) ^ (rng.random((3, num_rows)) < 0.05))
    labels = np.int8(rng.random(num_rows) < bins.mean(axis=0))
    model = GrowingModel(
        BoostingConfig(1, 3, 0.1), sizes > 0, num_rows, int(labels.sum())
    )
    layout = Histograms(model.features, sizes, sizes < 0)
    bundles = FeatureBundles(model.features, sizes)
    monkeypatch.setattr(FeatureBundles, "add_up", spy_add_up)
    by_models._boost(model, layout, bundles, bundles.pack(bins), labels)
    assert sorted(model.splits[0, :, 0]) == [0, 1, 2]
    assert row_counts[-1] < num_rows / 8
