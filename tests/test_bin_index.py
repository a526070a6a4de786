"""Tests that the bin index reproduces root histograms and split masks without repeated unpacking."""

import numpy as np
import pytest

from propensa.models import by_models
from propensa.models.bin_index import BinIndex
from propensa.models.bundles import FeatureBundles
from propensa.models.growth import GrowingModel
from propensa.models.trees import Histograms, Split, derivatives
from propensa.settings import BoostingConfig

BIN_COUNTS = np.array([64, 2, 127, 64, 5, 32, 9, 3, 12, 2])


def make_sparse_rows(num_rows, bin_counts=BIN_COUNTS):
    """Generate random bins, two thirds set to each feature's mode. The fifth feature is unused."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, bin_counts[:, None], (len(bin_counts), num_rows))
    mode_bins = rng.integers(0, bin_counts)[:, None]
    bins = np.where(rng.random(bins.shape) < 2 / 3, mode_bins, bins).astype(np.uint8)
    bins[9:10] = 1
    features = np.flatnonzero(np.arange(len(bin_counts)) != 4)
    labels = np.int8(rng.random(num_rows) < (bins[0] + 1) / (2 * bin_counts[0]))
    return (
        Histograms(features, bin_counts, bin_counts == 32),
        FeatureBundles(features, bin_counts),
        bins,
        labels,
    )


def fit_model(config, num_rows, bin_counts=BIN_COUNTS, copies=None):
    layout, bundles, bins, labels = make_sparse_rows(num_rows, bin_counts)
    feature_mask = np.isin(np.arange(len(bin_counts)), layout.features)
    model = GrowingModel(config, feature_mask, num_rows, int(labels.sum()))
    by_models._boost(model, layout, bundles, bundles.pack(bins), labels, copies)
    return model


@pytest.mark.parametrize("rows", [0, 1, 40_000])
@pytest.mark.parametrize("copies", [1, 10**6])
def test_indexed_root_histogram_matches_full_scan(rows, copies):
    layout, bundles, bins, labels = make_sparse_rows(rows)
    grad_hess = derivatives(np.linspace(-4, 0, rows), labels) * copies
    expected, actual = np.empty((2, 1, len(layout.owners)), complex)
    layout.add_up(layout.cells(bins), np.zeros(rows, np.uint8), grad_hess, expected)
    BinIndex.if_small(layout, bundles, bundles.pack(bins)).add_up(grad_hess, actual)
    np.testing.assert_array_equal(actual, expected)


def test_index_is_skipped_for_uniformly_distributed_bins():
    bin_counts = np.full(64, 64)
    layout = Histograms(np.arange(64), bin_counts, bin_counts < 0)
    bundles = FeatureBundles(np.arange(64), bin_counts)
    bins = np.random.default_rng(1).integers(0, 64, (64, 5000), np.uint8)
    assert BinIndex.if_small(layout, bundles, bundles.pack(bins)) is None


@pytest.mark.parametrize("rows", [0, 900, 40_000])
@pytest.mark.parametrize("most_copies", [1, 10**5])
def test_trees_are_identical_with_and_without_index(monkeypatch, rows, most_copies):
    config = BoostingConfig(6, 4, 0.5, feature_share=0.6)
    copies = np.arange(rows) % most_copies + 1
    indexed = fit_model(config, rows, copies=copies)
    monkeypatch.setattr(BinIndex, "if_small", lambda *_: None)
    unindexed = fit_model(config, rows, copies=copies)
    np.testing.assert_array_equal(indexed.splits, unindexed.splits)
    np.testing.assert_array_equal(indexed.values, unindexed.values)


def test_root_histogram_is_not_built_from_packed_rows(monkeypatch):
    def checked_add_up(
        self, layout, packed_bins, row_indices, *args, original=FeatureBundles.add_up
    ):
        assert row_indices is not None
        original(self, layout, packed_bins, row_indices, *args)

    monkeypatch.setattr(FeatureBundles, "add_up", checked_add_up)
    assert fit_model(BoostingConfig(3, 2, 0.5), 20_000).finished


def test_indexed_split_masks_match_direct_bin_comparison():
    layout, bundles, bins, _ = make_sparse_rows(20_000)
    index = BinIndex.if_small(layout, bundles, bundles.pack(bins))
    for feature in layout.features:
        for high in range(BIN_COUNTS[feature]):
            for low in (0, high):
                mask = index.inside(Split(0, feature, low, high + 1, None))
                assert (
                    mask == ((low <= bins[feature]) & (bins[feature] <= high))
                ).all()


def test_feature_unpacking_does_not_grow_with_tree_count(monkeypatch):
    def spy_bins(self, packed_bins, feature, original=FeatureBundles.bins):
        unpacked_counts[-1] += packed_bins.shape[1]
        return original(self, packed_bins, feature)

    unpacked_counts = []
    monkeypatch.setattr(FeatureBundles, "bins", spy_bins)
    for num_trees in (1, 5):
        unpacked_counts.append(0)
        fit_model(BoostingConfig(num_trees, 3, 0.5), 20_000)
    assert unpacked_counts[0] == unpacked_counts[1]
