"""Tests that the paired row layout for deep nodes leaves histograms and trees unchanged."""

import numpy as np
import pytest

from propensa.models.bin_index import BinIndex
from propensa.models.bundles import FeatureBundles
from propensa.models.paired_rows import PairedRows
from propensa.models.trees import derivatives
from propensa.settings import BoostingConfig
from tests.test_bin_index import BIN_COUNTS, make_sparse_rows, fit_model


@pytest.mark.parametrize(
    "sizes", [BIN_COUNTS, BIN_COUNTS[:1], BIN_COUNTS[:3], np.full(9, 128)]
)
@pytest.mark.parametrize("share", [0, 0.01, 1])
def test_pair_marginals_equal_per_feature_histograms(sizes, share):
    rng, num_rows = np.random.default_rng(2), 80_000
    layout, bundles, bins, labels = make_sparse_rows(num_rows, sizes)
    grad_hess = derivatives(rng.normal(size=num_rows), labels)
    nodes = np.uint8(rng.geometric(0.5, num_rows))
    row_indices = np.flatnonzero(rng.random(num_rows) < share)

    expected, actual = np.empty((2, 32, len(layout.owners)), complex)
    layout.add_up(
        layout.cells(bins)[row_indices],
        nodes[row_indices],
        grad_hess[row_indices],
        expected,
    )
    PairedRows(layout, bundles, bundles.pack(bins)).add_up(
        row_indices, nodes, grad_hess, actual
    )
    np.testing.assert_array_equal(actual, expected)


def test_node_histograms_are_not_built_from_packed_rows(monkeypatch):
    monkeypatch.setattr(
        FeatureBundles, "add_up", lambda *_: pytest.fail("fetched word by word")
    )
    assert fit_model(BoostingConfig(3, 4, 0.5), 20_000, np.full(9, 64)).finished


@pytest.mark.parametrize("bin_count", [64, 128, 200])
def test_pairing_does_not_change_trees_across_bin_counts(monkeypatch, bin_count):
    config = BoostingConfig(3, 4, 0.5)
    sizes = np.full(9, bin_count)
    indexed_model = fit_model(config, 20_000, sizes)
    monkeypatch.setattr(BinIndex, "if_small", lambda *_: None)
    baseline_model = fit_model(config, 20_000, sizes)
    np.testing.assert_array_equal(indexed_model.splits, baseline_model.splits)
    np.testing.assert_array_equal(indexed_model.values, baseline_model.values)
