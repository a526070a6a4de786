"""Tests for distributed tree-level histograms: cell packing, sibling subtraction and cache loss."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from propensa.models import by_rows, level_sums
from propensa.models.boosting import Task
from propensa.models.level_sums import add_cells, pack_cells
from propensa.operators.skew import BROADCAST_BYTES
from propensa.settings import BoostingConfig
from tests.test_boosting import (
    FEATURES,
    assert_same_trees,
    fit,
    make_synthetic_data,
    to_spark,
)

CELL_BYTES = np.complex128().nbytes


@pytest.fixture(scope="module")
def train(spark):
    return to_spark(spark, make_synthetic_data(900, seed=4))


@pytest.mark.parametrize("share", [0, 0.05, 1])
def test_packed_cells_sum_correctly_and_use_one_bit_per_empty_cell(share):
    rng = np.random.default_rng(1)
    histogram = rng.choice([1, -2j, 3 + 1j], (4, 60)) * (rng.random((4, 60)) < share)
    cells = histogram[:, 3:50]
    packed = pack_cells(cells)
    total = np.ones(cells.shape, complex)
    add_cells(total, packed)
    np.testing.assert_array_equal(total, cells + 1)
    assert sum(map(len, packed.values())) == 24 + CELL_BYTES * np.count_nonzero(cells)


def test_models_with_different_depths_rows_and_features_share_passes(
    train, set_conf, monkeypatch
):
    def spy_best_splits(level_df):
        passes.append(level_df)
        return level_sums.best_splits(level_df)

    tasks = [
        Task("deep", "interaction", BoostingConfig(trees=1, depth=6, rate=0.5)),
        Task(
            "half",
            "if(noise > 0, by_place, NULL)",
            BoostingConfig(trees=2, depth=4, rate=0.5),
        ),
        Task(
            "choosy",
            "by_gap",
            BoostingConfig(trees=5, depth=2, rate=0.5, feature_share=0.5),
        ),
        Task(
            "narrow", "rare", BoostingConfig(trees=3, depth=3, rate=0.5), features=["a"]
        ),
        Task("untaught", "int(NULL)", BoostingConfig(trees=1, depth=2, rate=0.5)),
    ]
    model_parallel, passes = fit(train, tasks), []
    set_conf({BROADCAST_BYTES: 0})
    monkeypatch.setattr(by_rows, "best_splits", spy_best_splits)
    data_parallel = fit(train, tasks)
    for task in tasks:
        assert_same_trees(
            data_parallel.boosters[task.name], model_parallel.boosters[task.name]
        )
    assert len(passes) == 6 + 4
    assert not any(level_df.storageLevel.useMemory for level_df in passes)


def test_only_smaller_child_emits_histogram_cells(train, set_conf, monkeypatch):
    def spy_partial_sums(*args, original=level_sums._partial_sums):
        cells_df = original(*args)
        cell_counts.append(
            cells_df.agg(F.sum(length("cells"))).first()[0] // CELL_BYTES
        )
        return cells_df

    cell_counts = []
    set_conf({BROADCAST_BYTES: 0})
    monkeypatch.setattr(level_sums, "_partial_sums", spy_partial_sums)
    fit(
        train,
        [
            Task(
                "score", "int(place = 1000)", BoostingConfig(trees=1, depth=2, rate=0.5)
            )
        ],
    )
    root_cell_count, child_cell_count = cell_counts
    assert 0 < child_cell_count <= train.filter("place = 1000").count() * len(FEATURES)
    assert child_cell_count < root_cell_count


def test_cache_eviction_after_each_pass_does_not_change_trees(
    spark, train, set_conf, monkeypatch
):
    def find_splits_and_evict_cache(level_df):
        splits = level_sums.best_splits(level_df)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return splits

    tasks = [Task("score", "additive", BoostingConfig(trees=2, depth=3, rate=0.5))]
    model_parallel = fit(train, tasks)
    set_conf({BROADCAST_BYTES: 0})
    monkeypatch.setattr(by_rows, "best_splits", find_splits_and_evict_cache)
    assert_same_trees(
        fit(train, tasks).boosters["score"], model_parallel.boosters["score"]
    )
