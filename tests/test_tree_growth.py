"""Tests for per-task training cost. The optimizations must not change the fitted trees."""

import numpy as np

from propensa.models import by_models
from propensa.models.binning import FeatureBins
from propensa.models.boosting import Task, fit_boosters
from propensa.models.bundles import FeatureBundles
from propensa.models.growth import GrowingModel
from propensa.models.trees import Histograms, derivatives
from propensa.settings import BoostingConfig
from tests.compare import get_physical_plan
from tests.effort import measured
from tests.test_boosting import reference_boosting


def test_rows_are_deduplicated_and_weighted_by_frequency(monkeypatch):
    def spy_derivatives(log_odds, labels):
        rows_processed.append(len(labels))
        return derivatives(log_odds, labels)

    rng = np.random.default_rng(1)
    num_bins = np.array([7, 5, 3])
    num_rows = 20_000
    rows_processed = []
    bins = rng.integers(0, num_bins[:, None], (3, num_rows)).astype(np.int8)
    labels = np.int8(rng.random(num_rows) < bins.sum(axis=0) / 13)
    model = GrowingModel(
        BoostingConfig(4, 2, 0.5), num_bins > 0, num_rows, int(labels.sum())
    )
    layout = Histograms(model.features, num_bins, num_bins < 0)
    bundles = FeatureBundles(model.features, num_bins)
    monkeypatch.setattr(by_models, "derivatives", spy_derivatives)
    by_models._boost(
        model, layout, bundles, *by_models._deduplicate_rows(bundles.pack(bins), labels)
    )

    reference_trees = reference_boosting(
        bins, num_bins < 0, labels, model.shape, np.full(num_rows, model.base)
    )
    splits, values = zip(*reference_trees)
    np.testing.assert_array_equal(model.splits, splits)
    np.testing.assert_allclose(model.values, values, atol=1e-5)
    assert sum(rows_processed) <= model.shape.trees * 2 * num_bins.prod()


def test_models_with_more_rows_features_or_depth_are_scheduled_first():
    def make_model(depth, num_features, num_rows):
        return GrowingModel(
            BoostingConfig(10, depth, 0.1), np.arange(90) < num_features, num_rows, 1
        )

    models = [
        make_model(2, 2, 300),
        make_model(2, 90, 300),
        make_model(6, 90, 300),
        make_model(6, 90, 400),
    ]
    assert by_models._order_longest_first(models).tolist() == [3, 2, 1, 0]


def fit_stumps(spark):
    df = spark.range(0, 900, numPartitions=2).selectExpr("id % 3 AS a")
    tasks = [
        Task(f"above_{n}", f"int(a > {n})", BoostingConfig(1, 1, 0.5)) for n in range(2)
    ]
    return fit_boosters(df, FeatureBins(["a"], [[0, 1]], {}), tasks).boosters


def test_spark_does_not_buffer_rows_during_training(spark):
    with measured(spark) as metrics:
        stumps = fit_stumps(spark)
    assert [model.trees.splits[0, 0, 2] for model in stumps.values()] == [2, 3]
    assert metrics.task_memory < 2**20


def test_task_bins_and_partitions_rows_in_one_python_worker(spark, monkeypatch):
    df_class, plans = type(spark.range(0)), []

    def spy_to_arrow(df, to_arrow=df_class.toArrow):
        plans.append(get_physical_plan(df))
        return to_arrow(df)

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    fit_stumps(spark)
    _, map_side_plan = plans[-1].split("Exchange")
    assert map_side_plan.count("MapInArrow") + map_side_plan.count("EvalPython") == 1
