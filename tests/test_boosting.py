"""Tests for boosted trees: synthetic signals, MLlib and brute-force parity, and order invariance."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from propensa.models import by_rows
from propensa.models.binning import FeatureBins, to_bins
from propensa.models.boosting import Task, fit_boosters
from propensa.models.ensemble import Ensemble
from propensa.operators.skew import BROADCAST_BYTES
from propensa.settings import BoostingConfig
from propensa.sources.workspace import checkpoint
from tests.compare import pairwise_auc

FEATURES = ["a", "b", "gappy", "place", "noise"]
BOOSTING_PARAMS = BoostingConfig(trees=100, depth=3, rate=0.1)
BINS = 64
SIGNALS = ["additive", "interaction", "by_gap", "by_place", "rare"]


def make_synthetic_data(num_rows: int, seed: int) -> pd.DataFrame:
    """Generate features and sample labels from known log-odds, stored as ``<label>_truth``."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.normal(size=(num_rows, 4)), columns=["a", "b", "gappy", "noise"]
    )
    pdf["place"] = rng.integers(0, 12, num_rows) * 1000
    pdf.loc[rng.random(num_rows) < 0.3, "gappy"] = np.nan
    log_odds = [
        pdf.a - 2 * abs(pdf.b),
        2 * np.sign(pdf.a - 0.3) * np.sign(pdf.b + 0.3),
        4 * pdf.gappy.isna() - 2,
        4 * pdf.place.isin([1000, 4000, 7000, 10000]) - 2,
        12 * (pdf.a > 1.85) - 8,
    ]
    for name, true_log_odds in zip(SIGNALS, log_odds):
        pdf[f"{name}_truth"] = true_log_odds
        pdf[name] = (rng.logistic(size=num_rows) < true_log_odds).astype(int)
    return pdf


def to_spark(spark, pdf):
    return checkpoint(
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    )


def fit(df, tasks):
    return fit_boosters(
        df, FeatureBins.for_columns(df, FEATURES, BINS, ["place"], 30), tasks
    )


def assert_same_trees(left, right):
    assert left.base == right.base
    np.testing.assert_array_equal(left.trees.splits, right.trees.splits)
    np.testing.assert_array_equal(left.trees.values, right.trees.values)


@pytest.fixture(scope="module")
def train(spark):
    return to_spark(spark, make_synthetic_data(6000, seed=1))


@pytest.fixture(scope="module")
def held_out(spark):
    return to_spark(spark, make_synthetic_data(2000, seed=2))


@pytest.fixture(scope="module")
def models(train):
    return fit(
        train, [Task(f"{name}_score", name, BOOSTING_PARAMS) for name in SIGNALS]
    )


@pytest.fixture(scope="module")
def scored(models, held_out):
    return models.with_log_odds(held_out).toPandas()


@pytest.mark.parametrize("name", SIGNALS)
def test_held_out_auc_is_close_to_bayes_optimal(scored, name):
    optimal_auc = pairwise_auc(scored[name], scored[f"{name}_truth"])
    assert pairwise_auc(scored[name], scored[f"{name}_score"]) > optimal_auc - 0.02
    predicted_rate = np.mean(1 / (1 + np.exp(-scored[f"{name}_score"])))
    assert predicted_rate == pytest.approx(scored[name].mean(), abs=0.03)


def test_held_out_auc_matches_mllib_with_same_hyperparameters(train, held_out):
    config = BoostingConfig(trees=40, depth=3, rate=0.1)
    feature_cols = ["a", "b", "noise"]
    assemble = VectorAssembler(inputCols=feature_cols, outputCol="features").transform
    mllib_params = {
        "maxIter": config.trees,
        "maxDepth": config.depth,
        "stepSize": config.rate,
    }
    mllib_model = GBTClassifier(
        labelCol="additive", maxBins=BINS, seed=1, **mllib_params
    ).fit(assemble(train))
    ensemble = fit(train, [Task("score", "additive", config, feature_cols)])
    preds = mllib_model.transform(assemble(ensemble.with_log_odds(held_out)))
    preds = preds.select(
        "additive", "score", vector_to_array("probability")[1].alias("p")
    ).toPandas()
    assert (
        pairwise_auc(preds.additive, preds.score)
        > pairwise_auc(preds.additive, preds.p) - 0.005
    )


def test_model_has_configured_shape_and_training_loss_never_increases(models, train):
    assert models.boosters["rare_score"].trees.values.shape == (100, 8)
    stages = {
        f"after_{n}": models.boosters["rare_score"].first(n) for n in range(0, 101, 10)
    }
    preds = Ensemble(models.bins, stages).with_log_odds(train).toPandas()
    losses = [
        np.mean(np.logaddexp(0, preds[name]) - preds[name] * preds.rare)
        for name in stages
    ]
    assert losses == sorted(losses, reverse=True)


def reference_boosting(bins, is_categorical, labels, config, log_odds):
    """Yield trees built by exhaustive split search, each fit to the residuals of earlier trees."""
    candidate_splits = [
        (feature, high if is_categorical[feature] else 0, high + 1)
        for feature in range(len(bins))
        for high in range(bins[feature].max() + 1)
    ]

    def apply_split(split):
        feature, low, end = split
        return leaf_ids + 2 ** len(splits) * (
            (low <= bins[feature]) & (bins[feature] < end)
        )

    def compute_newton_step(node_ids):
        residual_sums = np.bincount(node_ids, labels - p, 2**config.depth)
        return residual_sums, residual_sums / (
            np.bincount(node_ids, p * (1 - p), 2**config.depth) + config.l2
        )

    for _ in range(config.trees):
        p, leaf_ids, splits = 1 / (1 + np.exp(-log_odds)), 0, []
        for _ in range(config.depth):
            best_split = max(
                candidate_splits,
                key=lambda split: np.dot(*compute_newton_step(apply_split(split))),
            )
            leaf_ids, splits = apply_split(best_split), [*splits, best_split]
        leaf_values = config.rate * compute_newton_step(leaf_ids)[1].clip(-1.5, 1.5)
        log_odds = log_odds + leaf_values[leaf_ids]
        yield splits, leaf_values


@pytest.mark.parametrize("budget", [0, 2**20])
def test_trees_match_exhaustive_split_search(spark, set_conf, budget):
    set_conf({BROADCAST_BYTES: budget})
    pdf = make_synthetic_data(1500, seed=3)
    df = to_spark(spark, pd.concat([pdf, pdf.iloc[[0] * 750]])).repartition(5)
    config = BoostingConfig(trees=3, depth=3, rate=0.5)
    signals = ["additive", "by_place"]
    models = fit(df, [Task(name, name, config) for name in signals])

    table = df.select(*signals, models.bins.vector().alias("vector")).toArrow()
    bins = to_bins(table["vector"].combine_chunks(), models.bins.edges)
    for name, (base, trees, _) in models.boosters.items():
        labels = table[name].to_numpy()
        expected = reference_boosting(
            bins, models.bins.nominal, labels, config, np.full(len(labels), base)
        )
        splits, leaf_values = zip(*expected)
        np.testing.assert_array_equal(trees.splits, splits)
        np.testing.assert_allclose(trees.values, leaf_values, atol=1e-5)


def test_trees_are_independent_of_strategy_partitioning_row_order_and_other_tasks(
    set_conf, monkeypatch, train, models
):
    set_conf({BROADCAST_BYTES: 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    monkeypatch.setattr(by_rows, "_PASSES_PER_UPDATE", 5)
    tasks = [
        Task("s", "additive", replace(BOOSTING_PARAMS, trees=4)),
        Task("t", "rare", BoostingConfig(2, 1, 1)),
    ]
    data_parallel = fit(train.repartition(3).sortWithinPartitions("noise"), tasks)
    assert data_parallel.bins == models.bins
    assert_same_trees(
        data_parallel.boosters["s"], models.boosters["additive_score"].first(4)
    )


def test_bin_and_category_counts_are_configurable(train):
    high_cardinality_df = train.withColumn("place", (train.noise * 40).cast("int"))
    bins = FeatureBins.for_columns(
        high_cardinality_df, ["a", "place"], 100, ["place"], keep=80
    )
    assert bins.sizes.tolist() == [100, 82]


def test_task_uses_only_its_own_rows_and_features(train):
    config = BoostingConfig(trees=20, depth=2, rate=0.1, feature_share=0.25)
    tasks = [
        Task("half", "if(noise > 0, additive, NULL)", config),
        Task("whole", "additive", config, features=["b", "noise"]),
    ]
    flipped_df = train.withColumn(
        "additive", (train.additive + (train.noise <= 0).cast("int")) % 2
    )
    before = fit(train, tasks)
    after = fit(flipped_df, tasks)
    assert_same_trees(before.boosters["half"], after.boosters["half"])
    used_features = np.unique(before.boosters["whole"].trees.splits[..., 0])
    assert {FEATURES[index] for index in used_features} == {"b", "noise"}


def test_save_load_round_trip_preserves_scores(
    spark, tmp_path, models, held_out, scored
):
    models.save(spark, str(tmp_path / "models"))
    reloaded = (
        Ensemble.load(spark, str(tmp_path / "models"))
        .with_log_odds(held_out)
        .toPandas()
    )
    pd.testing.assert_frame_equal(reloaded, scored, check_exact=True)


@pytest.mark.parametrize(("condition", "sign"), [("false", 0), ("additive = 0", -1)])
def test_empty_or_single_class_training_data_gives_finite_scores(
    train, held_out, condition, sign
):
    model = fit(
        train.where(condition), [Task("s", "additive", BoostingConfig(10, 2, 0.1))]
    )
    scores = model.with_log_odds(held_out).toPandas().s
    assert np.isfinite(scores).all()
    assert set(np.sign(scores)) == {sign}
