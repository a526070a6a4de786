"""Evaluation queries: univariate feature AUC, pairwise correlations and baseline model metrics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, posexplode

from propensa.columns import PRODUCTS, SNAPSHOT_KEYS, TARGETS
from propensa.functions.flags import has_labels
from propensa.operators.auc import (
    unpivot_targets,
    fold_auc_table,
    multilabel_auc,
    fill_missing_groups,
    roc_auc_per_target,
)
from propensa.operators.correlation import rank_correlations
from propensa.operators.dialogs import label_dialogs
from propensa.operators.feature_table import (
    feature_columns,
    unpivot_features,
    model_free_table,
)
from propensa.operators.label_features import PAST_RATES, label_history, with_past_rates
from propensa.operators.snapshots import tabular_snapshots
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import create_literal_df


def baseline_fold_auc(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute AUC per client fold and product, using each target's historical rate as the score."""
    extracts = Extracts(spark, input_dir)
    labelled = tabular_snapshots(extracts.panel, settings).filter("labelled")
    scored = labelled.join(
        label_history(extracts.panel, settings.cutoffs), SNAPSHOT_KEYS
    )
    predictions = unpivot_targets(scored, ["fold"], score=PAST_RATES, label=TARGETS)
    return fold_auc_table(predictions, settings.folds)


def monthly_multilabel_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly AUC of the historical-rate baseline, per product and averaged."""
    scored = with_past_rates(Extracts(spark, input_dir).panel)
    aucs = multilabel_auc(scored, ["population", "mon"], PAST_RATES)
    return aucs.withColumnRenamed("row_count", "client_count")


def feature_auc_screen(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute univariate AUC per numeric feature and target to find strong or leaky features."""
    features_df = model_free_table(Extracts(spark, input_dir), settings).filter(
        has_labels()
    )
    feature_cols = feature_columns(features_df.drop("geo_top"))
    aucs = roc_auc_per_target(
        unpivot_features(features_df, feature_cols, TARGETS), ["pos"], "value"
    )
    groups = [
        (pos, name, product)
        for pos, name in enumerate(feature_cols)
        for product in PRODUCTS
    ]
    all_aucs = fill_missing_groups(aucs, groups, "pos int, feature string, target int")
    return all_aucs.select("feature", "target", "positives", "negatives", "auc")


def feature_rank_correlations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise rank correlations of numeric features to detect redundancy before training.

    Both labelled and unlabelled snapshots are included. Missing values are not imputed:
    ``row_count`` is the number of snapshots in which both features are present.
    """
    features_df = model_free_table(Extracts(spark, input_dir), settings)
    feature_cols = feature_columns(features_df.drop("geo_top"))
    # The row IDs are stable because the feature vectors are checkpointed before being exploded.
    indexed_df = features_df.withColumn("row", monotonically_increasing_id())
    correlations = rank_correlations(
        unpivot_features(indexed_df, feature_cols, ["row"])
    )
    pairs = [
        (*first, *second) for first, second in combinations(enumerate(feature_cols), 2)
    ]
    pairs_df = create_literal_df(
        spark, pairs, "pos_a int, feature_a string, pos_b int, feature_b string"
    )
    return pairs_df.join(correlations, ["pos_a", "pos_b"], "left").selectExpr(
        "feature_a", "feature_b", "coalesce(row_count, 0) AS row_count", "correlation"
    )


def embedding_position_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute univariate AUC for each dialog embedding dimension and next-month target."""
    extracts = Extracts(spark, input_dir)
    labelled = label_dialogs(extracts.dialogs, extracts.flags, "inner")
    # Rebalance partitions first, since each dialog explodes into many rows.
    rebalanced = labelled.select(*TARGETS, "embedding").hint("rebalance")
    exploded = rebalanced.select(*TARGETS, posexplode("embedding"))
    scored = exploded.selectExpr("pos + 1 AS position", "col AS score", *TARGETS)
    return roc_auc_per_target(scored, ["position"])
