"""Drift and calibration checks to run before using a month's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from propensa.operators.feature_table import (
    feature_columns,
    unpivot_features,
    point_in_time_features,
)
from propensa.operators.monitoring import lift_table, stability_index
from propensa.plans.experiments import out_of_time_backtest
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts


def feature_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each numeric feature's drift from the train population at the first cutoff.

    Training and scoring use different populations and cutoffs. A population stability index (PSI)
    above about 0.25 indicates that a feature may not generalise between them.
    """
    extracts = Extracts(spark, input_dir)
    group_keys = ["population", "cutoff"]
    features = point_in_time_features(extracts, extracts.dialogs, settings)
    names = feature_columns(features.drop("geo_top"))
    is_baseline = expr(f"population = 'train' AND cutoff = '{settings.cutoffs[0]}'")
    drift = stability_index(
        unpivot_features(features, names, group_keys), names, group_keys, is_baseline
    )
    return drift.withColumnRenamed("field", "feature")


def backtest_lift_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute backtest lift by score decile, to check calibration and size a campaign."""
    return lift_table(out_of_time_backtest(spark, input_dir, settings), "p_blend")
