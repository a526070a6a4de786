"""Point-in-time features per client and cutoff, unaffected by data dated after the cutoff."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from propensa.columns import SNAPSHOT_KEYS
from propensa.functions.flags import label_vector
from propensa.functions.numeric import to_double_array
from propensa.operators.backfill import monthly_backfill
from propensa.operators.feature_table import (
    feature_columns,
    model_free_table,
    packed_features,
)
from propensa.operators.geo import location_features
from propensa.operators.label_features import label_history
from propensa.operators.snapshots import known_clients
from propensa.operators.transaction_features import (
    TYPE_STATISTICS,
    code_diversity,
    transaction_features,
    window_anchors,
)
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first, create_literal_df, overwrite_table
from propensa.sources.workspace import resolve_output_dir


def label_history_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rates, total, recency and distinct count of each client's past product flags."""
    return move_keys_first(
        label_history(Extracts(spark, input_dir).panel, settings.cutoffs)
    )


def transaction_activity_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute client transaction count, active days, recency, trailing activity and mean amount."""
    extracts = Extracts(spark, input_dir)
    anchors = window_anchors(extracts, settings)
    activity_settings = replace(settings, event_types=())
    features = transaction_features(extracts.transactions, anchors, activity_settings)
    return move_keys_first(known_clients(features, extracts.roster))


def transaction_type_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute six amount statistics per client, each an array over the configured event types."""
    extracts = Extracts(spark, input_dir)
    features = transaction_features(
        extracts.transactions, {}, replace(settings, windows=())
    )
    arrays = [
        array(*[f"trx_{code}_{stat}" for code in settings.event_types]).alias(
            f"trx_type_{stat}"
        )
        for stat in TYPE_STATISTICS
    ]
    return move_keys_first(
        known_clients(features, extracts.roster).select(*SNAPSHOT_KEYS, *arrays)
    )


def geo_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each client's days with pings, distinct cells, ping count, top cell and recency."""
    extracts = Extracts(spark, input_dir)
    features = location_features(extracts.pings, settings.cutoffs)
    return move_keys_first(known_clients(features, extracts.roster))


def transaction_code_diversity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct values of each transaction code per client and cutoff."""

    def count_distinct_codes(extracts: Extracts) -> DataFrame:
        features = code_diversity(extracts.transactions, settings.cutoffs)
        return known_clients(features, extracts.roster)

    return move_keys_first(Extracts(spark, input_dir).per_share(count_distinct_codes))


def monthly_snapshot_backfill(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill core features and next-month labels for every client and month."""
    extracts = Extracts(spark, input_dir)
    return move_keys_first(
        monthly_backfill(extracts.flags, extracts.transactions, settings.windows)
    )


def client_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the model-free features as a wide table and return it with packed feature arrays."""
    feature_table = model_free_table(Extracts(spark, input_dir), settings)
    path = f"{resolve_output_dir(spark, output_dir)}/client_features"
    return packed_features(overwrite_table(feature_table, path, by="cutoff"))


def model_input_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature table as model-agnostic numeric vectors, plus a position-to-name lookup."""
    output_root = resolve_output_dir(spark, output_dir)
    feature_table = model_free_table(Extracts(spark, input_dir), settings)
    feature_names = feature_columns(feature_table)
    name_lookup = create_literal_df(
        spark, enumerate(feature_names), "position int, feature string"
    )
    overwrite_table(name_lookup.coalesce(1), f"{output_root}/feature_names")
    vectors = feature_table.withColumn(
        "features", to_double_array(feature_names)
    ).select(
        *SNAPSHOT_KEYS,
        "features",
        expr(
            f"{len(feature_names)} - array_size(array_compact(features)) AS missing_count"
        ),
        label_vector().alias("target"),
    )
    return overwrite_table(
        move_keys_first(vectors), f"{output_root}/feature_vectors", by="cutoff"
    )
