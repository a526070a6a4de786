"""Join feature blocks into the wide input tables for the final models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, month, posexplode

from propensa.columns import (
    OTHER_TOP_CELL,
    ROUND_SCORES,
    SEQUENCE_SCORES,
    SNAPSHOT_KEYS,
    TARGETS,
)
from propensa.functions.keys import in_holdout
from propensa.functions.numeric import to_double_array, round_half_up
from propensa.operators.categories import cap_field, fit_top_values
from propensa.operators.dialogs import dialog_features
from propensa.operators.geo import GEO_FEATURES, location_features
from propensa.operators.label_features import label_history
from propensa.operators.snapshots import attach_labels, tabular_snapshots
from propensa.operators.totals import features_from_totals
from propensa.operators.transaction_features import (
    Anchors,
    transaction_features,
    window_anchors,
)
from propensa.settings import Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first
from propensa.sources.workspace import checkpoint

_NON_FEATURE_COLUMNS = {"id", *SNAPSHOT_KEYS, "labelled", "fold", *TARGETS}


def feature_columns(df: DataFrame, prefix: str = "") -> list[str]:
    """Return the sorted names of the feature columns that start with ``prefix``."""
    return sorted(
        name
        for name in set(df.columns) - _NON_FEATURE_COLUMNS
        if name.startswith(prefix)
    )


def point_in_time_features(
    extracts: Extracts, dialogs: DataFrame, settings: Settings
) -> DataFrame:
    """Build all feature blocks per client and cutoff with flag history; missing blocks are null."""
    anchors = window_anchors(extracts, settings)
    return extracts.per_share(
        lambda shard: _join_feature_blocks(shard, dialogs, anchors, settings)
    )


def _join_feature_blocks(
    extracts: Extracts, dialogs: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    cutoffs = settings.cutoffs
    # Dialogs apply to whichever population contains the client. Replicating them to both gives all
    # blocks the same join keys, which avoids reshuffling the wide blocks.
    population_col = explode(lit(list(extracts.populations)))
    dialog_block = dialog_features(dialogs, cutoffs).withColumn(
        "population", population_col
    )
    return (
        label_history(extracts.panel, cutoffs)
        .join(dialog_block, SNAPSHOT_KEYS, "left")
        .join(location_features(extracts.pings, cutoffs), SNAPSHOT_KEYS, "left")
        .join(
            transaction_features(extracts.transactions, anchors, settings),
            SNAPSHOT_KEYS,
            "left",
        )
    )


def model_free_table(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the features that need no base model, labelled with next month's flags where known."""
    anchors = window_anchors(extracts, settings)

    def build_labelled_features(shard: Extracts) -> DataFrame:
        features = _join_feature_blocks(shard, shard.dialogs, anchors, settings)
        return attach_labels(features, shard.panel, settings.cutoffs)

    return move_keys_first(extracts.per_share(build_labelled_features))


def table_from_totals(
    totals: DataFrame, panel: DataFrame, anchors: Anchors, settings: Settings
) -> DataFrame:
    """Build the :func:`model_free_table` from merged totals instead of the event logs."""
    event_features = features_from_totals(totals, anchors, settings)
    features = label_history(panel, settings.cutoffs).join(
        event_features, SNAPSHOT_KEYS, "left"
    )
    return move_keys_first(attach_labels(features, panel, settings.cutoffs))


def sum_round_scores(round_scores: DataFrame, rounds: int) -> DataFrame:
    """Sum each snapshot's log-odds across training rounds; null if any round is missing."""
    sums = [
        expr(f"if(count({score}) = {rounds}, sum({score}), NULL) AS {total}")
        for score, total in zip(ROUND_SCORES, SEQUENCE_SCORES)
    ]
    return round_scores.groupBy("id", "split").agg(
        expr("int(count(*)) AS rounds"), *sums
    )


def stacked_sample(
    extracts: Extracts,
    dialog_scores: DataFrame,
    round_scores: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the final models' input: snapshots with all features, including base model scores.

    Train clients outside the holdout were used to fit the base models, so they are excluded up
    front, including from the trailing window anchors. ``geo_top`` is converted to a categorical.
    """
    in_sample = expr("population = 'test'") | in_holdout(settings.holdout)
    sampled = replace(extracts, clients=in_sample)
    sequence_scores = sum_round_scores(round_scores, settings.sequence_model.rounds)
    sample = checkpoint(
        tabular_snapshots(sampled.panel, settings)
        .join(sequence_scores.select("id", *SEQUENCE_SCORES), "id", "left")
        .join(point_in_time_features(sampled, dialog_scores, settings), SNAPSHOT_KEYS)
        .withColumn("dt", month("cutoff"))
    )
    top_cells = fit_top_values(sample, ["geo_top"], settings.top_cells)["geo_top"]
    return sample.withColumn(
        "geo_top", cap_field("geo_top", top_cells, OTHER_TOP_CELL).cast("string")
    )


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per snapshot and feature: ``id_cols``, feature index ``pos`` and ``value``.

    Values are rounded to six decimals so that summation order does not make equal values differ.
    Exploding the vectors in the stage that builds them would be several times slower.
    """
    vectors = checkpoint(
        df.select(*id_cols, to_double_array(feature_cols).alias("vector"))
    )
    exploded = vectors.select(*id_cols, posexplode("vector"))
    return exploded.select(*id_cols, "pos", round_half_up("col", 6).alias("value"))


def packed_features(df: DataFrame) -> DataFrame:
    """Return a narrow view of the model-free table, with its two widest blocks packed as arrays."""
    array_cols = _block_arrays(df, ["hist", "trx"])
    scalar_cols = ["dial_cnt", "dial_since_last", *GEO_FEATURES, *TARGETS]
    return move_keys_first(df.select(*SNAPSHOT_KEYS, *array_cols, *scalar_cols))


def packed_sample(sample: DataFrame) -> DataFrame:
    """Return a narrow view of the stacked sample, with its three widest blocks packed as arrays."""
    array_cols = _block_arrays(sample, ["hist", "trx", "dial"])
    scalar_cols = [*GEO_FEATURES, "dt", *SEQUENCE_SCORES, *TARGETS]
    return move_keys_first(
        sample.select("id", *SNAPSHOT_KEYS, *array_cols, *scalar_cols)
    )


def _block_arrays(df: DataFrame, blocks: Sequence[str]) -> list[Column]:
    return [
        to_double_array(feature_columns(df, f"{block}_")).alias(f"{block}_values")
        for block in blocks
    ]
