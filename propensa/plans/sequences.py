"""Time-ordered transaction sequences and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.columns import CLIENT_KEYS, SEQUENCE_FIELDS
from propensa.functions.keys import snapshot_id
from propensa.operators.event_sample import encoded_sequences, snapshot_events
from propensa.operators.sequences import (
    RAW_SEQUENCE_FIELDS,
    aligned_arrays,
    recent_transactions,
    token_counts,
    type_transitions,
)
from propensa.operators.snapshots import known_clients
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first


def event_snapshot(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each snapshot's transactions as of its cutoff, with calendar, age, geo and flags."""
    events = snapshot_events(Extracts(spark, input_dir), settings)
    return events.select(snapshot_id().alias("id"), "event_time", *SEQUENCE_FIELDS)


def sequence_sample(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the sequence model input: each snapshot's latest events as aligned arrays of codes."""
    sequences, _ = encoded_sequences(Extracts(spark, input_dir), settings)
    return sequences


def sequence_token_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute sparse token counts per encoded sequence, as input for a bag-of-events model."""
    return token_counts(sequence_sample(spark, input_dir, settings), SEQUENCE_FIELDS)


def client_event_sequences(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each known client's latest raw transactions as aligned, time-ordered arrays."""

    def build_sequences(extracts: Extracts) -> DataFrame:
        recent = recent_transactions(extracts.transactions, settings.sequence_length)
        sequences = recent.select(
            *CLIENT_KEYS, "event_count", *aligned_arrays(RAW_SEQUENCE_FIELDS)
        )
        return known_clients(sequences, extracts.roster)

    return move_keys_first(Extracts(spark, input_dir).per_share(build_sequences))


def event_type_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and mean time gap of each transaction type transition per known client."""

    def count_transitions(extracts: Extracts) -> DataFrame:
        return known_clients(type_transitions(extracts.transactions), extracts.roster)

    return move_keys_first(Extracts(spark, input_dir).per_share(count_transitions))
