"""Dialog labels and features derived from dialog scores.

Dialogs are joined to clients on client id only, regardless of their source population.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from propensa.columns import DIALOG_SCORES, TARGETS
from propensa.functions.calendar import days_since, next_month_end
from propensa.operators.skew import LookupTable
from propensa.operators.snapshots import aggregate_at_cutoffs

LABEL_KEY = ["client_id", "label_mon"]


def with_label_month(events: DataFrame) -> DataFrame:
    """Add ``label_mon``, the month after the event, whose flags are used as its labels."""
    return events.withColumn("label_mon", next_month_end("event_time"))


def with_population(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Filter to clients in ``roster`` and replace ``population`` with the roster's value."""
    return LookupTable(roster, ["client_id"]).join(df.drop("population"))


def label_dialogs(dialogs: DataFrame, flags: DataFrame, how: str = "left") -> DataFrame:
    """Join each dialog to its client's next-month flags; 'inner' drops unlabelled dialogs.

    Most client-months have no dialog, so a semi join first prunes the flags to the required keys.
    """
    dialogs = with_label_month(dialogs)
    labels = (
        flags.withColumnRenamed("mon", "label_mon")
        .groupBy(LABEL_KEY)
        .agg(*[expr(f"max({flag}) AS {flag}") for flag in TARGETS])
        .join(dialogs.select(LABEL_KEY).distinct(), LABEL_KEY, "left_semi")
    )
    return LookupTable(labels, LABEL_KEY).join(dialogs, how)


def dialog_features(dialogs: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute count, recency and the mean and max of available scores per client id and cutoff."""
    score_cols = [score for score in DIALOG_SCORES if score in dialogs.columns]
    aggregates = {
        **{f"{score}_mean": f"avg({score}) {{visible}}" for score in score_cols},
        **{f"{score}_max": f"max({score}) {{visible}}" for score in score_cols},
        "dial_cnt": "count(*) {visible}",
        "dial_since_last": "max(event_time) {visible}",
    }
    features = aggregate_at_cutoffs(dialogs, aggregates, cutoffs, keys=["client_id"])
    return features.withColumn("dial_since_last", days_since("dial_since_last"))
