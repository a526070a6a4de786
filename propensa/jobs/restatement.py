"""Restate a stored feature table when late events arrive for closed months.

The initial build also persists the mergeable totals that the features are derived from. Each late
batch is aggregated the same way, and only the affected snapshots are recomputed: those of clients
in the batch, and those whose transactions drop out of a trailing window because its anchor moved.
The raw logs are never rescanned.

The totals and change log are written first and take effect only once the feature table commits the
same version. An interrupted restatement is therefore invisible to readers and safe to retry.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import IntegralType

from propensa.columns import SNAPSHOT_KEYS
from propensa.operators.feature_table import table_from_totals
from propensa.operators.skew import LookupTable
from propensa.operators.totals import (
    distinct_cutoffs,
    event_totals,
    features_from_totals,
    expired_window_totals,
    merge_totals,
    latest_transaction_times,
    window_totals,
)
from propensa.operators.transaction_features import Anchors, window_anchors
from propensa.settings import DEFAULTS, FEATURE_SETTINGS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.increments import fingerprint_content, read_late_extracts
from propensa.sources.tables import move_keys_first
from propensa.sources.versioned import AppendTable, KeyedTable
from propensa.sources.workspace import checkpoint, scratch

log = logging.getLogger(__name__)

# Non-integer features are treated as equal within this tolerance, scaled by max(1, |old value|).
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _RestatementState:
    """State persisted between restatements. Batch ``applied[n]`` produced version ``n + 1``."""

    settings: Settings
    anchors: Anchors
    applied: list[str]

    def dumps(self) -> str:
        cutoffs_toml = f"cutoffs = [{', '.join(map(str, self.settings.cutoffs))}]"
        anchor_rows = [(*key, ts) for key, ts in self.anchors.items()]
        payload = (
            self.settings.to_toml(FEATURE_SETTINGS) + cutoffs_toml,
            anchor_rows,
            self.applied,
        )
        return json.dumps(payload, default=str)

    @classmethod
    def loads(cls, text: str) -> _RestatementState:
        settings_toml, anchor_rows, applied = json.loads(text)
        anchors = {
            (population, date.fromisoformat(cutoff)): datetime.fromisoformat(ts)
            for population, cutoff, ts in anchor_rows
        }
        return cls(Settings.from_toml(settings_toml), anchors, applied)


class RestatableFeatures:
    """A versioned feature table, stored with the totals and state needed to restate it."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        base_dir = f"{output_dir}/restatable_features"
        self._features = KeyedTable(
            spark, f"{base_dir}/features", SNAPSHOT_KEYS, by="cutoff"
        )
        self._totals = AppendTable(spark, f"{base_dir}/totals", by="cutoff")
        self._changes = AppendTable(spark, f"{base_dir}/changes", by="delivery")
        self._roster = AppendTable(spark, f"{base_dir}/roster")

    def table(self) -> DataFrame:
        """Return all snapshots with one column per feature and next month's labels."""
        return self._features.read()

    def change_log(self) -> DataFrame:
        """Return every changed value, with the originating batch number in ``delivery``."""
        return self._changes.read(before=(self._features.latest() or 0) + 1)

    def build(self, extracts: Extracts, settings: Settings = DEFAULTS) -> DataFrame:
        """Write the initial table. Raises ``FileExistsError`` if it has already been restated."""
        if self._features.latest():
            raise FileExistsError(
                "this feature table has been corrected; build into a new folder"
            )
        anchors = window_anchors(extracts, settings)
        trailing_totals = window_totals(extracts.transactions, anchors, settings)
        self._totals.append(event_totals(extracts, settings).union(trailing_totals), 0)
        self._roster.append(extracts.roster, 0)
        features_df = table_from_totals(
            self._totals.read(before=1), extracts.panel, anchors, settings
        )
        self._features.append(
            features_df, 0, note=_RestatementState(settings, anchors, []).dumps()
        )
        return self.table()

    def apply(self, late_batch: Extracts) -> DataFrame:
        """Apply a batch of late events to the table and return its change log.

        Idempotent: batches are identified by content rather than path, so reapplying one only
        returns its existing change log. Clients and labels remain those of the initial build.
        """
        state = _RestatementState.loads(self._features.note())
        fingerprint = fingerprint_content(late_batch)
        if fingerprint in state.applied:
            log.info("this delivery has already been applied")
        else:
            state = replace(state, applied=[*state.applied, fingerprint])
            with scratch(self._spark):
                self._correct(late_batch, state)
        return self._changes.read(
            partitions=[state.applied.index(fingerprint) + 1]
        ).drop("delivery")

    def _correct(self, late_batch: Extracts, state: _RestatementState) -> None:
        version = len(state.applied)
        settings = state.settings
        anchors = dict(state.anchors)
        late_totals = checkpoint(event_totals(late_batch, settings))
        if settings.window_anchor == "newest":
            for key, ts in latest_transaction_times(
                late_totals, self._roster.read()
            ).items():
                anchors[key] = max(ts, anchors.get(key, ts))
        late_totals = late_totals.union(
            checkpoint(window_totals(late_batch.transactions, anchors, settings))
        )

        cutoffs = distinct_cutoffs(late_totals)
        stored_totals = self._totals.read(version, cutoffs)
        affected_totals = late_totals.union(
            expired_window_totals(stored_totals, state.anchors, anchors, settings)
        )
        affected_keys = LookupTable(
            affected_totals.select(SNAPSHOT_KEYS).distinct(), SNAPSHOT_KEYS
        )
        filter_affected = partial(affected_keys.join, how="left_semi")
        new_df = features_from_totals(
            merge_totals(filter_affected(stored_totals), late_totals), anchors, settings
        )
        feature_cols = new_df.drop(*SNAPSHOT_KEYS).columns
        old_df = self._features.read(version, cutoffs, filter_affected)
        joined_df = checkpoint(
            old_df.join(
                new_df.select(*SNAPSHOT_KEYS, struct(*feature_cols).alias("new")),
                SNAPSHOT_KEYS,
            )
        )

        self._changes.append(
            _diff_snapshots(joined_df).withColumn("delivery", lit(version)), version
        )
        self._totals.append(late_totals, version)
        restated_df = (
            joined_df.drop(*feature_cols).select("*", "new.*").select(old_df.columns)
        )
        self._features.append(
            restated_df, version, note=replace(state, anchors=anchors).dumps()
        )


def _diff_snapshots(joined_df: DataFrame) -> DataFrame:
    """Return one row per snapshot and field of the ``new`` struct that differs from its old value."""
    diff_exprs = []
    for field in joined_df.schema["new"].dataType:
        old = f"`{field.name}`"
        new = f"new.`{field.name}`"
        is_unchanged = f"{old} <=> {new}"
        if not isinstance(field.dataType, IntegralType):
            is_unchanged += (
                f" OR abs({new} - {old}) <= {_TOLERANCE} * greatest(1, abs({old}))"
            )
        values = f"double({old}) AS old_value, double({new}) AS new_value"
        diff_exprs.append(
            f"if({is_unchanged}, NULL, struct('{field.name}' AS feature, {values}))"
        )
    changes = joined_df.selectExpr(
        *SNAPSHOT_KEYS, f"inline(array_compact(array({', '.join(diff_exprs)})))"
    )
    return move_keys_first(changes)


def build_restatable_features(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and store a feature table that can be restated with late-arriving events."""
    return RestatableFeatures(spark, output_dir).build(
        Extracts(spark, input_dir), settings
    )


def apply_late_events(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Restate the stored feature table with late-arriving events and log each changed value.

    ``input_dir`` may contain any of the six event tables. Settings come from the initial build.
    """
    return RestatableFeatures(spark, output_dir).apply(
        read_late_extracts(spark, input_dir)
    )
