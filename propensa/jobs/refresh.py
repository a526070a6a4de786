"""Incremental monthly refresh of the stored feature table.

Each refresh persists mergeable totals of all events to date and a manifest of their source files.
The next refresh merges in its own month's rows and any late-arriving rows from new files. The only
other files it reads are those overlapping the trailing windows, regardless of history length.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensa.columns import SNAPSHOT_KEYS, TARGETS
from propensa.functions.calendar import is_on_or_before_day
from propensa.operators.feature_table import packed_features, table_from_totals
from propensa.operators.snapshots import next_month_labels
from propensa.operators.totals import (
    event_totals,
    in_longest_window,
    merge_totals,
    latest_transaction_times,
    window_totals,
)
from propensa.operators.transaction_features import window_anchors
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.increments import build_file_manifest, restrict_to_files
from propensa.sources.tables import overwrite_table
from propensa.sources.versioned import AppendTable
from propensa.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def feature_store(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/monthly_features", by="cutoff")


def refresh_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    month: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the snapshots for a month-end and backfill the previous month's labels.

    Only rows dated on or before ``month`` are read. Both changes are committed atomically, so an
    interrupted refresh is safe to retry. Skipped months are backfilled first, each as of its own
    month-end. Refreshing a stored month that later months depend on is a no-op.
    """
    table = feature_store(spark, output_dir)
    version = _month_to_version(month)
    latest_version = table.latest() or version
    prev_month = month.replace(day=1) - timedelta(days=1)
    if version < latest_version:
        if table.latest(before=version + 1) != version:
            raise ValueError(
                f"cannot add {month} to a table that is already at {latest_version}"
            )
        log.info("%s is already in the table", month)
        return table.read()
    if latest_version < _month_to_version(prev_month):
        refresh_month(spark, input_dir, output_dir, prev_month, settings)

    extracts = Extracts(spark, input_dir, through=month)
    changes = _build_new_snapshots(
        extracts, output_dir, prev_month, replace(settings, cutoffs=(month,))
    )
    if table.latest(before=version):
        packed = extracts.packed()
        unlabelled_df = packed.keyed_alike(table.read(version, [prev_month])).drop(
            *TARGETS
        )
        labelled_df = unlabelled_df.join(
            next_month_labels(packed.panel, [prev_month]), SNAPSHOT_KEYS, "left"
        )
        changes = changes.unionByName(packed.unpacked(labelled_df))
    table.append(changes, version, replacing=[prev_month])
    return table.read()


def _build_new_snapshots(
    extracts: Extracts, output_dir: str, prev_month: date, settings: Settings
) -> DataFrame:
    totals, manifest = _update_totals(extracts, output_dir, prev_month, settings)
    # Totals are merged on unpacked ids because the keys determine the summation order of amounts.
    extracts = extracts.packed()
    totals = extracts.keyed_alike(totals)
    if settings.window_anchor == "newest":
        anchors = latest_transaction_times(totals, extracts.roster)
    else:
        anchors = window_anchors(extracts, settings)
    window_extracts = restrict_to_files(
        extracts, manifest.filter(in_longest_window("newest", anchors, settings))
    )
    totals = totals.unionByName(
        window_totals(window_extracts.transactions, anchors, settings)
    )
    return extracts.unpacked(
        table_from_totals(totals, extracts.panel, anchors, settings)
    )


def _update_totals(
    extracts: Extracts, output_dir: str, prev_month: date, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Write and return the totals at the new cutoff and the manifest of their source files.

    Falls back to a full scan only if the previous month's totals are missing, or if a file or the
    configured event types have changed. Files that arrive mid-run are picked up by the next run.
    """
    spark = extracts.spark
    month = settings.last_cutoff
    version = _month_to_version(settings.last_cutoff)
    table = AppendTable(spark, f"{output_dir}/monthly_totals", by="cutoff")
    manifest_path = f"monthly_files/{version}_{uuid.uuid4().hex}"
    event_types = list(settings.event_types)

    prev_manifest = None
    if table.latest(before=version) == _month_to_version(prev_month):
        prev_path, prev_types = json.loads(table.note(before=version))
        prev_manifest = (
            spark.read.parquet(f"{output_dir}/{prev_path}")
            if prev_types == event_types
            else None
        )
    manifest = overwrite_table(
        build_file_manifest(extracts, prev_manifest), f"{output_dir}/{manifest_path}"
    )

    totals = event_totals(
        restrict_to_files(extracts, manifest.filter("is_new")), settings
    )
    if not (known_files := manifest.filter("NOT is_new")).isEmpty():
        pending_extracts = restrict_to_files(
            extracts, known_files.filter(~is_on_or_before_day("newest", prev_month))
        )
        month_totals = event_totals(
            replace(pending_extracts, after=prev_month), settings
        )
        prev_totals = table.read(version, [prev_month]).withColumn("cutoff", lit(month))
        totals = merge_totals(totals, month_totals, prev_totals)
    table.append(
        totals,
        version,
        replacing=[prev_month],
        note=json.dumps([manifest_path, event_types]),
    )
    return table.read(version + 1, [month]), manifest


def _month_to_version(month: date) -> int:
    return month.year * 100 + month.month


def monthly_feature_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the stored feature table for each cutoff in order and return the packed features."""
    base_dir = resolve_output_dir(spark, output_dir)
    for cutoff in settings.cutoffs:
        refresh_month(spark, input_dir, base_dir, cutoff, settings)
    return packed_features(feature_store(spark, base_dir).read())
