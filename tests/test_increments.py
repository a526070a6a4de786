"""Tests that incremental refreshes and restatements from stored aggregates match a full rebuild."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from propensa.columns import SNAPSHOT_KEYS, TARGETS
from propensa.jobs.refresh import refresh_month
from propensa.jobs.restatement import (
    RestatableFeatures,
    apply_late_events,
    build_restatable_features,
)
from propensa.operators.feature_table import model_free_table, packed_features
from propensa.plans.features_sql import (
    CLIENT_FEATURE_TABLE,
    FEATURE_NAMES,
    WIDE_FEATURES,
)
from propensa.settings import DEFAULTS
from propensa.sources import versioned
from propensa.sources.extracts import Extracts
from propensa.sources.schemas import InvalidInputError
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.deliveries import (
    LARGE_SCALE_CONF,
    make_edge_case_tables,
    event,
    flags,
    write_extracts,
    write_table,
)
from tests.effort import measured

OCTOBER, NOVEMBER, DECEMBER = DEFAULTS.cutoffs


def assign_batch(row_index, row):
    """Assign month-end events and every fifth row to late batch 1 or 2, and the rest to batch 0."""
    return 1 + row_index % 2 if row["event_time"].day > 27 or row_index % 5 == 0 else 0


def make_batch_tables(*batch_ids):
    return {
        name: [
            row
            for i, row in enumerate(rows)
            if "target" in name or assign_batch(i, row) in batch_ids
        ]
        for name, rows in make_edge_case_tables().items()
    }


def reference_feature_changes(before_dir, after_dir):
    old, new = (
        run_duckdb_sql(WIDE_FEATURES, input_dir)
        .to_pandas()
        .set_index(SNAPSHOT_KEYS)
        .sort_index()[FEATURE_NAMES]
        for input_dir in (before_dir, after_dir)
    )
    changed_mask = ~np.isclose(new, old, rtol=1e-6, atol=1e-6, equal_nan=True)
    return {
        (*old.index[row], FEATURE_NAMES[column])
        for row, column in zip(*changed_mask.nonzero())
    }


def test_late_batches_match_full_rebuild_after_interruption_and_replay(
    spark, set_conf, awkward_dir, tmp_path, monkeypatch
):
    def interrupt_before_feature_commit(
        spark, path, stamp, original=versioned.mark_finished
    ):
        if "/features/" in path:
            raise KeyboardInterrupt
        original(spark, path, stamp)

    first_dir, second_dir, third_dir, cumulative_dir, duplicate_dir = (
        write_extracts(tmp_path / str(i), make_batch_tables(*batch_ids))
        for i, batch_ids in enumerate([[0], [1], [2], [0, 1], [1]])
    )
    output_dir = tmp_path / "out"
    store = RestatableFeatures(spark, tmp_path / "out")
    initial_features = build_restatable_features(spark, first_dir, output_dir).toArrow()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versioned, "mark_finished", interrupt_before_feature_commit)
        apply_late_events(spark, third_dir, output_dir)
    assert_same_rows(store.table(), initial_features)

    change_log = apply_late_events(spark, second_dir, output_dir).toArrow()
    # Two changes in this batch are too small to detect with the doubles used by the reference query.
    detectable_changes = change_log.to_pandas().query("old_value != new_value")
    logged_changes = list(
        detectable_changes[[*SNAPSHOT_KEYS, "feature"]].itertuples(
            index=False, name=None
        )
    )
    assert sorted(logged_changes) == sorted(
        reference_feature_changes(first_dir, cumulative_dir)
    )

    set_conf(LARGE_SCALE_CONF)
    last_changes_df = apply_late_events(spark, third_dir, output_dir)
    assert_same_rows(apply_late_events(spark, duplicate_dir, output_dir), change_log)
    assert store.change_log().count() == change_log.num_rows + last_changes_df.count()
    assert_same_rows(
        packed_features(store.table()),
        run_duckdb_sql(CLIENT_FEATURE_TABLE, awkward_dir),
    )
    with pytest.raises(FileExistsError):
        build_restatable_features(spark, first_dir, output_dir)


def test_window_anchor_shift_restates_only_affected_clients(spark, set_conf, tmp_path):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    event_times = {
        "edge": "2022-09-30 12:00",
        "safe": "2022-10-20",
        "late": "2022-10-30 08:00",
    }
    tables = {
        "target_train": [
            flags(client, "2022-10-31", 0, 0, 0, 0) for client in event_times
        ],
        "trx_train": [
            event(client, event_time) for client, event_time in event_times.items()
        ],
    }
    settings = replace(DEFAULTS, cutoffs=(OCTOBER,), windows=(("l1m", 30),))
    build_restatable_features(
        spark, write_extracts(tmp_path / "raw", tables), tmp_path, settings
    )
    with pytest.raises(InvalidInputError, match="no table of transactions"):
        apply_late_events(spark, tmp_path / "late", tmp_path)

    late_events = [
        event("late", "2022-10-31 12:00"),
        event("unlisted", "2022-10-31 23:00"),
    ]
    post_cutoff_event = event("safe", "2022-11-01")
    write_table(
        tmp_path / "late" / "trx_train.parquet",
        "trx",
        [*late_events, post_cutoff_event],
    )
    with measured(spark) as metrics:
        change_log = apply_late_events(spark, tmp_path / "late", tmp_path).collect()
    assert {(row.client_id, *row[3:]) for row in change_log} == {
        ("edge", "trx_cnt_l1m", 1, None),
        ("edge", "trx_sh_l1m", 1, None),
        ("late", "trx_since_last", 0, -1),
        *[
            ("late", name, 1, 2)
            for name in ("trx_cnt", "trx_cnt_l1m", "trx_nunique_dt")
        ],
    }
    assert metrics.files_opened("/raw/") == 0
    rewritten_df = spark.read.parquet(
        str(tmp_path / "restatable_features/features/version=1")
    )
    assert sorted(row.client_id for row in rewritten_df.collect()) == ["edge", "late"]


def test_refresh_reads_only_new_late_and_lookback_rows(spark, set_conf, tmp_path):
    def write_batch(part_name, batch_ids, time_filter):
        tables = {
            name: [
                row
                for row in rows
                if "target" in name or time_filter(row["event_time"])
            ]
            for name, rows in make_batch_tables(*batch_ids).items()
        }
        return write_extracts(tmp_path / "raw", tables, f"{part_name}.parquet"), tables

    def assert_matches_full_rebuild(actual_df, month):
        settings = replace(DEFAULTS, cutoffs=(month,))
        rebuilt_df = model_free_table(Extracts(spark, raw_dir, through=month), settings)
        assert_same_rows(
            actual_df.where(f"cutoff = '{month}'").drop(*TARGETS),
            rebuilt_df.drop(*TARGETS),
        )

    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    recent_start = datetime(2022, 7, 1)
    raw_dir, _ = write_batch(
        "old", [0, 1], lambda event_time: event_time < recent_start
    )
    _, recent_tables = write_batch(
        "recent", [0, 1], lambda event_time: event_time >= recent_start
    )
    refresh_month(spark, raw_dir, tmp_path, OCTOBER)

    _, late_tables = write_batch("late", [2], lambda event_time: True)
    with measured(spark) as metrics:
        features_df = refresh_month(spark, raw_dir, tmp_path, NOVEMBER)
    assert_matches_full_rebuild(features_df, NOVEMBER)
    # Transactions are also read for window features, and new files for the manifest (three files per table).
    max_rows_read = sum(
        (1 + ("trx" in name)) * (len(recent_tables[name]) + len(late_tables[name]))
        + len(late_tables[name])
        + 3
        for name in late_tables
        if "target" not in name
    )
    assert (
        0
        < metrics.rows_read("/raw/") - metrics.rows_read("/raw/target")
        <= max_rows_read
    )
    assert (
        metrics.files_opened("/old.parquet")
        == 0
        < metrics.files_opened("/recent.parquet")
    )

    write_batch("old", [0], lambda event_time: event_time < recent_start)
    assert_matches_full_rebuild(
        refresh_month(spark, raw_dir, tmp_path, DECEMBER), DECEMBER
    )
