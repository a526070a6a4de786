"""End-to-end tests for the production jobs, including crash recovery."""

import json
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from propensa.columns import TARGETS
from propensa.jobs.refresh import feature_store, refresh_month
from propensa.jobs.refresh_sql import MONTHLY_FEATURE_REFRESH
from propensa.operators.feature_table import packed_features
from propensa.plans.features_sql import LABEL_HISTORY_FEATURES
from propensa.plans.snapshots_sql import (
    LABELLED_DIALOGS,
    SEQUENCE_SPINE,
    SNAPSHOT_AUDIT,
    TABULAR_SPINE,
)
from propensa.settings import DEFAULTS
from propensa.sources import versioned
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.deliveries import event, flags, write_extracts

OCTOBER, NOVEMBER, DECEMBER = DEFAULTS.cutoffs


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def read_report(output_dir, name):
    lines = (output_dir / "reports" / f"{name}.json").read_text().splitlines()
    return pd.DataFrame(map(json.loads, lines))


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def due(small_dir):
    """Return the unlabelled snapshots to score, joined with their label history features."""
    spine = run_duckdb_sql(TABULAR_SPINE, small_dir).to_pandas().query("not labelled")
    return spine.drop(columns=TARGETS).merge(
        run_duckdb_sql(LABEL_HISTORY_FEATURES, small_dir).to_pandas()
    )


def test_refresh_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    october_features = refresh_month(spark, awkward_dir, tmp_path, OCTOBER).toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versioned, "mark_finished", stop)
        refresh_month(spark, awkward_dir, tmp_path, NOVEMBER)
    assert_same_rows(feature_store(spark, tmp_path).read(), october_features)

    november_features = refresh_month(spark, awkward_dir, tmp_path, NOVEMBER).toArrow()
    assert november_features["target_1"].null_count < november_features.num_rows
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versioned, "mark_finished", stop)
        refresh_month(spark, awkward_dir, tmp_path, NOVEMBER)
    assert_same_rows(feature_store(spark, tmp_path).read(), november_features)

    for month in (NOVEMBER, OCTOBER):
        assert_same_rows(
            refresh_month(spark, awkward_dir, tmp_path, month), november_features
        )
    with pytest.raises(ValueError, match="already at 202211"):
        refresh_month(spark, awkward_dir, tmp_path, date(2022, 9, 30))


def test_refresh_backfills_skipped_months(spark, awkward_dir, tmp_path):
    refresh_month(spark, awkward_dir, tmp_path, OCTOBER)
    features_df = refresh_month(spark, awkward_dir, tmp_path, DECEMBER)
    assert_same_rows(
        packed_features(features_df),
        run_duckdb_sql(MONTHLY_FEATURE_REFRESH, awkward_dir),
    )


def write_synthetic_extracts(output_dir):
    """Write extracts where only dialogs predict products 1-2 and only transaction subtypes predict 3-4."""
    rng = random.Random(1)
    tables = {"target_train": [], "dial_train": [], "trx_train": []}
    for i in range(480):
        client = f"{i % 8:x}{i}"
        dialog_flag = rng.randrange(2)
        trx_flag = rng.randrange(2)
        tables["target_train"].append(flags(client, "2022-10-31", 0, 0, 0, 0))
        tables["target_train"].append(
            flags(client, "2022-11-30", dialog_flag, dialog_flag, trx_flag, trx_flag)
        )
        tables["dial_train"].append(
            event(client, "2022-10-05", embedding=[float(dialog_flag)])
        )
        tables["trx_train"].append(event(client, "2022-10-05", event_subtype=trx_flag))
    return write_extracts(output_dir, tables)
