"""Tests for hand-computed feature values and point-in-time correctness at each cutoff."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from propensa.columns import TARGETS
from propensa.operators.dialogs import dialog_features
from propensa.operators.feature_table import (
    feature_columns,
    model_free_table,
    sum_round_scores,
)
from propensa.settings import DEFAULTS
from propensa.sources.extracts import Extracts
from propensa.sources.schemas import ROUND_SCORE_SCHEMA
from propensa.sources.tables import create_literal_df
from tests.compare import assert_same_rows
from tests.deliveries import make_edge_case_tables, event, flags, write_extracts

OCTOBER_SETTINGS = replace(DEFAULTS, cutoffs=(date(2022, 10, 31),))

WORKED_EXAMPLE = {
    "target_train": [
        flags("0a", "2022-08-31", 1, 0, 0, 1),
        flags("0a", "2022-09-30", 0, 0, 0, 0),
        flags("0a", "2022-10-31", 1, 0, 0, 0),
        flags("0a", "2022-10-31", 1, 0, 0, 0),
        flags("0a", "2022-11-30", 0, 1, 0, 0),
        flags("1b", "2022-10-31", 0, 0, 0, 0),
        flags("1b", "2022-11-30", 0, 0, 0, 0),
        flags("2c", "2021-10-31", 0, 0, 1, 0),
    ],
    "trx_train": [
        event("0a", "2022-09-30 15:00", amount=None, event_type=38),
        event("0a", "2022-09-30 16:00", amount=30, event_type=54),
        event("0a", "2022-10-31 15:00", amount=10, event_type=54),
        event("0a", "2022-11-01 00:00", amount=999, event_type=54),
        event("1b", "2022-06-01 12:00", amount=5, event_type=7),
        event("unlisted", "2022-10-31 23:00", amount=1, event_type=7),
    ],
    "geo_train": [
        event("0a", "2022-10-02 08:00", geohash_4=10, geohash_5=101),
        event("0a", "2022-10-02 09:00", geohash_4=10, geohash_5=None),
        event("0a", "2022-10-01 08:00", geohash_4=20, geohash_5=201),
        event("0a", "2022-10-30 09:00", geohash_4=None, geohash_5=None),
    ],
    "dial_test": [event("0a", "2022-10-30 15:00", embedding=[0.0])],
}

# Expected feature values for clients 0a, 1b and 2c.
EXPECTED = {
    "hist_target_1_mean": [2 / 3, 0, 0],
    "hist_target_any_mean": [2 / 3, 0, 1],
    "hist_target_any_sum": [3, 0, 1],
    "hist_target_nunique": [2, 0, 1],
    "hist_target_1_since_last": [0, None, None],
    "hist_target_1_since_first": [2, None, None],
    "hist_target_3_since_last": [None, None, 12],
    "trx_cnt": [3, 1, None],
    "trx_nunique_dt": [2, 1, None],
    "trx_amount_mean": [20, 5, None],
    "trx_since_last": [-1, 151, None],
    "trx_cnt_l1m": [2, None, None],
    "trx_cnt_l3m": [3, None, None],
    "trx_54_sum": [40, None, None],
    "trx_54_sh": [2 / 3, None, None],
    "trx_38_mean": [None, None, None],
    "trx_38_sum": [0, None, None],
    "trx_38_count": [0, None, None],
    "dial_cnt": [1, None, None],
    "dial_since_last": [0, None, None],
    "geo_cnt": [2, None, None],
    "geo_nunique": [2, None, None],
    "geo_nunique_dt": [2, None, None],
    "geo_top": [10, None, None],
    "geo_since_last": [29, None, None],
    "target_2": [1, 0, None],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return Extracts(
        spark, write_extracts(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)
    )


def test_features_match_worked_example(example):
    features_df = model_free_table(example, OCTOBER_SETTINGS)
    assert len(feature_columns(features_df)) == 92
    assert (
        features_df.orderBy("client_id").select(*EXPECTED).toArrow().to_pydict()
        == EXPECTED
    )


def test_windows_and_event_types_are_configurable(example):
    settings = replace(
        OCTOBER_SETTINGS,
        window_anchor="cutoff",
        windows=(("m", 30), ("d", 0)),
        event_types=(7,),
    )
    features_df = model_free_table(example, settings).orderBy("client_id")
    rows = features_df.select("trx_cnt_m", "trx_cnt_d", "trx_7_max").collect()
    assert [tuple(row) for row in rows] == [
        (3, 1, None),
        (None, None, 5),
        (None, None, None),
    ]


def test_data_after_cutoff_does_not_leak_into_features(spark, awkward_dir, tmp_path):
    def perturb_future_row(row):
        if "mon" in row:
            return (
                row if row["mon"] <= "2022-10-31" else row | dict.fromkeys(TARGETS, 1)
            )
        is_future = row["event_time"] >= datetime(2022, 11, 1)
        return (
            row | {"event_time": datetime(2022, 11, 1), "amount": 1e9}
            if is_future
            else row
        )

    tables = {
        name: [perturb_future_row(row) for row in rows[::-1]]
        for name, rows in make_edge_case_tables().items()
    }
    original_df, perturbed_df = (
        model_free_table(Extracts(spark, input_dir), OCTOBER_SETTINGS).drop(*TARGETS)
        for input_dir in (awkward_dir, write_extracts(tmp_path, tables))
    )
    assert_same_rows(perturbed_df, original_df)


def test_dialog_scores_aggregate_to_mean_and_max(spark):
    dialogs = [
        ("0a", datetime(2022, 10, 10, 10), -2.0),
        ("0a", datetime(2022, 10, 30, 15), -1.0),
        ("0a", datetime(2022, 11, 1), 9.0),
    ]
    ddl = "client_id string, event_time timestamp_ntz, dial_pred_1 double"
    (row,) = dialog_features(
        create_literal_df(spark, dialogs, ddl), OCTOBER_SETTINGS.cutoffs
    ).collect()
    assert tuple(row) == ("0a", date(2022, 10, 31), -1.5, -1.0, 2, 0)


def test_round_scores_are_summed_only_when_all_rounds_are_present(spark):
    rounds = [("a", 0), ("a", 1), ("b", 1)]
    scores = [
        (key, round_index, "val", 1.0, 2.0, 3.0, round_index - 4.0)
        for key, round_index in rounds
    ]
    totals_df = sum_round_scores(
        create_literal_df(spark, scores, ROUND_SCORE_SCHEMA.toDDL()), rounds=2
    )
    assert [tuple(row) for row in totals_df.orderBy("id").collect()] == [
        ("a", "val", 2, 2.0, 4.0, 6.0, -7.0),
        ("b", "val", 1, None, None, None, None),
    ]
