"""Tests for drift and lift metrics against known values."""

import math

import pytest
from pyspark.sql.functions import col

from propensa.operators.monitoring import lift_table, stability_index
from propensa.plans.monitoring import backtest_lift_table
from propensa.sources.tables import create_literal_df
from tests.deliveries import FAST_SETTINGS


def test_stability_index_is_nonzero_only_for_shifted_group(spark):
    groups = {
        "base": [0, 0, 1, None],
        "same": [0, 0, 1, None] * 3,
        "shifted": [0, 1, None, None],
    }
    rows = [(name, 0, value) for name, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, "name string, pos int, value double")
    psi_df = stability_index(df, ["x"], ["name"], col("name") == "base")
    assert {row.name: row[2:] for row in psi_df.collect()} == {
        "base": (4, 0.25, 0),
        "same": (12, 0.25, 0),
        "shifted": (4, 0.5, pytest.approx(math.log(2) / 2)),
    }


def test_lift_table_breaks_ties_by_client_and_handles_target_without_positives(spark):
    rows = [
        ("a", 1, 1, 0.9),
        ("c", 1, 0, 0.5),
        ("b", 1, 1, 0.5),
        ("d", 1, 1, 0.1),
        ("a", 2, 0, 0.2),
    ]
    scored_df = create_literal_df(
        spark, rows, "client_id string, target int, label int, p double"
    )
    assert sorted(map(tuple, lift_table(scored_df, "p", bands=2).collect())) == [
        pytest.approx((1, 1, 2, 2, 0.7, 1.0, 4 / 3, 2 / 3)),
        pytest.approx((1, 2, 2, 1, 0.3, 0.5, 2 / 3, 1.0)),
        (2, 1, 1, 0, 0.2, 0.0, None, None),
    ]


def test_backtest_captures_most_buyers_in_top_deciles(spark, small_dir):
    lift_pdf = (
        backtest_lift_table(spark, small_dir, FAST_SETTINGS)
        .toPandas()
        .set_index("band")
    )
    assert len(lift_pdf) == 40
    assert lift_pdf.clients.max() - lift_pdf.clients.min() <= 1
    assert (lift_pdf.captured[10] == 1).all()
    assert (lift_pdf.captured[3] > 0.6).all()
