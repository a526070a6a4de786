"""Tests for capping categorical fields to their most frequent values."""

import numpy as np
import pytest
from propensa.operators.categories import cap_fields, fit_top_values, value_counts
from propensa.sources.tables import create_literal_df


def column(spark, values, data_type="double"):
    return create_literal_df(spark, [(value,) for value in values], f"x {data_type}")


def test_rare_and_null_values_map_to_sentinel(spark):
    df = column(spark, [5, 5, 9, 7, None, None, None], "int")
    capped_df = cap_fields(df, fit_top_values(df, ["x"], keep=2))
    assert [row.x for row in capped_df.collect()] == [5, 5, -999999, 7, *[-999999] * 3]
