"""Tests for the row size estimates that determine whether a table is broadcast."""

import pytest

from propensa.functions.sizes import estimate_row_bytes
from propensa.operators.skew import BROADCAST_BYTES, LookupTable


@pytest.mark.parametrize(
    ("value", "content"),
    [
        ("DATE '2022-05-01'", 0),
        ("string(NULL)", 0),
        ("'größe'", 7),
        ("array(1, 2, NULL)", 3 * 8),
        ("array('ab', NULL)", 2 * 8 + 2),
        ("map(1, 'abc')", 2 * 8 + 3),
        ("array(named_struct('a', 1, 'b', array(1, 2)))", 5 * 8),
        ("CAST(NULL AS array<string>)", 0),
    ],
)
def test_row_size_includes_fixed_slots_and_variable_length_data(spark, value, content):
    df = spark.range(1).selectExpr(f"{value} AS value")
    assert df.select(estimate_row_bytes(df)).first()[0] == 2 * 8 + content


def test_few_rows_with_long_arrays_are_not_broadcast(spark, set_conf):
    set_conf({BROADCAST_BYTES: 10_000})
    keys = spark.range(10)
    assert LookupTable(keys.selectExpr("id", "sequence(1, 10) AS days"), ["id"]).fits
    assert not LookupTable(
        keys.selectExpr("id", "sequence(1, 1000) AS days"), ["id"]
    ).fits
    assert LookupTable(keys.limit(0), ["id"]).size == 0
