"""Tests for column functions, using plain Python arithmetic as the reference."""

import calendar
import math
from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from propensa.functions import calendar as dates
from propensa.functions import flags, keys, numeric
from propensa.sources.tables import create_literal_df

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
timestamps = st.datetimes(datetime(1900, 2, 1), datetime(2200, 1, 1))


def last_day(timestamp: datetime, month_offset: int) -> date:
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


@few_examples
@given(pairs=st.lists(st.tuples(timestamps, timestamps), min_size=20))
@example(
    pairs=[
        (datetime(2022, 10, 31), datetime(2022, 10, 31)),
        (datetime(2022, 10, 31, 0, 0, 0, 1), datetime(2022, 10, 31)),
        (datetime(2022, 3, 13, 2, 30), datetime(2022, 11, 6, 1, 30)),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1)),
        (datetime(2024, 1, 31, 12), datetime(2022, 12, 31)),
    ]
)
def test_calendar_arithmetic(spark, pairs):
    df = create_literal_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz").select(
        dates.previous_month_end("a"),
        dates.month_end("a"),
        dates.next_month_end("a"),
        dates.days_since("a", dates.event_date("b")),
        dates.months_since("a", "b"),
        dates.epoch_seconds("a"),
        dates.seconds_between("a", "b"),
        dates.day_of_month_bitmask("a"),
    )
    assert [tuple(row) for row in df.collect()] == [
        (
            last_day(a, -1),
            last_day(a, 0),
            last_day(a, 1),
            (datetime.combine(b, time.min) - a).days,
            (b.year - a.year) * 12 + b.month - a.month,
            (a - datetime(1970, 1, 1)) // timedelta(seconds=1),
            pytest.approx((b - a).total_seconds(), rel=1e-15),
            2**a.day,
        )
        for a, b in pairs
    ]


@few_examples
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
@example(
    values=[-1e308, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1.0, math.nextafter(1, 2), 1e308]
)
def test_magnitude_bucket_is_monotonic(spark, values):
    df = create_literal_df(spark, [(value,) for value in sorted(values)], "x double")
    buckets = [
        row[0] for row in df.select(numeric.magnitude_bucket("x", 512)).collect()
    ]
    assert buckets == sorted(buckets)


def test_magnitude_bucket_uses_requested_buckets_per_power_of_two(spark):
    df = spark.range(2**16 + 1).selectExpr("pow(2, -20) * (1 + id / 65536) AS x")
    buckets = df.select(numeric.magnitude_bucket("x", 512)).toArrow()[0].to_pylist()
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == 512 + 1


def test_first_flag_is_packed_as_most_significant_bit(spark):
    ddl = "target_1 int, target_2 int, target_3 int, target_4 int"
    df = create_literal_df(
        spark, [(1, 0, 0, 1), (0, 1, 0, 0), (0, 0, 0, 0), (None,) * 4], ddl
    ).select(
        flags.pack_bits(),
        flags.any_flag(),
        flags.label_vector(),
        flags.unpack_bits(flags.pack_bits()),
    )
    assert [tuple(row) for row in df.collect()] == [
        (9, 1, [1, 0, 0, 1], [1, 0, 0, 1]),
        (4, 1, [0, 1, 0, 0], [0, 1, 0, 0]),
        (0, 0, [0, 0, 0, 0], [0, 0, 0, 0]),
        (None, None, None, None),
    ]


def test_snapshot_ids_and_folds_are_derived_from_client_id(spark):
    clients = [(client, date(2022, 10, 31)) for client in ("3f", "a0", "40")]
    df = create_literal_df(spark, clients, "client_id string, cutoff date").select(
        keys.snapshot_id(), keys.in_holdout("3a"), keys.client_fold("3a")
    )
    assert [tuple(row) for row in df.collect()] == [
        ("3f_2022-10-31", True, 3),
        ("a0_2022-10-31", True, 10),
        ("40_2022-10-31", False, None),
    ]


def test_probability_and_log_loss_are_finite_for_extreme_logits(spark):
    df = create_literal_df(
        spark, [(-1000.0, 1), (0.0, 1), (1000.0, 1)], "x double, y int"
    ).select(numeric.probability("x"), numeric.log_loss(col("x"), col("y")))
    assert [tuple(row) for row in df.collect()] == [
        (0, 1000),
        (0.5, math.log(2)),
        (1, 0),
    ]


def test_numeric_functions_propagate_missing_values(spark):
    df = create_literal_df(
        spark, [(math.nan, 0), (1.0, 4), (None, 2)], "x double, n int"
    ).select(
        numeric.nan_to_null("x"), numeric.share("x", "n"), numeric.null_if_zero("n")
    )
    assert [tuple(row) for row in df.collect()] == [
        (None,) * 3,
        (1, 0.25, 4),
        (None, None, 2),
    ]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    df = create_literal_df(
        spark, [(1 / 128,), (-1 / 128,), (1 / 3,), (1e20,)], "x double"
    )
    rounded = [row[0] for row in df.select(numeric.round_half_up("x", 6)).collect()]
    assert rounded == [0.007813, -0.007813, 0.333333, 1e20]
