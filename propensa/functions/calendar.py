"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    equal_null,
    expr,
    last_day,
    month,
    to_date,
    trunc,
    try_subtract,
    unix_date,
    when,
    year,
)


def event_date(ts: Column | str = "event_time") -> Column:
    """Return the date of a timezone-naive timestamp."""
    return to_date(ts)


def month_end(ts: Column | str) -> Column:
    """Return the last day of the month, which serves as a year-month key."""
    return last_day(event_date(ts))


def next_month_end(ts: Column | str) -> Column:
    """Return the last day of the next month."""
    return last_day(add_months(event_date(ts), 1))


def previous_month_end(ts: Column | str) -> Column:
    """Return the last day of the previous month."""
    return date_sub(trunc(event_date(ts), "month"), 1)


def day_start(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return event_date(ts).cast("timestamp_ntz")


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def is_on_or_before_day(ts_col: str, day: date) -> Column:
    """Check whether a timestamp is on or before a date, allowing Parquet predicate pushdown."""
    return col(ts_col) < timestamp_ntz_lit(
        datetime.combine(day + timedelta(days=1), time.min)
    )


def day_ceiling(ts: Column | str) -> Column:
    """Round a timestamp up to the next date, unless it is exactly midnight."""
    is_midnight = equal_null(ts, day_start(ts))
    return date_add(event_date(ts), when(is_midnight, 0).otherwise(1))


def days_since(ts: Column | str, day: Column | str = "cutoff") -> Column:
    """Return days from a timestamp to the start of ``day``, rounded down (-1 if later that day)."""
    return datediff(day, day_ceiling(ts))


def months_since(start: Column | str, end: Column | str = "cutoff") -> Column:
    """Return the difference in calendar months: 0 within a month, 1 from December to January."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def epoch_seconds(ts: Column | str) -> Column:
    """Convert a timezone-naive timestamp to Unix seconds, assuming UTC and rounding down."""
    seconds_of_day = try_subtract(ts, day_start(ts)).cast("long")
    return unix_date(event_date(ts)).cast("long") * 86400 + seconds_of_day


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return try_subtract(end, start).cast("decimal(18,6)").cast("double")


def day_of_month_bitmask(ts: Column | str) -> Column:
    """Encode the day of month as a single bit, so ``bit_or`` aggregates a month's distinct days."""
    return call_function("shiftleft", expr("1L"), dayofmonth(event_date(ts)))
