"""Numeric column expressions for amounts, ratios and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expr,
    greatest,
    lit,
    log1p,
    nanvl,
    negative,
    nullifzero,
    try_add,
    try_divide,
)

# Larger values are clamped into one bucket to avoid overflow when scaling.
_LARGEST_BUCKET = 1e290


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since aggregates ignore nulls but not NaNs."""
    return nanvl(value, lit(None))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if either operand is null or the denominator is 0."""
    return try_divide(numerator, denominator)


def null_if_zero(count: Column | str) -> Column:
    """Replace 0 with null so that features represent "no observations" consistently."""
    return nullifzero(count)


def average_probabilities(first: Column | str, second: Column | str) -> Column:
    """Return the arithmetic mean of two probabilities."""
    return try_add(first, second) / 2


def probability(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(negative(log_odds)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute binary cross-entropy (natural log). The result is finite for any finite log-odds."""
    return (
        greatest(log_odds, lit(0.0)) - log_odds * label + log1p(exp(-F.abs(log_odds)))
    )


def round_half_up(column: str, decimals: int) -> Column:
    """Round half up in double arithmetic; Spark's ``round`` converts via a decimal string."""
    scaled = f"(`{column}` * 1e{decimals})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return expr(
        f"if({is_tie}, {scaled} + sign({scaled}) / 2, rint({scaled})) / 1e{decimals}"
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, preserving null elements."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def magnitude_bucket(column: str, buckets_per_doubling: int) -> Column:
    """Round a value to a log-linear bucket. ``buckets_per_doubling`` must be a power of two.

    Bucketing is monotonic and spreads values of any scale over many buckets without scanning the
    data. Order-dependent computations can then run per bucket in parallel and be merged using the
    much smaller set of bucket totals. Rounding uses Veltkamp splitting of a double.
    """
    clamped = (
        f"greatest(least(double(`{column}`), {_LARGEST_BUCKET}), -{_LARGEST_BUCKET})"
    )
    scaled = f"{clamped} * {2**52 // buckets_per_doubling + 1}D"
    return expr(f"{scaled} - ({scaled} - {clamped})")
