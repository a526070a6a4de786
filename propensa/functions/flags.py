"""Column expressions over the four monthly product flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, getbit, greatest, isnotnull, lit, when

from propensa.columns import TARGETS


def has_labels(flags: Sequence[str] = TARGETS) -> Column:
    """Check whether a row is labelled. Flags are either all null or all non-null."""
    return isnotnull(flags[0])


def any_flag(flags: Sequence[str] = TARGETS) -> Column:
    """Return 1 if the client acquired any product, else 0."""
    return greatest(*flags)


def pack_bits(flags: Sequence[str] = TARGETS) -> Column:
    """Pack the flags into a bitmask, most significant bit first: 1, 0, 0, 1 gives 9."""
    return expr(
        " + ".join(f"{flag} * {2**pos}" for pos, flag in enumerate(reversed(flags)))
    )


def unpack_bits(bitmask: Column | str, num_bits: int = len(TARGETS)) -> Column:
    """Unpack a bitmask into a label vector, or return null for a null bitmask."""
    bits = [getbit(bitmask, lit(pos)) for pos in reversed(range(num_bits))]
    return when(isnotnull(bitmask), array(*bits).cast("array<float>"))


def label_vector(flags: Sequence[str] = TARGETS) -> Column:
    """Return the flags as an array of floats, or null for an unlabelled row."""
    return when(has_labels(flags), array(*flags).cast("array<float>"))
