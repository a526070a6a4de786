"""Snapshot ids, packed client ids, and deterministic holdout splits based on client id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, conv, expr, substring, to_date, when

# The last byte of a packed id is a tag identifying the payload's encoding.
_AS_HEX, _AS_TEXT = "X'01'", "X'00'"


def snapshot_id(
    client: Column | str = "client_id", cutoff: Column | str = "cutoff"
) -> Column:
    """Build the ``<client>_<yyyy-MM-dd>`` key under which a snapshot's scores are stored."""
    return concat_ws("_", client, to_date(cutoff).cast("string"))


def in_holdout(digits: Sequence[str], key: Column | str = "client_id") -> Column:
    """Check whether a client id starts with one of the holdout digits."""
    return substring(key, 1, 1).isin(list(digits))


def client_fold(digits: Sequence[str], key: Column | str = "client_id") -> Column:
    """Return a holdout client's fold (the first hex digit of its id), or null for other clients."""
    return when(in_holdout(digits, key), conv(substring(key, 1, 1), 16, 10).cast("int"))


def with_packed_ids(df: DataFrame) -> DataFrame:
    """Losslessly encode client ids as compact bytes for use as grouping and join keys.

    Ids dominate the size of narrow rows and do not compress during shuffles. Lowercase hex ids are
    packed to half their size; all others keep their original bytes. The result is not readable
    text, but remains a string column because Spark has a fast path for grouping by strings.
    """
    is_hex = "lower(hex(unhex(client_id))) = client_id"
    packed = (
        f"if({is_hex}, unhex(client_id) || {_AS_HEX}, binary(client_id) || {_AS_TEXT})"
    )
    return df.withColumn("client_id", expr(f"string({packed})"))


def with_unpacked_ids(df: DataFrame) -> DataFrame:
    """Decode packed client ids back to their original values."""
    encoding_tag = "substr(binary(client_id), -1)"
    payload = "substr(binary(client_id), 1, octet_length(client_id) - 1)"
    unpacked = (
        f"if({encoding_tag} = {_AS_HEX}, lower(hex({payload})), string({payload}))"
    )
    return df.withColumn("client_id", expr(unpacked))
