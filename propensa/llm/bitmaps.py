"""Bounded-size bitmap filters that prune a corpus before joining it to a small set of keys.

Like a Bloom filter, a bitmap has false positives but no false negatives, so the downstream join
stays exact. The false positive rate grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from propensa.llm.arrays import to_numpy

HashPredicate = Callable[[np.ndarray], np.ndarray]

# Number of 64-bit slots per bitmap. Caps the amount of data collected and broadcast.
_NUM_SLOTS = 2**20


def build_bitmap_filter(hashes: DataFrame) -> HashPredicate:
    """Broadcast a bitmap of one hash column and return a predicate over unsigned hash arrays."""
    slots = _build_bitmap(hashes.toDF("hash"), "hash").toArrow()
    bitmap = np.zeros(_NUM_SLOTS, np.int64)
    bitmap[to_numpy(slots["slot"])] = to_numpy(slots["bits"])
    bitmap_bc = hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))
    return (
        lambda values: bitmap_bc.value[(values >> 6) % _NUM_SLOTS] >> (values & 63) & 1
        == 1
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on ``key_col`` and rows that cannot."""
    hash_expr = f"xxhash64({key_col})"
    bitmap = broadcast(_build_bitmap(keys, hash_expr))
    may_match = (_slot_index(hash_expr) == col("slot")) & (
        col("bits").bitwiseAND(_bit_mask(hash_expr)) != 0
    )
    return df.join(bitmap, may_match, "left_semi"), df.join(
        bitmap, may_match, "left_anti"
    )


def _build_bitmap(keys: DataFrame, hash_expr: str) -> DataFrame:
    return keys.groupBy(_slot_index(hash_expr).alias("slot")).agg(
        bit_or(_bit_mask(hash_expr)).alias("bits")
    )


def _slot_index(hash_expr: str) -> Column:
    return expr(f"shiftrightunsigned({hash_expr}, 6) % {_NUM_SLOTS}")


def _bit_mask(hash_expr: str) -> Column:
    return expr(f"shiftleft(1L, int({hash_expr} & 63))")
