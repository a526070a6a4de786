"""Semi join of events against a key allowlist that may be too large to broadcast.

Nearly all keys in an event log are in the allowlist, so the unmatched keys are a much smaller set.
Every strategy below is exact; the first that fits the session's broadcast budget is used:

1. Broadcast the allowlist.
2. Broadcast the log's unmatched keys. Finding them shuffles per-key counts, but no events.
3. Broadcast a Bloom filter of the unmatched keys, and shuffle only the events that hit it.
4. Shuffle all events, salting the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from propensa.operators.skew import (
    LookupTable,
    broadcast_budget,
    count_rows_by_key,
    max_rows_per_task,
)
from propensa.sources.workspace import checkpoint

# Broadcast size in bytes of one 64-bit Bloom filter word.
_WORD_BYTES = 32
# With three bits per key, the false positive rate at this load is still only about one in six.
_MAX_KEYS_PER_WORD = 16


def semi_join_events(
    events: DataFrame,
    allowlist: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Semi join events to an ``allowlist`` of distinct keys. Keys containing a null never match.

    To save a scan, pass :func:`count_rows_by_key` of these events or a superset as ``key_counts``.
    """
    allowed = LookupTable(allowlist.select(*keys), keys)
    if allowed.fits:
        return allowed.join(events, "left_semi")

    events = events.dropna(subset=list(keys))
    key_counts = (
        checkpoint(count_rows_by_key(events, keys))
        if key_counts is None
        else key_counts
    )
    unmatched = LookupTable(
        key_counts.select(*keys).join(allowed.table, allowed.keys, "left_anti"), keys
    )
    if unmatched.fits:
        return unmatched.join(events, "left_anti")

    hot_keys = LookupTable(
        key_counts.filter(f"busy_rows > {max_rows_per_task(events)}"), keys
    )
    num_words = min(broadcast_budget(events) // _WORD_BYTES, unmatched.count)
    if num_words * _MAX_KEYS_PER_WORD < unmatched.count:
        return unmatched.join(events, "left_anti", hot_keys)

    word_index, mask = _bloom_position(keys, num_words)
    by_word = unmatched.table.groupBy(word_index.alias("bloom_word"))
    bloom = broadcast(checkpoint(by_word.agg(bit_or(mask).alias("bloom_bits"))))
    bloom_hit = (word_index == col("bloom_word")) & (
        col("bloom_bits").bitwiseAND(mask) == mask
    )
    false_positives = unmatched.join(
        events.join(bloom, bloom_hit, "left_semi"), "left_anti", hot_keys
    )
    return false_positives.unionByName(events.join(bloom, bloom_hit, "left_anti"))


def _bloom_position(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in a blocked Bloom filter and its three-bit mask in that word."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"shiftrightunsigned({hash_expr}, 18) % {num_words}"), expr(
        " | ".join(bits)
    )
