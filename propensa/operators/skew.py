"""Skew-aware joins and grouping for event logs where one client can hold a third of all rows.

Aggregations do not need these helpers, because map-side partial aggregation reduces a skewed key's
rows before the shuffle. Use them for steps that must preserve every event.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, expr, lit, xxhash64

from propensa.functions.sizes import estimate_row_bytes
from propensa.sources.bucketed import is_colocated
from propensa.sources.workspace import checkpoint

Transform = Callable[[DataFrame], DataFrame]

# Session config keys for cluster tuning, and their defaults. They do not affect results.
BROADCAST_BYTES = "spark.propensa.broadcastBytes"
BUSY_ROWS = "spark.propensa.busyRows"
_DEFAULTS = {BROADCAST_BYTES: 128 * 2**20, BUSY_ROWS: 50_000}

# Limit the broadcast size and row replication of a salted join. A key beyond the limit has
# less than 1 / 100,000 of the events and is joined without salting.
_MOST_SALTED_KEYS = 100_000
_MOST_LANES = 20_000

# A task can sort the maximum row count in memory, even if each event is replicated for a few
# snapshots. Below the minimum, the overhead of another task outweighs the benefit.
_MOST_TASK_ROWS = 2**18
_FEWEST_TASK_ROWS = 2**15

# During a shuffle sort, events take about ten times their Parquet size in memory.
_SPLIT_OPTION = "spark.sql.files.maxPartitionBytes"
_MOST_SPLIT_BYTES = 16 * 2**20


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def broadcast_budget(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes."""
    return _get_int_conf(df, BROADCAST_BYTES)


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes is within the session's broadcast threshold."""
    return size <= broadcast_budget(df)


def max_rows_per_task(df: DataFrame) -> int:
    """Return the session's skew threshold: the maximum rows of one key in a single task."""
    return _get_int_conf(df, BUSY_ROWS)


def shuffle_partition_count(df: DataFrame, rows: int) -> int:
    """Choose a shuffle partition count for ``rows`` events that avoids spills and idle cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(rows / _MOST_TASK_ROWS), min(cores, rows // _FEWEST_TASK_ROWS), 2
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can shuffle without spilling.

    A task that writes to hundreds of shuffle partitions sorts all its rows first. A smaller
    configured split size is left unchanged.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(spark.conf.get(_SPLIT_OPTION)) <= _MOST_SPLIT_BYTES:
        yield
        return
    original_value = spark.conf.get(_SPLIT_OPTION, None)
    spark.conf.set(_SPLIT_OPTION, _MOST_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SPLIT_OPTION)
        else:
            spark.conf.set(_SPLIT_OPTION, original_value)


def count_rows_by_key(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the events per key as ``busy_rows``."""
    return events.groupBy(*keys).agg(expr("count(*) AS busy_rows"))


class LookupTable:
    """A table with one row per key, prepared for joins with raw events.

    The table is checkpointed and its size estimated once. If it is within the broadcast threshold,
    it is broadcast to avoid shuffling the events.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        table = checkpoint(table)
        self.keys = list(keys)
        total_bytes = coalesce(F.sum(estimate_row_bytes(table)), lit(0))
        self.count, self.size = table.agg(count("*"), total_bytes).first()
        self.fits = fits_broadcast(table, self.size)
        self.table = broadcast(table) if self.fits else table

    def join(
        self, events: DataFrame, how: str = "inner", busy: LookupTable | None = None
    ) -> DataFrame:
        """Join events to this table, handling skewed keys.

        Above the broadcast threshold, both sides are shuffled and the most skewed keys are salted:
        their events get a salt from the input partition ID, and their lookup rows are replicated
        per salt. ``busy`` supplies ``busy_rows`` for those keys; if omitted, events are counted.
        """
        if self.fits:
            return events.join(self.table, self.keys, how)

        # Count by key hash to reduce shuffle size. A collision only salts one extra key.
        key_hash = xxhash64(*self.keys).alias("key_hash")
        row_counts = busy.table if busy else events.withColumn("busy_rows", lit(1))
        num_salts = f"least(ceil(sum(busy_rows) / {max_rows_per_task(events)}), {_MOST_LANES}) AS lanes"
        skewed_keys = (
            row_counts.groupBy(key_hash).agg(expr(num_salts)).filter("lanes > 1")
        )
        keys_to_salt = broadcast(
            checkpoint(skewed_keys.orderBy(desc("lanes")).limit(_MOST_SALTED_KEYS))
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_salt_counts = df.select("*", key_hash).join(
                keys_to_salt, "key_hash", "left"
            )
            return with_salt_counts.withColumn("salt", expr(salt_expr)).drop(
                "key_hash", "lanes"
            )

        left = add_salt(events, "spark_partition_id() % coalesce(lanes, 1)")
        right = add_salt(self.table, "explode(sequence(0, coalesce(lanes, 1) - 1))")
        return left.join(right, [*self.keys, "salt"], how).drop("salt")


def transform_with_skew_split(
    events: DataFrame, keys: Sequence[str], ordinary: Transform, busy: Transform
) -> DataFrame:
    """Apply separate transforms to non-skewed and skewed keys, then union the results.

    ``ordinary`` receives the non-skewed rows, already partitioned by ``keys``. ``busy`` receives
    groups too large for one task, without repartitioning and with their size as ``busy_rows``.
    """
    if "client_id" in keys and is_colocated(events):
        return ordinary(events)
    skewed_keys = LookupTable(
        count_rows_by_key(events, keys).filter(
            f"busy_rows > {max_rows_per_task(events)}"
        ),
        keys,
    )
    if not skewed_keys.size:
        return ordinary(events.repartition(*keys))
    non_skewed = skewed_keys.join(events, "left_anti", skewed_keys).repartition(*keys)
    return ordinary(non_skewed).unionByName(
        busy(skewed_keys.join(events, "inner", skewed_keys))
    )
