"""Per-client event sequences: arrays of the latest events, token counts and transitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lag,
    lit,
    reverse,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from propensa.columns import CLIENT_KEYS
from propensa.functions.calendar import (
    epoch_seconds,
    event_date,
    month_end,
    seconds_between,
)
from propensa.operators.categories import field_name
from propensa.operators.ordering import with_range_slices
from propensa.operators.skew import (
    LookupTable,
    Transform,
    transform_with_skew_split,
    count_rows_by_key,
    small_splits,
    shuffle_partition_count,
    max_rows_per_task,
)
from propensa.sources.bucketed import checkpoint_bucketed, is_colocated
from propensa.sources.workspace import checkpoint

RAW_SEQUENCE_FIELDS = ["event_type", "amount"]


def latest_events_sorted(events: Column, limit: int) -> Column:
    """Sort an array in ascending order, nulls first, and return its last ``limit`` elements."""
    return reverse(F.slice(sort_array(events, asc=False), 1, limit))


def map_adjacent_pairs(
    array_col: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent elements in a non-empty array."""
    num_pairs = array_size(array_col) - 1
    return zip_with(
        F.slice(array_col, 1, num_pairs), F.slice(array_col, 2, num_pairs), func
    )


class ClientPartitioner:
    """Skew-aware partitioner for collecting each client's latest ``limit`` events.

    Events are counted once, and the per-client counts are stored in ``sizes``. A skewed client's
    n rows are salted into sqrt(n / limit) shards, keyed by ``lane``, so no task collects more than
    about sqrt(n * limit) of them. Other clients have one shard. The partition count scales with
    the input, which keeps task size bounded.
    """

    def __init__(self, events: DataFrame, limit: int) -> None:
        self.limit = limit
        self.sizes = checkpoint(count_rows_by_key(events, CLIENT_KEYS))
        skewed_clients = self.sizes.filter(f"busy_rows > {max_rows_per_task(events)}")
        num_shards = expr(f"ceil(sqrt(busy_rows / {limit}))")
        self.busy = LookupTable(
            skewed_clients.withColumn("lane_count", num_shards), CLIENT_KEYS
        )
        self._tasks = shuffle_partition_count(
            events, self.sizes.agg(F.sum("busy_rows")).first()[0] or 0
        )

    def deal(self, events: DataFrame) -> DataFrame:
        """Repartition events by the shard key ``lane``, ready for :meth:`collect`."""
        return self._with_lane(events, seed=0).repartition(self._tasks, "lane")

    def join(self, events: DataFrame, clients: LookupTable) -> DataFrame:
        """Repartition events by ``lane`` and join a lookup table with one row per client.

        The long client keys are dropped to reduce shuffle size, then restored by the join.
        """
        seed = self._separating_seed(clients.table)
        lookup = self._per_lane(clients.table, seed).drop("busy_rows", "lane_number")
        pruned = self._with_lane(events, seed).drop(*CLIENT_KEYS)
        sharded = pruned.repartition(self._join_tasks(clients), "lane")
        return sharded.join(
            lookup.hint("broadcast" if clients.fits else "shuffle_hash"), "lane"
        )

    def gather(
        self, events: DataFrame, clients: LookupTable, transform: Transform
    ) -> DataFrame:
        """Run :meth:`join`, apply ``transform`` and checkpoint the result bucketed by ``lane``.

        The result can be read or collected repeatedly without reshuffling the events.
        """
        joined = transform(self.join(events, clients))
        with small_splits(events.sparkSession):
            return checkpoint_bucketed(joined, "lane", self._join_tasks(clients))

    def collect(
        self,
        sharded: DataFrame,
        keys: Sequence[str],
        fields: Sequence[str],
        gathered: bool = False,
    ) -> DataFrame:
        """Collect the latest ``events`` per key, ordered by time and then by ``fields``.

        ``keys`` must include the client; ``event_count`` is only reliable when grouping by client
        alone. Set ``gathered`` for the output of :meth:`gather` or :meth:`join`: the input is then
        scanned twice, and only the shards of skewed clients are reshuffled for merging.
        """

        def collect_per_shard(events: DataFrame) -> DataFrame:
            shards = events.withColumn("event", _event_struct(fields)).groupBy(
                "lane", *keys
            )
            return shards.agg(
                expr("coalesce(max(busy_rows), count(*)) AS event_count"),
                latest_events_sorted(collect_list("event"), self.limit).alias("events"),
            ).drop("lane")

        if not self.busy.size:
            return collect_per_shard(sharded)
        partials = collect_per_shard(
            sharded.filter("busy_rows IS NOT NULL") if gathered else sharded
        )
        merged = partials.groupBy(*keys).agg(
            expr("max(event_count) AS event_count"),
            latest_events_sorted(flatten(collect_list("events")), self.limit).alias(
                "events"
            ),
        )
        return (
            collect_per_shard(sharded.filter("busy_rows IS NULL")).unionByName(merged)
            if gathered
            else merged
        )

    def _join_tasks(self, clients: LookupTable) -> int:
        # With fewer partitions than this, a shuffle join would repartition the events again.
        min_partitions = int(
            self.sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self._tasks if clients.fits else max(self._tasks, min_partitions)

    def _with_lane(self, events: DataFrame, seed: int) -> DataFrame:
        # Include the input partition ID in the hash so even duplicate rows spread across shards.
        salt = expr(
            "pmod(xxhash64(event_time, spark_partition_id()), coalesce(lane_count, 1))"
        )
        with_counts = self.busy.join(events, "left", self.busy)
        return with_counts.withColumn("lane", _lane(salt, seed)).drop("lane_count")

    def _per_lane(self, clients: DataFrame, seed: int) -> DataFrame:
        """Replicate each client's row once per shard."""
        return (
            clients.join(self.busy.table, CLIENT_KEYS, "left")
            .withColumn(
                "lane_number",
                expr("explode(sequence(0L, coalesce(lane_count, 1) - 1))"),
            )
            .withColumn("lane", _lane(col("lane_number"), seed))
            .drop("lane_count")
        )

    def _separating_seed(self, clients: DataFrame) -> int:
        """Find the first seed with no shard key collisions across the events and ``clients``."""
        all_clients = self.sizes.select(CLIENT_KEYS).union(clients.select(CLIENT_KEYS))

        def is_collision_free(seed: int) -> bool:
            shards = self._per_lane(all_clients, seed).repartition("lane").distinct()
            return shards.groupBy("lane").count().filter("count > 1").isEmpty()

        return next(filter(is_collision_free, count()))


def _lane(number: Column, seed: int) -> Column:
    return xxhash64(lit(seed), *CLIENT_KEYS, number)


def _event_struct(fields: Sequence[str]) -> Column:
    return struct("event_time", *fields, epoch_seconds("event_time").alias("second"))


def aligned_arrays(fields: Sequence[str]) -> list[Column]:
    """Split ``events`` into parallel arrays: event times in Unix seconds, then one per field."""
    arrays = [expr(f"events.{field} AS {field}") for field in fields]
    return [expr("events.second AS event_time"), *arrays]


def recent_transactions(transactions: DataFrame, limit: int) -> DataFrame:
    """Collect each client's latest raw transactions as ``events``, with a total ``event_count``."""
    if is_colocated(transactions):
        events = latest_events_sorted(
            collect_list(_event_struct(RAW_SEQUENCE_FIELDS)), limit
        ).alias("events")
        return transactions.groupBy(CLIENT_KEYS).agg(
            expr("count(*) AS event_count"), events
        )
    partitioner = ClientPartitioner(transactions, limit)
    return partitioner.collect(
        partitioner.deal(transactions), CLIENT_KEYS, RAW_SEQUENCE_FIELDS
    )


def token_counts(sequences: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each code's count, share and events since last occurrence, per sequence and field.

    Codes are never null. Counting uses array functions within each row, which avoids a shuffle.
    """
    reversed_arrays = ", ".join(f"reverse({field})" for field in fields)
    return (
        sequences.selectExpr(
            "id",
            "array_size(event_time) AS length",
            f"posexplode(array({reversed_arrays})) AS (pos, codes)",
        )
        .withColumn("code", explode(array_distinct("codes")))
        .withColumn(
            "token_count", expr("bigint(size(codes) - size(array_remove(codes, code)))")
        )
        .withColumn("share", expr("token_count / length"))
        .withColumn("events_since", expr("int(array_position(codes, code) - 1)"))
        .select(
            "id", field_name(fields), "code", "token_count", "share", "events_since"
        )
    )


def type_transitions(transactions: DataFrame) -> DataFrame:
    """Compute the count and mean time gap of each transaction type transition, per client."""
    return transform_with_skew_split(
        transactions.filter("event_type IS NOT NULL"),
        CLIENT_KEYS,
        ordinary=lambda events: _aggregate_transitions(
            _to_transitions(_with_previous_event(events, CLIENT_KEYS))
        ),
        busy=lambda events: _aggregate_transitions(_skewed_transitions(events)),
    )


def _skewed_transitions(events: DataFrame) -> DataFrame:
    """Build transitions for clients whose history is too large for one task.

    Events are deduplicated first, with duplicates counted as self-transitions. The remaining rows
    are range-partitioned and paired within each slice. Transitions across slice boundaries come
    from the first and last row of each slice.
    """
    order_cols = [*CLIENT_KEYS, "event_time", "event_type"]
    sliced = with_range_slices(
        events.groupBy(order_cols).agg(expr("count(*) AS copies")), order_cols
    )
    duplicate_pairs = sliced.filter("copies > 1").selectExpr(
        *CLIENT_KEYS,
        "event_type AS from_type",
        "event_type AS to_type",
        "copies - 1 AS n",
        "0D AS gap",
    )
    within_slices = _with_previous_event(sliced, [*CLIENT_KEYS, "slice"])

    boundaries = sliced.groupBy(*CLIENT_KEYS, "slice").agg(
        expr("min(struct(event_time, event_type)) AS head"),
        expr("max(struct(event_time, event_type)) AS tail"),
    )
    previous_tail = lag("tail").over(Window.partitionBy(CLIENT_KEYS).orderBy("slice"))
    across_slices = boundaries.select(
        *CLIENT_KEYS, "head.*", previous_tail.alias("previous")
    )
    return duplicate_pairs.unionByName(_to_transitions(within_slices)).unionByName(
        _to_transitions(across_slices)
    )


def _with_previous_event(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("event_time", "event_type")
    return events.withColumn(
        "previous", lag(struct("event_time", "event_type")).over(window)
    )


def _to_transitions(lagged_events: DataFrame) -> DataFrame:
    return (
        lagged_events.filter("previous IS NOT NULL")
        .withColumn("gap", seconds_between("previous.event_time", "event_time"))
        .selectExpr(
            *CLIENT_KEYS,
            "previous.event_type AS from_type",
            "event_type AS to_type",
            "1L AS n",
            "gap",
        )
    )


def _aggregate_transitions(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*CLIENT_KEYS, "from_type", "to_type").agg(
        expr("sum(n) AS pair_count"), expr("sum(gap) / sum(n) AS mean_gap_seconds")
    )
