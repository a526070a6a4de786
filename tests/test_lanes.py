"""Tests that building sequences shuffles events once and keeps task sizes bounded."""

import pytest
from pyspark.sql.functions import col, count, count_if

from propensa.columns import CLIENT_KEYS
from propensa.operators import sequences, skew
from propensa.operators.sequences import ClientPartitioner, recent_transactions
from propensa.operators.skew import BROADCAST_BYTES, BUSY_ROWS, LookupTable
from tests.deliveries import LARGE_SCALE_CONF
from tests.effort import measured

ROWS = 6000


@pytest.fixture
def log(spark, set_conf):
    """Return a skewed event log with one event per day and every third event assigned to client 0."""
    set_conf(LARGE_SCALE_CONF | {BUSY_ROWS: 500})
    return spark.range(0, ROWS, numPartitions=2).selectExpr(
        "'train' AS population",
        "string(if(id % 3 = 0, 0, id % 20)) AS client_id",
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2000-01-01') AS event_time",
        "int(if(id % 3 = 0, 0, id % 20)) AS event_type",
        "double(id) AS amount",
    )


def test_counting_events_does_not_shuffle_daily_counts(spark, log):
    with measured(spark) as metrics:
        recent_rows = recent_transactions(log, 50).collect()
    assert sum(row.event_count for row in recent_rows) == ROWS
    # With broadcasts disabled, events are also shuffled for the join with the hot client keys.
    assert metrics.rows_shuffled < 2.1 * ROWS


def test_prepartitioned_events_are_collected_without_extra_shuffle(
    spark, log, set_conf, monkeypatch
):
    set_conf({BROADCAST_BYTES: 200})
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 500)
    partitioner = ClientPartitioner(log, 50)
    clients = LookupTable(log.select(CLIENT_KEYS).distinct(), CLIENT_KEYS)
    with measured(spark) as metrics:
        partitioned_df = partitioner.gather(log, clients, lambda events: events)
        sequence_rows = partitioner.collect(
            partitioned_df, CLIENT_KEYS, ["amount"], gathered=True
        ).collect()
    assert not clients.fits
    assert metrics.rows_shuffled < 1.05 * ROWS
    assert partitioned_df.groupBy("lane").count().rdd.getNumPartitions() == ROWS / 500
    (hot_client_row,) = (row for row in sequence_rows if row.client_id == "0")
    latest_amounts = [n for n in range(ROWS) if n % 3 == 0 or n % 20 == 0][-50:]
    assert [event.amount for event in hot_client_row.events] == latest_amounts
    assert len(sequence_rows) == 20


def test_partition_key_hash_collisions_do_not_mix_clients(log, monkeypatch):
    def colliding_hash(number, seed, original=sequences._lane):
        return original(number, seed) if seed else original(number, seed) % 4

    monkeypatch.setattr(sequences, "_lane", colliding_hash)
    included_df = log.filter("client_id <> '7'")
    clients = LookupTable(included_df.select(CLIENT_KEYS).distinct(), CLIENT_KEYS)
    partitioned_df = ClientPartitioner(log, 50).gather(
        log, clients, lambda events: events
    )
    correct_client_count = count_if(
        col("client_id") == col("event_type").cast("string")
    )
    assert (
        tuple(partitioned_df.agg(count("*"), correct_client_count).first())
        == (included_df.count(),) * 2
    )
