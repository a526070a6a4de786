"""Tests that streams match their batch queries regardless of file arrival order and restarts."""

import os
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from propensa.columns import CLIENT_KEYS, TARGETS
from propensa.plans.sequences import client_event_sequences
from propensa.settings import DEFAULTS
from propensa.sources.versioned import AppendTable
from propensa.streaming import aggregates, dialogs, recent, tables_sql
from propensa.streaming.arrivals import FILES_PER_BATCH
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.deliveries import (
    LARGE_SCALE_CONF,
    FAST_SETTINGS,
    make_edge_case_tables,
    event,
    write_extracts,
)
from tests.effort import measured

EXACT_STREAMS = [
    aggregates.stream_geo_daily_counts,
    aggregates.stream_transaction_activity,
    aggregates.stream_amounts_by_type,
    aggregates.stream_monthly_first_cell,
    aggregates.stream_label_history,
    dialogs.stream_labelled_dialogs,
    recent.stream_recent_sequences,
]
LABEL_STREAMS = [aggregates.stream_label_history, dialogs.stream_labelled_dialogs]


def run_batches_with_restart(spark, stream, base_dir, **options):
    """Stream out-of-order rows in three files, simulating a crash before the second commit."""

    def write_batch(index):
        tables = {
            name: rows[index::3] for name, rows in make_edge_case_tables().items()
        }
        if stream not in LABEL_STREAMS:
            tables |= {
                name: rows
                for name, rows in make_edge_case_tables().items()
                if "target" in name
            }
        return write_extracts(base_dir / "in", tables, part=f"{index}.parquet")

    write_batch(0)
    stream(spark, write_batch(1), base_dir / "out", **options)

    (commits_dir,) = base_dir.glob("out/*_progress/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    input_dir = write_batch(2)
    for late_file in base_dir.glob("in/*/2.parquet"):
        os.utime(late_file, (10**9, 10**9))
    return stream(spark, input_dir, base_dir / "out", **options)


@pytest.mark.parametrize("stream", EXACT_STREAMS)
def test_stream_over_single_files_matches_batch_query(spark, small_dir, stream):
    query = getattr(tables_sql, stream.__name__.upper())
    assert_same_rows(stream(spark, small_dir), run_duckdb_sql(query, small_dir))


@pytest.mark.parametrize("stream", EXACT_STREAMS)
def test_stream_handles_empty_target_tables(spark, tmp_path, stream):
    events = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if "target" not in name
    }
    input_dir = write_extracts(tmp_path, events)
    query = getattr(tables_sql, stream.__name__.upper())
    assert_same_rows(stream(spark, input_dir), run_duckdb_sql(query, input_dir))


@pytest.mark.parametrize("stream", EXACT_STREAMS)
def test_late_files_and_replays_do_not_drop_or_duplicate_rows(
    spark, set_conf, awkward_dir, tmp_path, stream
):
    set_conf({FILES_PER_BATCH: 1})
    query = getattr(tables_sql, stream.__name__.upper())
    assert_same_rows(
        run_batches_with_restart(spark, stream, tmp_path),
        run_duckdb_sql(query, awkward_dir),
    )


def test_late_rows_merge_in_order_into_max_length_sequences(
    spark, set_conf, awkward_dir, tmp_path
):
    set_conf(LARGE_SCALE_CONF | {FILES_PER_BATCH: 1})
    settings = replace(DEFAULTS, sequence_length=5)
    streamed_df = run_batches_with_restart(
        spark, recent.stream_recent_sequences, tmp_path, settings=settings
    )
    assert_same_rows(streamed_df, client_event_sequences(spark, awkward_dir, settings))


def test_stream_rejects_mismatched_embedding_lengths(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", make_edge_case_tables(), part="0.parquet"
    )
    dialogs.stream_dialog_scoring(spark, input_dir, tmp_path / "out", FAST_SETTINGS)
    invalid_rows = [
        event("0a", "2022-05-01", embedding=[1.0] * length) for length in (6, 4)
    ]
    write_extracts(tmp_path / "in", {"dial_train": invalid_rows}, part="1.parquet")
    with pytest.raises(StreamingQueryException, match="must hold 5 numbers"):
        dialogs.stream_dialog_scoring(spark, input_dir, tmp_path / "out", FAST_SETTINGS)


def measure_incremental_batches(spark, process_batch, batches):
    """Populate the tables with the first batch, then yield metrics for each later batch."""
    process_batch(batches[0], 0)
    for batch_id, batch_df in enumerate(batches[1:], start=1):
        with measured(spark) as metrics:
            process_batch(batch_df, batch_id)
        yield metrics


def test_small_transaction_batch_has_bounded_io_on_large_table(
    spark, set_conf, tmp_path
):
    def make_batch(num_clients, hour):
        time_expr = f"make_timestamp_ntz(2022, 5, 1, {hour}, 0, 0) AS event_time"
        key_exprs = "string(id) AS client_id", "'train' AS population"
        df = spark.range(num_clients, numPartitions=1)
        return df.selectExpr(*key_exprs, time_expr, "1 AS event_type", "1D AS amount")

    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    batches = [make_batch(2000, 0), *(make_batch(2, hour) for hour in range(1, 21))]
    table = recent.sequence_table(spark, str(tmp_path), fan_in=3)
    process_batch = partial(
        recent.merge_recent, table, batches[0].select(CLIENT_KEYS), 5
    )
    batch_metrics = list(measure_incremental_batches(spark, process_batch, batches))
    assert (
        0 < max(metrics.files_opened(tmp_path.name) for metrics in batch_metrics) <= 32
    )
    # Some batches also compact the small directories written by earlier batches.
    rows_shuffled = sorted(metrics.rows_shuffled for metrics in batch_metrics)
    assert rows_shuffled[-4] < 100 and rows_shuffled[-1] < 300
    counts = table.read().groupBy("event_count").count().collect()
    assert sorted(counts) == [(1, 1998), (21, 2)]


def create_events_df(spark, num_clients, day=1):
    return spark.range(num_clients, numPartitions=4).selectExpr(
        "string(id) AS client_id",
        "'train' AS population",
        f"make_timestamp_ntz(2022, 5, {day}, 0, 0, 0) AS event_time",
        *("1 AS event_type", "1D AS amount", "4L AS geohash_4", "5L AS geohash_5"),
    )


def test_batch_scan_size_is_stable_when_sequence_table_grows_tenfold(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    num_updated, bytes_opened = 40, []
    for num_clients in (2000, 20_000):
        initial_df = create_events_df(spark, num_clients)
        path = f"{tmp_path}/{num_clients}"
        table = recent.sequence_table(spark, path, file_rows=25)
        recent.merge_recent(table, initial_df.select(CLIENT_KEYS), 5, initial_df, 0)
        with measured(spark) as metrics:
            recent.merge_recent(
                table,
                initial_df.select(CLIENT_KEYS),
                5,
                create_events_df(spark, num_updated, 2),
                1,
            )
        assert metrics.files_opened(f"{path}/version=0") <= num_updated
        bytes_opened.append(metrics.bytes_opened(path))
    assert 0 < bytes_opened[1] < 1.5 * bytes_opened[0]
    counts = table.read().groupBy("event_count").count().collect()
    assert sorted(counts) == [(1, num_clients - num_updated), (2, num_updated)]


def test_geo_batch_prunes_files_by_key_within_month(spark, set_conf, tmp_path):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    month_df = create_events_df(spark, 6000, day="int(1 + id % 30)")
    table = aggregates.daily_count_table(spark, str(tmp_path), file_rows=50)
    aggregates.add_pings(table, month_df.select(CLIENT_KEYS), month_df, 0)
    on_time_and_late_df = month_df.filter(
        "day(event_time) = 30 OR client_id IN ('1', '2', '3')"
    )
    with measured(spark) as metrics:
        aggregates.add_pings(
            table, month_df.select(CLIENT_KEYS), on_time_and_late_df, 1
        )
    assert 203 <= metrics.rows_read(f"{tmp_path}/version=0") <= 200 + 5 * 50
    assert sorted(table.read().groupBy("cnt").count().collect()) == [
        (1, 5797),
        (2, 203),
    ]


def test_daily_counts_do_not_use_state_store(spark, awkward_dir, tmp_path):
    aggregates.stream_geo_daily_counts(spark, awkward_dir, tmp_path)
    (checkpoint_dir,) = tmp_path.glob("*_progress")
    assert not (checkpoint_dir / "state").exists()


def test_small_geo_batch_reads_only_its_month(spark, set_conf, tmp_path):
    def make_batch(num_clients, month):
        time_expr = f"make_timestamp_ntz(2022, {month}, 1, 0, 0, 0) AS event_time"
        key_exprs = "string(id) AS client_id", "'train' AS population"
        df = spark.range(num_clients, numPartitions=1)
        return df.selectExpr(
            *key_exprs, time_expr, "4L AS geohash_4", "5L AS geohash_5"
        )

    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    batches = [make_batch(2000, 4), *[make_batch(2, 5)] * 5]
    table = aggregates.daily_count_table(spark, str(tmp_path), fan_in=3)
    process_batch = partial(aggregates.add_pings, table, batches[0].select(CLIENT_KEYS))
    batch_metrics = list(measure_incremental_batches(spark, process_batch, batches))
    assert 0 < max(metrics.rows_read(tmp_path.name) for metrics in batch_metrics) < 100
    assert sorted(table.read().groupBy("cnt").count().collect()) == [(1, 2000), (5, 2)]


def test_matched_dialogs_leave_pending_table_and_small_batches_have_bounded_io(
    spark, set_conf, tmp_path
):
    def make_df(start, end, month, *columns):
        key_exprs = (
            "string(id) AS client_id",
            f"last_day(make_date(2022, {month}, 1)) AS label_mon",
        )
        return spark.range(start, end, numPartitions=1).selectExpr(*key_exprs, *columns)

    def make_batch(dialog_args, label_args):
        time_expr = "TIMESTAMP_NTZ '2022-01-01' AS event_time"
        dialogs_df = make_df(*dialog_args, time_expr, "array(float(1)) AS embedding")
        labels_df = make_df(*label_args, *(f"1 AS {target}" for target in TARGETS))
        return dialogs_df.unionByName(labels_df, allowMissingColumns=True)

    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    path = str(tmp_path / "labelled")
    small_batches = [make_batch((n + 1, n + 2, 6), (n, n + 1, 6)) for n in range(20)]
    batches = [make_batch((0, 2000, 12), (0, 2000, 3)), *small_batches]
    process_batch = dialogs.make_dialog_batch_handler(spark, path)
    batch_metrics = list(measure_incremental_batches(spark, process_batch, batches))
    # Some batches also trigger compaction, after which the next ones open only a few files again.
    files_opened = [metrics.files_opened(tmp_path.name) for metrics in batch_metrics]
    assert 0 < files_opened[-1] <= 8 and max(files_opened) <= 32
    assert (
        max(
            metrics.rows_shuffled + metrics.rows_read(tmp_path.name)
            for metrics in batch_metrics
        )
        < 100
    )
    pending_df = (
        AppendTable(spark, f"{path}_waiting").read().filter("month(label_mon) = 6")
    )
    assert [row.client_id for row in pending_df.collect()] == ["20"]
    assert AppendTable(spark, path).read().count() == 19
