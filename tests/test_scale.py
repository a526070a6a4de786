"""Tests that query plans scale to large inputs with heavily skewed client keys."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from propensa.columns import CLIENT_KEYS
from propensa.operators.feature_table import model_free_table
from propensa.operators.ordering import (
    rank_rows,
    with_range_slices,
    with_preceding_sums,
)
from propensa.operators.sequences import recent_transactions, type_transitions
from propensa.operators.skew import BROADCAST_BYTES, BUSY_ROWS, LookupTable
from propensa.plans import evaluation, features, sequences, snapshots
from propensa.settings import DEFAULTS
from propensa.sources.extracts import Extracts
from propensa.sources.tables import create_literal_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.deliveries import LARGE_SCALE_CONF
from tests.effort import measured

TRANSACTION_SCHEMA = (
    "population string, client_id string, event_time timestamp_ntz, event_type int"
)


@pytest.fixture
def lopsided(spark):
    """Return 60,000 skewed events, with every third event assigned to client 0."""
    client_expr = "string(if(id % 3 = 0, 0, id % 1000)) AS client_id"
    return spark.range(0, 60_000, numPartitions=24).selectExpr(
        client_expr, "md5(string(id)) AS payload"
    )


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(("budget", "broadcast"), [(20_000, True), (18_000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    set_conf, lopsided, budget, broadcast
):
    set_conf(LARGE_SCALE_CONF | {BROADCAST_BYTES: budget})
    plan = get_physical_plan(
        LookupTable(lopsided.select("client_id").distinct(), ["client_id"]).join(
            lopsided
        )
    )
    assert ("BroadcastHashJoin [client_id" in plan) == broadcast
    assert ("SortMergeJoin [client_id" in plan) != broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_distributes_hot_key_and_matches_regular_join(
    set_conf, lopsided, how
):
    set_conf(
        LARGE_SCALE_CONF
        | {BUSY_ROWS: 500, "spark.sql.adaptive.skewJoin.enabled": "false"}
    )
    clients_df = lopsided.where("client_id <> '7'").groupBy("client_id").count()
    joined_df = LookupTable(clients_df, ["client_id"]).join(lopsided, how)
    assert max_partition_rows(joined_df) < 60_000 / 4
    assert_same_rows(joined_df, lopsided.join(clients_df, "client_id", how))


def test_ranking_distributes_skewed_group_across_partitions(set_conf, lopsided):
    set_conf(LARGE_SCALE_CONF)
    df = lopsided.selectExpr("client_id = '0' AS busy", "payload")
    assert (
        max_partition_rows(with_range_slices(df, ["busy", "payload"]))
        < 60_000 / 8 * 1.5
    )

    ranked_pdf = (
        rank_rows(df, ["busy"], [desc("payload")], "place").toArrow().to_pandas()
    )
    groups = ranked_pdf.groupby("busy")["payload"]
    assert (ranked_pdf["place"] == groups.rank(ascending=False)).all()
    assert (ranked_pdf["group_rows"] == groups.transform("size")).all()


def test_prefix_sums_span_slices_for_large_small_and_null_groups(set_conf, lopsided):
    set_conf(LARGE_SCALE_CONF)
    group_expr = (
        "if(client_id = '0', NULL, if(client_id < '4', client_id, 'many')) AS owner"
    )
    df = lopsided.selectExpr(group_expr, "if(client_id = '0', 'a', payload) AS payload")
    sum_exprs = {"place": "1", "total": "nullif(ascii(payload), 48)"}
    summed_df = with_preceding_sums(df, ["owner"], ["payload"], sum_exprs)
    assert max_partition_rows(summed_df) < 60_000 / 2

    result_pdf = (
        summed_df.toArrow().to_pandas().fillna("none").sort_values(["payload", "place"])
    )
    values = result_pdf["payload"].map(lambda text: ord(text[0])).replace(48, 0)
    assert (result_pdf["place"] == result_pdf.groupby("owner").cumcount()).all()
    assert (
        result_pdf["total"] == values.groupby(result_pdf["owner"]).cumsum() - values
    ).all()


@pytest.mark.parametrize("limit", [1, 7, 60])
def test_recent_transactions_keeps_latest_events_for_hot_keys(
    spark, set_conf, awkward_dir, limit
):
    set_conf(LARGE_SCALE_CONF)
    transactions_df = Extracts(spark, awkward_dir).transactions
    histories = {}
    for row in transactions_df.select(
        *CLIENT_KEYS, "event_time", "event_type", "amount"
    ).collect():
        histories.setdefault(row[:2], []).append(row[2:])

    recent_rows = recent_transactions(transactions_df, limit).collect()
    assert len(recent_rows) == len(histories)
    for row in recent_rows:
        history = sorted(
            histories[row[:2]], key=lambda e: [(v is not None, v or 0) for v in e]
        )
        assert [event[:3] for event in row.events] == history[-limit:]
        assert row.event_count == len(history)


def test_counts_all_transitions_between_duplicate_events(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    noon = datetime(2022, 5, 1, 12)
    rows = [("train", "0a", noon, 2)] * 500 + [
        ("train", "0a", noon - timedelta(seconds=1.5), 9)
    ]
    transitions = (
        type_transitions(create_literal_df(spark, rows, TRANSACTION_SCHEMA))
        .drop(*CLIENT_KEYS)
        .collect()
    )
    assert sorted(map(tuple, transitions)) == [(2, 2, 499, 0.0), (9, 2, 1, 1.5)]


@pytest.mark.parametrize(
    "query",
    [
        snapshots.snapshot_audit,
        snapshots.source_coverage,
        features.monthly_snapshot_backfill,
        features.transaction_code_diversity,
        sequences.sequence_token_counts,
        sequences.event_type_transitions,
        evaluation.feature_auc_screen,
        evaluation.monthly_multilabel_auc,
    ],
)
def test_relational_plans_stay_parallel_and_in_the_jvm(
    spark, set_conf, tiny_dir, query
):
    set_conf(LARGE_SCALE_CONF)
    plan = get_physical_plan(query(spark, tiny_dir))
    for forbidden_operator in (
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "Arrow",
    ):
        assert forbidden_operator not in plan


def test_wide_feature_blocks_are_joined_without_extra_shuffle(
    spark, set_conf, tiny_dir
):
    set_conf(LARGE_SCALE_CONF)
    plan = get_physical_plan(model_free_table(Extracts(spark, tiny_dir), DEFAULTS))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffles
    assert not any("cutoff" in shuffle for shuffle in shuffles)


def test_extra_cutoffs_and_event_types_add_no_scans_or_shuffles(
    spark, set_conf, tiny_dir
):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    cutoffs = tuple(date(2022, month, 1) - timedelta(days=1) for month in range(3, 13))
    expanded_settings = replace(DEFAULTS, cutoffs=cutoffs, event_types=tuple(range(20)))
    default_plan, expanded_plan = (
        get_physical_plan(features.transaction_type_features(spark, tiny_dir, settings))
        for settings in (DEFAULTS, expanded_settings)
    )
    assert (
        default_plan.count("trx_train.parquet")
        == expanded_plan.count("trx_train.parquet")
        == 1
    )
    assert default_plan.count("Exchange") == expanded_plan.count("Exchange")
    assert "LessThan(event_time,2023-01-01T00:00)" in default_plan
    assert "src_type" not in default_plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [(sequences.client_event_sequences, 2), (sequences.sequence_sample, 4)],
)
def test_sequence_queries_stay_within_transaction_scan_limit(
    spark, set_conf, tiny_dir, query, scans
):
    set_conf(LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": 1000})
    with measured(spark) as metrics:
        query(spark, tiny_dir).write.format("noop").mode("overwrite").save()
    num_rows = spark.read.parquet(f"{tiny_dir}/trx_train.parquet").count()
    assert num_rows <= metrics.rows_read("trx_train") <= scans * num_rows
