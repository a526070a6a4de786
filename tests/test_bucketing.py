"""Tests that bucketing by client preserves results and avoids shuffling non-skewed clients."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from propensa.jobs.bucketing import (
    bucketed_event_sequences,
    bucketed_feature_table,
    store_by_client,
)
from propensa.operators import skew
from propensa.operators.feature_table import model_free_table
from propensa.operators.skew import BUSY_ROWS
from propensa.plans import (
    features,
    features_sql,
    loading,
    loading_sql,
    sequences,
    sequences_sql,
)
from propensa.settings import DEFAULTS
from propensa.sources.bucketed import BucketedLayout, is_colocated
from propensa.sources.extracts import Extracts
from propensa.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows, get_physical_plan, run_duckdb_sql
from tests.deliveries import LARGE_SCALE_CONF


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    spark.conf.set(BUSY_ROWS, "200")
    try:
        return store_by_client(spark, awkward_dir, tmp_path_factory.mktemp("bucketed"))
    finally:
        spark.conf.unset(BUSY_ROWS)


def feature_table(spark, folder):
    return model_free_table(Extracts(spark, folder), DEFAULTS)


def shuffled_scans(plan):
    """Yield the FileScan lines of a physical plan string that have an Exchange ancestor."""
    ancestors = {}
    for line in plan.splitlines()[1:]:
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line and any(
            "Exchange" in node for node in ancestors.values()
        ):
            yield line


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.client_feature_table, features_sql.CLIENT_FEATURE_TABLE),
        (features.transaction_code_diversity, features_sql.TRANSACTION_CODE_DIVERSITY),
        (sequences.client_event_sequences, sequences_sql.CLIENT_EVENT_SEQUENCES),
        (sequences.event_type_transitions, sequences_sql.EVENT_TYPE_TRANSITIONS),
        (loading.input_quality_report, loading_sql.INPUT_QUALITY_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_results_match_on_bucketed_and_raw_tables(
    spark, set_conf, awkward_dir, stored, query, statement
):
    set_conf(LARGE_SCALE_CONF)
    result_df = query(spark, stored)
    assert not is_colocated(result_df)
    assert_same_rows(result_df, run_duckdb_sql(statement, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        feature_table,
        features.transaction_code_diversity,
        sequences.client_event_sequences,
        sequences.event_type_transitions,
    ],
)
def test_bucketed_scans_are_not_shuffled(spark, set_conf, stored, query):
    set_conf(LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(query(spark, stored))
    assert "trx/bucketed" in plan and "Bucketed: true" in plan
    shuffled = list(shuffled_scans(plan))
    assert shuffled and all(re.search(r"/busy\]", scan) for scan in shuffled)


def test_skewed_clients_are_stored_separately_and_buckets_are_sorted(spark, stored):
    skewed_extracts = replace(Extracts(spark, stored), shares=["busy"])
    assert {"1train1", "1test1"} <= {
        row.client_id for row in skewed_extracts.transactions.collect()
    }
    for path in Path(stored).glob("layout=0/trx/bucketed/*.parquet"):
        bucket_pdf = pq.read_table(
            path, columns=["client_id", "population", "event_time"]
        ).to_pandas()
        assert bucket_pdf.set_index(list(bucket_pdf)).index.is_monotonic_increasing
        assert (bucket_pdf.client_id.value_counts() <= 200).all()
    assert spark.catalog.listTables() == []


def test_bucketed_copy_is_reused_until_source_changes(
    spark, tiny_dir, empty_dir, tmp_path
):
    def count_layouts():
        return len(list(tmp_path.glob("by_client/layout=*")))

    expected = run_duckdb_sql(sequences_sql.CLIENT_EVENT_SEQUENCES, tiny_dir)
    assert_same_rows(bucketed_event_sequences(spark, tiny_dir, tmp_path), expected)
    store_by_client(spark, tiny_dir, tmp_path)
    assert count_layouts() == 1
    assert bucketed_feature_table(spark, empty_dir, tmp_path).isEmpty()
    assert count_layouts() == 2


def test_average_bucket_size_is_within_task_row_limit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    total_rows = sum(
        Extracts(spark, awkward_dir).raw(table_name).count()
        for table_name in RAW_SCHEMAS
    )
    max_task_rows = max(total_rows // (2 * spark.sparkContext.defaultParallelism), 1)
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", max_task_rows)
    layout = BucketedLayout.find(spark, store_by_client(spark, awkward_dir, tmp_path))
    assert total_rows / layout.buckets <= max_task_rows
