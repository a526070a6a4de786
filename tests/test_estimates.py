"""Tests that approximate aggregates match the exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from propensa.operators.sketches import (
    estimated_edges,
    estimated_top_values,
    field_cardinalities,
)
from propensa.plans import estimates
from propensa.plans.common_sql import CODE_LIST, DIALOGS, PINGS, TRANSACTIONS
from propensa.plans.encoding_sql import CODE_VALUE_COUNTS, SNAPSHOT_EVENTS
from tests.compare import run_duckdb_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_quantile_edges_are_within_rank_error(spark, folder):
    events = run_duckdb_sql(SNAPSHOT_EVENTS, folder)
    estimated = estimates.approx_quantile_edges(spark, folder).orderBy("k").toPandas()
    for field in ("amount", "till_dt"):
        values = np.sort(events[field].drop_null().to_numpy())
        field_pdf = estimated[estimated.field == field]
        assert list(field_pdf.k) == list(range(129))
        assert set(field_pdf.n) == {len(values)}
        assert field_pdf.edge.is_monotonic_increasing
        assert (field_pdf.edge.iat[0], field_pdf.edge.iat[-1]) == (
            values[0],
            values[-1],
        )
        target_ranks = field_pdf.k / 128 * len(values)
        tolerance = len(values) / 1000 + 1
        assert (
            np.searchsorted(values, field_pdf.edge, "left") <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, field_pdf.edge, "right") >= target_ranks - tolerance
        ).all()


def test_quantile_edges_stay_accurate_across_many_skewed_partitions(spark):
    df = spark.range(0, 3_000_000, numPartitions=300).where(
        "id < 1000000 OR id % 100 = 0"
    )
    edges = estimated_edges(df, ["id"], quantiles=128).orderBy("k").toPandas()
    values = np.concatenate([np.arange(10**6), np.arange(10**6, 3 * 10**6, 100)])
    assert set(edges.n) == {len(values)}
    assert (
        abs(np.searchsorted(values, edges.edge) / len(values) - edges.k / 128).max()
        < 0.0005
    )


def test_approx_top_values_match_most_frequent_values(spark, folder):
    exact = (
        run_duckdb_sql(CODE_VALUE_COUNTS, folder).to_pandas().query("train_count > 0")
    )
    estimated = (
        estimates.approx_top_code_values(spark, folder).orderBy("rank").toPandas()
    )
    assert estimated.field.nunique() == 4
    for field, field_pdf in estimated.groupby("field"):
        counts = exact[exact.field == field].set_index("value").train_count
        max_error = math.ceil(counts.sum() / 2000)
        assert set(field_pdf.n) == {counts.sum()}
        assert list(field_pdf["rank"]) == list(range(1, min(64, len(counts)) + 1))
        assert (
            abs(counts[field_pdf.value].to_numpy() - field_pdf.estimated_count)
            <= max_error
        ).all()
        assert not (
            counts.drop(field_pdf.value) > counts[field_pdf.value].min() + 2 * max_error
        ).any()


def test_returns_full_top_k_for_field_without_frequent_values(spark):
    df = spark.range(100_000).selectExpr(
        "int(id) AS flat", "int(id % 3) AS few", "int(NULL) AS none"
    )
    actual = estimated_top_values(df, df.columns, keep=5).orderBy("rank").collect()
    assert [row.value for row in actual if row.field == "few"] == [0, 1, 2]
    counts = [row.estimated_count for row in actual if row.field == "flat"]
    assert counts == pytest.approx([1] * 5, abs=50)
    assert len(actual) == 8


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    sql = f"""
        SELECT coalesce(population, 'all'), field, count(value), count(*) - count(value),
            count(DISTINCT value)
        FROM (
            FROM {TRANSACTIONS} UNPIVOT INCLUDE NULLS (value FOR field IN ({CODE_LIST}))
            UNION ALL BY NAME
            FROM {PINGS} UNPIVOT INCLUDE NULLS (value FOR field IN (geohash_4, geohash_5))
        )
        GROUP BY field, ROLLUP (population)
    """
    exact = sorted(zip(*run_duckdb_sql(sql, folder).to_pydict().values()))
    actual = sorted(
        map(tuple, estimates.approx_field_cardinality(spark, folder).collect())
    )
    assert actual == [(*row[:4], approx_count(row[4])) for row in exact]


def test_cardinalities_stay_accurate_far_beyond_sketch_size(spark):
    df = spark.range(2_000_000).selectExpr("'train' AS population", "id div 2 AS cell")
    result_df = field_cardinalities(df, ["cell"], ["train", "test"])
    counts = {row.population: row.distinct_estimate for row in result_df.collect()}
    assert counts == {
        "train": approx_count(10**6),
        "test": 0,
        "all": approx_count(10**6),
    }


def test_approx_monthly_reach_is_within_tolerance(spark, folder):
    sql = f"""
        WITH events AS (
            SELECT source, population, client_id, last_day(event_time) AS event_month FROM (
                SELECT 'trx' AS source, * FROM {TRANSACTIONS}
                UNION ALL BY NAME SELECT 'geo' AS source, * FROM {PINGS}
                UNION ALL BY NAME SELECT 'dial' AS source, * FROM {DIALOGS}
            )
        )
        SELECT source, population, months.event_month,
            count(*) FILTER (events.event_month = months.event_month),
            count(DISTINCT client_id) FILTER (events.event_month = months.event_month),
            count(DISTINCT client_id) FILTER (events.event_month <= months.event_month)
        FROM (SELECT DISTINCT * EXCLUDE (client_id) FROM events) AS months
        JOIN events USING (source, population)
        GROUP BY ALL
    """
    exact = sorted(zip(*run_duckdb_sql(sql, folder).to_pydict().values()))
    actual = sorted(map(tuple, estimates.approx_monthly_reach(spark, folder).collect()))
    assert actual == [
        (*row[:4], approx_count(row[4]), approx_count(row[5])) for row in exact
    ]


def test_empty_tables_give_empty_or_zero_estimates(spark, empty_dir):
    assert estimates.approx_quantile_edges(spark, empty_dir).isEmpty()
    assert estimates.approx_top_code_values(spark, empty_dir).isEmpty()
    assert estimates.approx_monthly_reach(spark, empty_dir).isEmpty()
    counts = [
        row[2:]
        for row in estimates.approx_field_cardinality(spark, empty_dir).collect()
    ]
    assert counts == [(0, 0, 0)] * 39
