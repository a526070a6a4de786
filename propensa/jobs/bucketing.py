"""Bucket the raw tables by client once to reduce shuffles in downstream jobs."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators.skew import (
    LookupTable,
    count_rows_by_key,
    small_splits,
    shuffle_partition_count,
    max_rows_per_task,
)
from propensa.plans.features import client_feature_table
from propensa.plans.sequences import client_event_sequences
from propensa.session import run_concurrently
from propensa.settings import DEFAULTS, Settings
from propensa.sources.bucketed import MAX_BUCKETS, BucketedLayout
from propensa.sources.extracts import Extracts
from propensa.sources.schemas import RAW_SCHEMAS
from propensa.sources.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)


def store_by_client(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write a sorted copy of the raw tables, bucketed by client, for use as batch job input.

    Returns the directory of the copy. All rows are preserved, including those of unlisted clients.
    The write is skipped if the source files are unchanged; a stale copy stays readable until the
    new one is committed.
    """
    extracts = Extracts(spark, input_dir)
    bucketed_dir = f"{output_dir}/by_client"
    fingerprint = extracts.fingerprint(*RAW_SCHEMAS)
    existing = BucketedLayout.find(spark, bucketed_dir)
    if existing and existing.source == fingerprint:
        log.info("the copy by client is up to date")
        return bucketed_dir

    tables = {name: extracts.raw(name) for name in RAW_SCHEMAS}
    client_ids = reduce(
        DataFrame.union, (df.select("client_id") for df in tables.values())
    )
    row_counts = checkpoint(count_rows_by_key(client_ids, ["client_id"]))
    max_rows = max_rows_per_task(client_ids)
    hot_keys = LookupTable(row_counts.filter(f"busy_rows > {max_rows}"), ["client_id"])
    num_unskewed_rows = (
        row_counts.filter(f"busy_rows <= {max_rows}").agg(F.sum("busy_rows")).first()[0]
        or 0
    )
    # Each bucket is read and sorted by a single task.
    num_buckets = max(
        shuffle_partition_count(client_ids, num_unskewed_rows),
        spark.sparkContext.defaultParallelism,
    )
    layout = BucketedLayout.begin(
        spark, bucketed_dir, min(num_buckets, MAX_BUCKETS), fingerprint
    )

    def write_table(name: str) -> None:
        split_dfs = (
            hot_keys.join(tables[name], how, hot_keys)
            for how in ("left_anti", "left_semi")
        )
        layout.write(name, *split_dfs)

    with small_splits(spark):
        run_concurrently(spark, *(partial(write_table, name) for name in tables))
    layout.finish(spark)
    return bucketed_dir


def bucketed_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bucket the input by client if needed, then build the feature table from the buckets."""
    base_dir = resolve_output_dir(spark, output_dir)
    return client_feature_table(
        spark, store_by_client(spark, input_dir, base_dir), base_dir, settings
    )


def bucketed_event_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bucket the input by client if needed, then build sequences of the latest events."""
    bucketed_dir = store_by_client(
        spark, input_dir, resolve_output_dir(spark, output_dir)
    )
    return client_event_sequences(spark, bucketed_dir, settings)
