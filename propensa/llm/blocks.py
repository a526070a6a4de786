"""Corpus-wide lookups of per-word keys, batched by document block.

Shuffling one row per word would move many times more data than the text itself. Instead, documents
are partitioned into blocks and keys into buckets. Each block sends each bucket one request row with
an array of its distinct keys, and the bucket responds with an array of values in the same order.
Even a key found in every document reaches its bucket only once per block, so no word or passage
becomes a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from propensa.llm.arrays import flat, list_offsets, to_lists

BLOCK_BYTES = 6 * 2**20
REQUEST_SCHEMA = "block int, bucket int, keys array<long>"


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``block_bytes``, with as many key buckets."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        spark = docs.sparkSession
        # Add a per-row overhead, since even an empty text takes up space in its block.
        total_bytes = (
            docs.selectExpr("sum(coalesce(octet_length(text), 0) + 32L)").first()[0]
            or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        self._partitions = min(
            self.count, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        block = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._docs = docs.select("doc_id", "text", block.alias("block"))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, cogrouped with ``responses`` if provided."""
        docs = self._grouped(self._docs, "block")
        groups = (
            docs
            if responses is None
            else docs.cogroup(self._grouped(responses, "block"))
        )
        return groups.applyInArrow(func, schema)

    def buckets(self, requests: DataFrame) -> GroupedData:
        """Group the rows produced by :func:`build_requests` by bucket."""
        return self._grouped(requests, "bucket")

    def buckets_of(self, df: DataFrame, key_col: str) -> GroupedData:
        """Group rows into buckets by ``key_col``, using the same mapping as :func:`build_requests`."""
        bucket = expr(
            f"int(shiftright(shiftrightunsigned({key_col}, 32) * {self.count}, 32))"
        )
        return self.buckets(df.withColumn("bucket", bucket))

    def _grouped(self, df: DataFrame, key_col: str) -> GroupedData:
        # Re-alias the columns so that a DataFrame can be cogrouped with one derived from it.
        return (
            df.repartitionById(self._partitions, key_col)
            .toDF(*df.columns)
            .groupBy(key_col)
        )


def build_requests(
    buckets: int,
    block: int,
    keys: np.ndarray,
    pack: Callable = to_lists,
    **extra_cols: np.ndarray,
) -> pa.Table:
    """Build one row per bucket with its slice of the sorted unsigned ``keys`` and extra columns."""
    bucket_ids = ((keys >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    arrays = {"keys": keys.view(np.int64), **extra_cols}
    return pa.table(
        {"block": np.full(len(starts), block, np.int32), "bucket": bucket_ids[starts]}
        | {name: pack(values, offsets) for name, values in arrays.items()}
    )


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build a bucket's response row for each requesting block, with one value per key."""
    value_lists = to_lists(values, list_offsets(requests["keys"]))
    return requests.select(["block", "bucket"]).append_column("answers", value_lists)


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Return a block's response values in the order of its requested keys."""
    return flat(responses.sort_by("bucket")["answers"])
