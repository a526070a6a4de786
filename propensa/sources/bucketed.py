"""Extracts bucketed by client, so that downstream jobs can avoid shuffling events.

All tables use the same bucket count and are sorted by client and time within each bucket. One task
processes each bucket, so skewed clients are stored separately in regular-sized files. The split is
the same in every table, so each part ("bucketed" or "busy") holds all the data for its clients.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from propensa.sources.files import (
    read_completion_fingerprint,
    mark_finished,
    qualify_path,
    list_partition_values,
)
from propensa.sources.schemas import RAW_SCHEMAS
from propensa.sources.workspace import new_checkpoint_path

TablePart = Literal["bucketed", "busy"]
TABLE_PARTS: tuple[TablePart, ...] = ("bucketed", "busy")

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_COLOCATED = "gathered"


@dataclass(frozen=True)
class BucketedLayout:
    """A bucketed copy of the extracts: its directory, bucket count and ``source`` fingerprint."""

    folder: str
    buckets: int
    source: str

    @classmethod
    def find(cls, spark: SparkSession, base_dir: str) -> BucketedLayout | None:
        """Return the latest completed layout, or None if there is none, as with raw tables."""
        for layout_id in sorted(
            map(int, list_partition_values(spark, base_dir, "layout")), reverse=True
        ):
            if metadata := read_completion_fingerprint(
                spark, folder := f"{base_dir}/layout={layout_id}"
            ):
                return cls(folder, *json.loads(metadata))
        return None

    @classmethod
    def begin(
        cls, spark: SparkSession, base_dir: str, num_buckets: int, source: str
    ) -> BucketedLayout:
        """Start a new layout alongside existing ones. Readers see it only after :meth:`finish`."""
        layout_id = (
            max(map(int, list_partition_values(spark, base_dir, "layout")), default=-1)
            + 1
        )
        return cls(f"{base_dir}/layout={layout_id}", num_buckets, source)

    def write(self, kind: str, regular_df: DataFrame, skewed_df: DataFrame) -> None:
        # Use one task per bucket so that each bucket is written as a single sorted file.
        repartitioned_df = regular_df.repartition(self.buckets, "client_id")
        _write_buckets(
            repartitioned_df,
            self._path(kind, "bucketed"),
            _sort_columns(kind),
            self.buckets,
        )
        skewed_df.write.parquet(self._path(kind, "busy"))

    def finish(self, spark: SparkSession) -> None:
        mark_finished(spark, self.folder, json.dumps([self.buckets, self.source]))

    def read(self, spark: SparkSession, kind: str, part: TablePart) -> DataFrame:
        """Read one part of a table, including its ``population`` column."""
        schema_ddl = f"population string, {RAW_SCHEMAS[kind].toDDL()}"
        if part == "busy":
            return spark.read.schema(schema_ddl).parquet(self._path(kind, part))
        return _read_buckets(
            spark, self._path(kind, part), schema_ddl, _sort_columns(kind), self.buckets
        )

    def _path(self, kind: str, part: TablePart) -> str:
        return f"{self.folder}/{kind}/{part}"


def checkpoint_bucketed(
    repartitioned_df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Checkpoint rows partitioned by ``key`` so that readers can group by it without a shuffle."""
    spark = repartitioned_df.sparkSession
    num_buckets = min(num_partitions, MAX_BUCKETS)
    path = new_checkpoint_path(spark)
    _write_buckets(repartitioned_df, path, [key], num_buckets, compression="zstd")
    return _read_buckets(
        spark, path, repartitioned_df.schema.toNullable().toDDL(), [key], num_buckets
    )


def _write_buckets(
    df: DataFrame, path: str, sort_cols: list[str], num_buckets: int, **options: str
) -> None:
    """Write Parquet bucketed by the first of ``sort_cols`` and sorted by all of them."""
    spark = df.sparkSession
    table_name = _temp_table_name()
    writer = (
        df.write.format("parquet").bucketBy(num_buckets, sort_cols[0]).sortBy(sort_cols)
    )
    writer.saveAsTable(table_name, path=qualify_path(spark, path), **options)
    spark.sql(f"DROP TABLE {table_name}")


def _read_buckets(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    sort_cols: list[str],
    num_buckets: int,
) -> DataFrame:
    table_name = _temp_table_name()
    # Spark gets bucket metadata only from the catalog. Dropping an external table keeps its files.
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
        f" CLUSTERED BY ({sort_cols[0]}) SORTED BY ({', '.join(sort_cols)})"
        f" INTO {num_buckets} BUCKETS LOCATION {qualify_path(spark, path)!r}"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_colocated_flag(df: DataFrame, colocated: bool) -> DataFrame:
    """Flag for operators whether each client's rows are colocated in, and fit in, one partition."""
    return df.withMetadata("client_id", {_COLOCATED: True} if colocated else {})


def is_colocated(df: DataFrame) -> bool:
    return "client_id" in df.columns and _COLOCATED in df.schema["client_id"].metadata


def _sort_columns(kind: str) -> list[str]:
    return ["client_id", "population", "mon" if kind == "target" else "event_time"]


def _temp_table_name() -> str:
    return f"propensa_{uuid.uuid4().hex}"
