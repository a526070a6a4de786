"""A keyed table that supports point lookups without a full scan.

Rows are sorted by an integer derived from their key and split into files with a fixed row limit.
Each directory has a min/max index of its files. As the table grows, the file count increases and
the ranges narrow, while file size stays bounded. A lookup reads about one file per key and
directory regardless of table size, and size-tiered compaction keeps the directory count low.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from propensa.operators.skew import LookupTable
from propensa.sources.files import read_text, write_text
from propensa.sources.versioned import KeyedTable, PartsByPartition
from propensa.sources.workspace import checkpoint

_INDEX_FILE = "_ranges.json"


class SortedTable(KeyedTable):
    """A keyed table sorted by ``order``, a SQL expression over the key columns.

    The expression must return a non-null integer of at most 52 bits. Keys that are updated together
    should sort close together; otherwise a hash of the keys is sufficient.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: str,
        file_rows: int,
        fan_in: int = 8,
        retain: int | None = None,
    ) -> None:
        super().__init__(spark, folder, keys, fan_in=fan_in, retain=retain)
        self.order, self.file_rows = order, file_rows

    def look_up(self, keys_df: DataFrame, before: float = inf) -> DataFrame:
        """Return the rows for the given distinct keys as of the latest version below ``before``."""
        lookup = LookupTable(keys_df.select(self.keys), self.keys)
        manifest, parts = self._chosen(before, None)
        ranges = [
            (f"{folder}/{file_name}", low, high + 1)
            for folder, _ in parts[""]
            for file_name, low, high in json.loads(
                read_text(self.spark, self._index_path(folder))
            )
        ]
        files = [(path, 0) for path in self._files_with(lookup.table, ranges)]
        return self._combine(
            lookup.join(self._scan(manifest, {"": files}), "left_semi")
        )

    def _files_with(
        self, keys: DataFrame, ranges: list[tuple[str, int, int]]
    ) -> list[str]:
        """Return the files whose range contains a key. Only interval indices reach the driver."""
        if not ranges:
            return []
        paths, *endpoints = zip(*ranges)
        splits = [-inf, *np.unique(np.float64(endpoints)).tolist(), inf]
        bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="interval")
        binned_df = bucketizer.transform(
            keys.selectExpr(f"double({self.order}) AS place")
        )
        key_intervals = np.sort(
            binned_df.select("interval").distinct().toArrow()["interval"].to_numpy()
        )
        starts, ends = np.searchsorted(
            key_intervals, np.searchsorted(splits, endpoints)
        )
        return [path for path, has_match in zip(paths, starts < ends) if has_match]

    def _due(self, weights: list[int]) -> int:
        """Return how many of the newest directories to compact, given their row counts.

        A directory is rewritten only once the newer ones together hold at least as many rows.
        """
        counts = range(len(weights), self.fan_in - 1, -1)
        return next((n for n in counts if 2 * weights[-n] <= sum(weights[-n:])), 0)

    def _write(
        self, rows: DataFrame, place: str, compacted: PartsByPartition
    ) -> dict[str, tuple[str, int]]:
        # Checkpoint first, because range partitioning reads its input twice.
        checkpointed_df = checkpoint(
            rows.withColumn("place", expr(f"bigint({self.order})"))
        )
        sorted_df = checkpointed_df.repartitionByRange("place").sortWithinPartitions(
            "place"
        )
        path = f"{self.folder}/{place}"
        sorted_df.write.option("maxRecordsPerFile", self.file_rows).parquet(path)

        by_file = (
            self.spark.read.schema("place long")
            .parquet(path)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(
            F.min("place"), F.max("place"), count("*").alias("n")
        ).collect()
        write_text(
            self.spark,
            self._index_path(place),
            json.dumps([row[:3] for row in file_stats]),
        )
        return {"": (place, sum(row.n for row in file_stats))}

    def _index_path(self, folder: str) -> str:
        return f"{self.folder}/{folder}/{_INDEX_FILE}"
