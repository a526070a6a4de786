"""Versioned Parquet tables for streaming jobs and monthly refreshes.

Each write attempt goes to a new directory and is committed by its completion marker. The marker
holds a manifest of the directories that make up that version. Retries after a failure therefore
neither lose nor duplicate rows, and are invisible to readers until committed.

A writer can expire the directories it created once no retained version references them. Those from
earlier runs are only reported, by :meth:`AppendTable.unlisted`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, islice
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from propensa.sources.files import (
    ManagedDirectories,
    exists,
    read_completion_fingerprint,
    mark_finished,
    list_partition_values,
)
from propensa.sources.schemas import InvalidInputError

# Maps each partition value to its (directory, compaction weight) pairs, oldest first.
PartsByPartition = dict[str, list[tuple[str, int]]]


class _Listing(NamedTuple):
    version: int
    schema: str
    columns: list[str]
    parts: PartsByPartition
    note: str = ""


class AppendTable:
    """A table in which each version appends rows, optionally partitioned ``by`` a column.

    Once a partition has ``fan_in`` directories at the same compaction level, the next version
    compacts them. Readers thus open few directories, and write amplification is logarithmic.

    If ``retain`` is set, only that many of the latest versions stay readable. It must be at least
    two, because retrying a version requires the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: str | None = None,
        fan_in: int = 8,
        retain: int | None = None,
    ) -> None:
        if retain is not None and retain < 2:
            raise ValueError(f"at least two versions must be retained, got {retain}")
        self.spark = spark
        self.folder = folder
        self.by = by
        self.fan_in = fan_in
        self.retain = retain
        self._own = ManagedDirectories(spark)
        # Maps each attempt by this writer to its directories that have not been expired yet.
        self._written: dict[str, set[str]] = {}

    def latest(self, before: float = inf) -> int | None:
        """Return the latest committed version below ``before``, or None if there is none."""
        manifest = self._listing(before)
        return manifest and manifest.version

    def note(self, before: float = inf) -> str:
        """Return the note committed with the latest version below ``before``."""
        return self._chosen(before, ())[0].note

    def append(
        self, rows: DataFrame, version: int, replacing: Iterable = (), note: str = ""
    ) -> None:
        """Commit rows as the given version, first truncating the partitions in ``replacing``."""
        manifest, truncated = self._listing(version), set(map(str, replacing))
        parts = (
            {k: v for k, v in manifest.parts.items() if k not in truncated}
            if manifest
            else {}
        )
        to_compact = {}
        for partition, folders in parts.items():
            if num_to_compact := self._due([weight for _, weight in folders]):
                parts[partition], to_compact[partition] = (
                    folders[:-num_to_compact],
                    folders[-num_to_compact:],
                )
        if to_compact:
            existing_df = self._scan(manifest, to_compact)
            rows = self._combine(
                rows.withColumn("version", lit(version)).unionByName(existing_df)
            )

        attempt_dir = self._new_attempt(version)
        new_parts = self._write(rows, attempt_dir, to_compact)
        for partition, entry in new_parts.items():
            parts.setdefault(partition, []).append(entry)
        manifest = _Listing(version, rows.schema.toDDL(), rows.columns, parts, note)
        mark_finished(self.spark, f"{self.folder}/{attempt_dir}", json.dumps(manifest))
        if self.retain:
            self._written[attempt_dir] = {folder for folder, _ in new_parts.values()}
            self._expire()

    def unlisted(self) -> list[str]:
        """List directories from any run that no retained version uses, for external cleanup."""
        referenced, unreferenced = self._needed(), []
        for version in list_partition_values(self.spark, self.folder, "version"):
            for attempt in list_partition_values(
                self.spark, f"{self.folder}/version={version}", "attempt"
            ):
                attempt_dir = f"version={version}/attempt={attempt}"
                if attempt_dir not in referenced:
                    unreferenced.append(attempt_dir)
                elif self.by:
                    values = list_partition_values(
                        self.spark, f"{self.folder}/{attempt_dir}", self.by
                    )
                    unreferenced += {
                        f"{attempt_dir}/{self.by}={value}" for value in values
                    } - referenced
        return sorted(f"{self.folder}/{folder}" for folder in unreferenced)

    def read(
        self, before: float = inf, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) as of the latest version below ``before``."""
        return self._scan(*self._chosen(before, partitions)).drop("version")

    def _combine(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.drop("version")

    def _due(self, weights: list[int]) -> int:
        """Return how many of the newest directories to compact, given their compaction levels."""
        return self.fan_in * (weights[-self.fan_in :] == weights[-1:] * self.fan_in)

    def _write(
        self, rows: DataFrame, place: str, compacted: PartsByPartition
    ) -> dict[str, tuple[str, int]]:
        """Write an attempt's rows to ``place`` and return each partition's directory and weight."""
        if compacted:
            # Without a rebalance, each small input file would produce another small output file.
            rows = (
                rows.hint("rebalance", self.by) if self.by else rows.hint("rebalance")
            )
        path = f"{self.folder}/{place}"
        rows.write.parquet(path, partitionBy=self.by, compression="zstd")
        levels = {value: folders[-1][1] + 1 for value, folders in compacted.items()}
        if not self.by:
            return {"": (place, levels.get("", 0))}
        values = list_partition_values(self.spark, path, self.by)
        return {
            value: (f"{place}/{self.by}={value}", levels.get(value, 0))
            for value in values
        }

    def _new_attempt(self, version: int) -> str:
        version_dir = f"{self.folder}/version={version}"
        if not exists(self.spark, version_dir):
            self._own.reserve(version_dir)
        attempt = (
            max(
                map(int, list_partition_values(self.spark, version_dir, "attempt")),
                default=-1,
            )
            + 1
        )
        self._own.reserve(f"{version_dir}/attempt={attempt}")
        return f"version={version}/attempt={attempt}"

    def _needed(self) -> set[str]:
        """Return the retained attempts, the directories they reference, and all their ancestors."""
        referenced = set()
        for attempt_dir, manifest in islice(self._listings(inf), self.retain):
            data_dirs = (
                folder for folders in manifest.parts.values() for folder, _ in folders
            )
            for folder in (attempt_dir, *data_dirs):
                referenced.update(accumulate(folder.split("/"), "{}/{}".format))
        return referenced

    def _expire(self) -> None:
        """Delete directories created by this writer that no retained version references."""
        referenced = self._needed()
        for attempt_dir in list(self._written):
            if attempt_dir in referenced:
                expired = self._written[attempt_dir] - referenced
                self._written[attempt_dir] -= expired
            else:
                version_dir = attempt_dir.partition("/")[0]
                can_delete_version = (
                    version_dir not in referenced
                    and f"{self.folder}/{version_dir}" in self._own
                )
                expired = (
                    [attempt_dir, version_dir] if can_delete_version else [attempt_dir]
                )
                del self._written[attempt_dir]
            for folder in expired:
                self._own.remove(f"{self.folder}/{folder}")

    def _listings(self, before: float) -> Iterator[tuple[str, _Listing]]:
        """Yield the path and manifest of each version's last committed attempt, newest first."""
        versions = map(int, list_partition_values(self.spark, self.folder, "version"))
        for version in sorted((v for v in versions if v < before), reverse=True):
            attempts = list_partition_values(
                self.spark, f"{self.folder}/version={version}", "attempt"
            )
            for attempt in sorted(attempts, key=int, reverse=True):
                attempt_dir = f"version={version}/attempt={attempt}"
                if manifest_json := read_completion_fingerprint(
                    self.spark, f"{self.folder}/{attempt_dir}"
                ):
                    yield attempt_dir, _Listing(*json.loads(manifest_json))
                    break

    def _listing(self, before: float) -> _Listing | None:
        return next((manifest for _, manifest in self._listings(before)), None)

    def _chosen(
        self, before: float, partitions: Iterable | None
    ) -> tuple[_Listing, PartsByPartition]:
        manifest = self._listing(before)
        if manifest is None:
            raise InvalidInputError(f"{self.folder} holds no finished version")
        values = manifest.parts if partitions is None else set(map(str, partitions))
        return manifest, {value: manifest.parts.get(value, []) for value in values}

    def _scan(self, manifest: _Listing, parts: PartsByPartition) -> DataFrame:
        paths = [
            f"{self.folder}/{folder}"
            for folders in parts.values()
            for folder, _ in folders
        ]
        reader = self.spark.read.schema(f"{manifest.schema}, version int")
        df = reader.option("basePath", self.folder).parquet(*paths)
        return df.select(*manifest.columns, "version")


class KeyedTable(AppendTable):
    """A table with one row per key, in which each version is applied as an upsert.

    Keys must be unique within a version, and a key must always belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        by: str | None = None,
        fan_in: int = 8,
        retain: int | None = None,
    ) -> None:
        super().__init__(spark, folder, by, fan_in, retain)
        self.keys = list(keys)

    def read(
        self,
        before: float = inf,
        partitions: Iterable | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest row per key. ``narrow`` can filter out keys before any shuffle."""
        manifest, parts = self._chosen(before, partitions)
        base_df = narrow(
            self._scan(manifest, {value: parts[value][:1] for value in parts})
        )
        delta_parts = {value: parts[value][1:] for value in parts}
        if not any(delta_parts.values()):
            return base_df.select(manifest.columns)
        updates_df = self._combine(narrow(self._scan(manifest, delta_parts)))
        unchanged_df = base_df.drop("version").join(
            updates_df.select(self.keys), self.keys, "left_anti"
        )
        return updates_df.unionByName(unchanged_df).select(manifest.columns)

    def _combine(self, versioned_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.keys).orderBy(desc("version"))
        )
        return (
            versioned_df.withColumn("version", version_rank)
            .filter("version = 1")
            .drop("version")
        )
