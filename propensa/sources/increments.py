"""Incremental reads of the extract data that a previous run has not processed.

Spark does not use Parquet statistics for TIMESTAMP_NTZ columns, so a filter on ``event_time`` alone
skips no files. Files are pruned using a manifest of each file's latest event time instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, lit, xxhash64

from propensa.sources.extracts import Extracts
from propensa.sources.files import list_data_files, exists
from propensa.sources.schemas import RAW_SCHEMAS, InvalidInputError, validate_schema
from propensa.sources.workspace import checkpoint

EVENT_KINDS = ("trx", "geo", "dial")


@dataclass(frozen=True, eq=False)
class IncrementalExtracts(Extracts):
    """Extracts restricted to the ``files`` listed per table path. Other tables are empty."""

    files: Mapping[str, Sequence[str]] = field(default_factory=dict)
    layout = None

    def _open(self, kind: str, population: str) -> DataFrame:
        table_path = self.path(kind, population)
        if paths := self.files.get(table_path, ()):
            validate_schema(
                self.spark.read.parquet(*paths).schema, RAW_SCHEMAS[kind], table_path
            )
        return self.spark.read.schema(RAW_SCHEMAS[kind]).parquet(*paths)


def read_late_extracts(spark: SparkSession, folder: str) -> IncrementalExtracts:
    """Read late-arriving data from a directory with at least one of the six event tables."""
    table_paths = [
        path
        for path in _event_table_paths(Extracts(spark, folder))
        if exists(spark, path)
    ]
    if not table_paths:
        raise InvalidInputError(
            f"{folder} holds no table of transactions, pings or dialogs"
        )
    return IncrementalExtracts(
        spark, folder, files={path: [path] for path in table_paths}
    )


def build_file_manifest(extracts: Extracts, previous_df: DataFrame | None) -> DataFrame:
    """List each event file with its ``table``, ``newest`` event time and ``is_new`` flag.

    Only new files are scanned. If any file in the previous manifest was modified or deleted, all
    files are treated as new.
    """
    spark = extracts.spark
    listings = (
        list_data_files(spark, [table_path]).withColumn("table", lit(table_path))
        for table_path in _event_table_paths(extracts)
    )
    files_df = checkpoint(reduce(DataFrame.union, listings))
    existing_dfs = []
    if (
        previous_df is not None
        and previous_df.select(files_df.columns).subtract(files_df).isEmpty()
    ):
        files_df = files_df.subtract(previous_df.select(files_df.columns))
        existing_dfs = [previous_df.withColumn("is_new", lit(False))]

    reader = spark.read.schema("event_time timestamp_ntz")
    times_df = reader.parquet(*chain.from_iterable(_paths_by_table(files_df).values()))
    max_times_df = times_df.groupBy("_metadata.file_path").agg(
        expr("max(event_time) AS newest")
    )
    added_df = files_df.join(max_times_df, "file_path", "left").withColumn(
        "is_new", lit(True)
    )
    return reduce(DataFrame.unionByName, existing_dfs, added_df)


def restrict_to_files(extracts: Extracts, manifest_df: DataFrame) -> Extracts:
    """Restrict the extracts to the event files listed in ``manifest_df``."""
    paths = _paths_by_table(manifest_df)
    if extracts.layout and paths:
        # Bucketed extracts are written all at once, and each file spans the full time range.
        return extracts
    filter_args = extracts.populations, extracts.through
    return IncrementalExtracts(
        extracts.spark,
        extracts.folder,
        *filter_args,
        packed_ids=extracts.packed_ids,
        files=paths,
    )


def fingerprint_content(extracts: Extracts) -> str:
    """Return a fingerprint of the event data that is independent of file layout and row order."""
    hash_dfs = (
        extracts.raw(kind).select(xxhash64(lit(kind), "*").alias("row"))
        for kind in EVENT_KINDS
    )
    totals_df = reduce(DataFrame.union, hash_dfs).selectExpr(
        "count(*)", "sum(cast(row AS decimal(28)))"
    )
    return "{} rows, digest {}".format(*totals_df.first())


def _event_table_paths(extracts: Extracts) -> list[str]:
    return sorted(
        {extracts.path(*table) for table in product(EVENT_KINDS, extracts.populations)}
    )


def _paths_by_table(files_df: DataFrame) -> dict[str, list[str]]:
    """Collect file paths by table. The driver already lists this many paths to plan a scan."""
    return dict(files_df.groupBy("table").agg(collect_list("path")).collect())
