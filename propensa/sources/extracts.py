"""The eight raw input tables, unioned across the train and test populations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, inline, struct, to_date

from propensa.columns import CLIENT_KEYS, POPULATIONS, TARGETS
from propensa.functions.calendar import is_on_or_before_day
from propensa.functions.keys import with_packed_ids, with_unpacked_ids
from propensa.functions.numeric import nan_to_null
from propensa.sources.bucketed import (
    TABLE_PARTS,
    BucketedLayout,
    TablePart,
    with_colocated_flag,
)
from propensa.sources.files import fingerprint_files
from propensa.sources.schemas import RAW_SCHEMAS, read_validated_parquet


@dataclass(frozen=True, eq=False)
class Extracts:
    """Reader for a directory of ``<kind>_<population>.parquet`` tables (target, trx, geo, dial).

    Tables are loaded and validated on first use, so a job requires only the tables it reads.
    ``through`` is an inclusive cutoff date: later rows are treated as not having arrived yet.
    ``flags_through`` overrides that cutoff for the flags. ``after`` excludes events on or before
    that date. ``clients`` is a filter predicate on population and client_id.

    The directory may instead hold a bucketed layout, where ``shares`` selects the parts to read.
    """

    spark: SparkSession
    folder: str
    populations: Sequence[str] = POPULATIONS
    through: date | None = None
    clients: Column | None = None
    flags_through: date | None = None
    after: date | None = None
    shares: Sequence[TablePart] = TABLE_PARTS
    packed_ids: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @cached_property
    def layout(self) -> BucketedLayout | None:
        return BucketedLayout.find(self.spark, self.folder)

    def packed(self) -> Extracts:
        """Return these extracts with packed client IDs, for steps that only group and join on them.

        Bucketed extracts are returned unchanged, because they are bucketed by the original IDs.
        """
        return self if self.layout else replace(self, packed_ids=True)

    def keyed_alike(self, df: DataFrame) -> DataFrame:
        """Convert the unpacked client IDs in ``df`` to the ID format these extracts use."""
        return with_packed_ids(df) if self.packed_ids else df

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Restore the original client IDs in a DataFrame derived from these extracts."""
        return with_unpacked_ids(df) if self.packed_ids else df

    def per_share(self, transform: Callable[[Extracts], DataFrame]) -> DataFrame:
        """Apply a transformation that processes each client independently.

        On bucketed extracts it runs once per table part, so the bucketed part avoids a shuffle.
        """
        if self.layout is None:
            return transform(self)
        results = (transform(replace(self, shares=[part])) for part in self.shares)
        return with_colocated_flag(reduce(DataFrame.unionByName, results), False)

    def path(self, kind: str, population: str) -> str:
        if self.layout:
            return f"{self.layout.folder}/{kind}"
        return f"{self.folder}/{kind}_{population}.parquet"

    def fingerprint(self, *kinds: str) -> str:
        """Return a fingerprint that changes when any of the given tables is rewritten."""
        paths = [
            self.path(kind, population)
            for kind in kinds
            for population in self.populations
        ]
        return fingerprint_files(self.spark, paths)

    def raw(self, kind: str) -> DataFrame:
        """Return the raw rows of one kind, with the source table's suffix as ``population``."""
        if self.layout:
            tables = [self._share(kind, part) for part in self.shares]
        else:
            tables = [self._table(kind, population) for population in self.populations]
        df = reduce(DataFrame.unionByName, tables)
        return self.keyed_alike(df if self.clients is None else df.filter(self.clients))

    @cached_property
    def flags(self) -> DataFrame:
        """Monthly product flags with ``mon`` as a date. Rows are not deduplicated."""
        # Joins would infer this filter on only some branches, preventing shuffle reuse.
        flags_df = self.raw("target").filter("client_id IS NOT NULL")
        flags_df = flags_df.withColumn("mon", to_date("mon"))
        cutoff = self.flags_through or self.through
        return flags_df if cutoff is None else flags_df.filter(col("mon") <= cutoff)

    @cached_property
    def panel(self) -> DataFrame:
        """One row of flags per client and month.

        Duplicates are removed map-side before a single shuffle by client, which later per-client
        operations reuse. Each client's collected set is bounded by the number of months.
        """
        months = collect_set(struct("mon", *TARGETS)).alias("months")
        return (
            self.flags.groupBy(CLIENT_KEYS)
            .agg(months)
            .select(*CLIENT_KEYS, inline("months"))
        )

    @cached_property
    def roster(self) -> DataFrame:
        """One row per client in the flag tables, which define population membership."""
        return self.flags.select(CLIENT_KEYS).distinct()

    @cached_property
    def transactions(self) -> DataFrame:
        """All transactions, including those of unknown clients, with NaN amounts set to null."""
        return self._events("trx").withColumn("amount", nan_to_null("amount"))

    @cached_property
    def pings(self) -> DataFrame:
        return self._events("geo")

    @cached_property
    def dialogs(self) -> DataFrame:
        return self._events("dial")

    def _events(self, kind: str) -> DataFrame:
        events_df = self.raw(kind)
        if self.after is not None:
            events_df = events_df.filter(~is_on_or_before_day("event_time", self.after))
        if self.through is None:
            return events_df
        return events_df.filter(is_on_or_before_day("event_time", self.through))

    def _share(self, kind: str, part: TablePart) -> DataFrame:
        path = f"{self.layout.folder}/{kind}/{part}"
        if path not in self._opened:
            self._opened[path] = self.layout.read(self.spark, kind, part)
        df = self._opened[path].filter(col("population").isin(list(self.populations)))
        return with_colocated_flag(df, list(self.shares) == ["bucketed"])

    def _table(self, kind: str, population: str) -> DataFrame:
        path = self.path(kind, population)
        if path not in self._opened:
            df = self._open(kind, population)
            self._opened[path] = df.selectExpr(f"'{population}' AS population", "*")
        return self._opened[path]

    def _open(self, kind: str, population: str) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path(kind, population), RAW_SCHEMAS[kind]
        )
