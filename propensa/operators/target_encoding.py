"""Ordered target encoding for categorical columns, without target leakage.

Non-training rows get the smoothed label rates of all training rows in their category. For a
training row, those rates would leak its own label, as would leave-one-out encoding. Training rows
therefore use only the preceding rows in a fixed order (Prokhorenkova et al., "Unbiased boosting
with categorical features"), which is a prefix sum. The most frequent category may hold most rows,
so the sum is computed over range partitions to avoid the skew of one window per category.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from propensa.operators.categories import cap_field
from propensa.operators.ordering import with_preceding_sums
from propensa.operators.skew import LookupTable
from propensa.sources.files import read_completion_fingerprint
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import overwrite_table
from propensa.sources.workspace import checkpoint


@dataclass(frozen=True)
class TargetEncoding:
    """Configuration for encoding an integer ``column`` as rates named by the keys of ``labels``.

    Values in ``categories`` are kept; all other values, including null, map to ``other``. Each
    group of the ``by`` columns, which must be non-null, is fitted independently. A row's peers are
    the training rows used to encode it. Each rate is ``(positive peers + prior) / (peers + 1)``,
    which equals ``prior`` when there are no peers.
    """

    column: str
    categories: Sequence[int]
    other: int
    labels: Mapping[str, str]
    by: Sequence[str] = ()
    prior: float = 0.5

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.column]

    @property
    def terms(self) -> dict[str, str]:
        """SQL expressions to sum over the peer rows, keyed by output column name."""
        return {"peer_count": "1"} | {
            f"{rate}_hits": label for rate, label in self.labels.items()
        }

    def fit(self, train_df: DataFrame) -> TargetEncoder:
        """Fit an encoder by aggregating row counts and label sums per group and category."""
        sum_exprs = [
            expr(f"sum({term}) AS {name}") for name, term in self.terms.items()
        ]
        totals = self.categorised(train_df).groupBy(self.keys).agg(*sum_exprs)
        return TargetEncoder(self, checkpoint(totals))

    def encode_in_order(
        self, train_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Add ``peer_count`` and rates from the preceding rows. ``order_by`` must have no ties."""
        sums_df = with_preceding_sums(
            self.categorised(train_df), self.keys, order_by, self.terms
        )
        return self.with_rates(sums_df)

    def categorised(self, df: DataFrame) -> DataFrame:
        """Replace each value of ``column`` with its capped category, cast to string."""
        category = cap_field(self.column, self.categories, self.other)
        return df.withColumn(self.column, category.cast("string"))

    def with_rates(self, sums_df: DataFrame) -> DataFrame:
        peer_count = zeroifnull("peer_count")
        hit_cols = [f"{rate}_hits" for rate in self.labels]
        rates = [
            (zeroifnull(name) + self.prior) / (peer_count + 1) for name in hit_cols
        ]
        columns = {"peer_count": peer_count} | dict(zip(self.labels, rates))
        return sums_df.withColumns(columns).drop(*hit_cols)


@dataclass(frozen=True)
class TargetEncoder:
    """Fitted target encoder that applies the training ``totals`` to non-training rows."""

    encoding: TargetEncoding
    totals: DataFrame

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``peer_count`` and the rate columns without reading any labels from ``df``."""
        lookup = LookupTable(self.totals, self.encoding.keys)
        return self.encoding.with_rates(
            lookup.join(self.encoding.categorised(df), "left")
        )

    def save(self, path: str) -> None:
        overwrite_table(self.totals, path, json.dumps(asdict(self.encoding)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        if not (encoding_json := read_completion_fingerprint(spark, path)):
            raise InvalidInputError(f"{path} holds no saved target encoder")
        return cls(
            TargetEncoding(**json.loads(encoding_json)), spark.read.parquet(path)
        )
