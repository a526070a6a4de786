"""Discretize feature columns into one-byte bin indices, the input format for the trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    lead,
    lit,
    posexplode,
    raise_error,
    when,
)

from propensa.functions.numeric import magnitude_bucket
from propensa.operators.categories import fit_top_values
from propensa.sources.workspace import checkpoint

# Values within half a percent of each other may share a bin.
_BUCKETS_PER_DOUBLING = 128


@dataclass(frozen=True)
class FeatureBins:
    """A model's ordered feature names, their bin edges, and the values of categorical features.

    Features are scalar columns or, if ``embedding`` is set, the elements of that array column.
    Bin 0 holds missing values, so no row is dropped or imputed.
    """

    names: list[str]
    edges: list[list[float]]
    categories: dict[str, list[str]]
    embedding: str | None = None

    @classmethod
    def for_columns(
        cls,
        df: DataFrame,
        names: Sequence[str],
        num_bins: int,
        categorical_cols: Sequence[str],
        keep: int,
    ) -> FeatureBins:
        """Fit ``num_bins`` bins per scalar column. Categoricals get their top ``keep`` values plus "other"."""
        categorical_df = df.selectExpr(
            *[f"string({name})" for name in categorical_cols]
        )
        categories = (
            fit_top_values(categorical_df, categorical_cols, keep)
            if categorical_cols
            else {}
        )
        return cls(list(names), [], dict(categories))._with_edges(df, num_bins)

    @classmethod
    def for_embedding(
        cls, df: DataFrame, column: str, length: int, num_bins: int
    ) -> FeatureBins:
        """Fit ``num_bins`` bins per element of an array column."""
        names = [f"{column}_{position}" for position in range(1, length + 1)]
        return cls(names, [], {}, column)._with_edges(df, num_bins)

    @property
    def nominal(self) -> np.ndarray:
        return np.array([name in self.categories for name in self.names])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 2 for edges in self.edges])

    def vector(self) -> Column:
        """Build the float feature vector. Categories are encoded by 1-based index, or 0 if unknown."""
        if self.embedding:
            error_message = lit(
                f"every {self.embedding} must hold {len(self.names)} numbers"
            )
            has_valid_length = array_size(self.embedding) == len(self.names)
            return when(has_valid_length, col(self.embedding)).otherwise(
                raise_error(error_message)
            )
        values = [
            (
                coalesce(
                    array_position(lit(categories), col(name).cast("string")), lit(0)
                )
                if (categories := self.categories.get(name))
                else expr("0" if name in self.categories else f"double(`{name}`)")
            )
            for name in self.names
        ]
        return array(*values).cast("array<float>")

    def _with_edges(self, df: DataFrame, num_bins: int) -> FeatureBins:
        """Fit approximately equal-frequency edges from a histogram that is independent of row order."""
        cumulative_window = Window.partitionBy("pos").orderBy("bucket")
        ends_bin = f"{num_bins - 1} * through div total > {num_bins - 1} * (through - rows) div total"
        starts_bin = f"{num_bins - 1} * next_rows >= 2 * total"
        vectors_df = df.select(self.vector().alias("vector"))
        if not self.embedding:
            # Checkpoint first: exploding a wide vector in the stage that builds it is several times slower.
            vectors_df = checkpoint(vectors_df)
        edges_df = (
            vectors_df.select(posexplode("vector"))
            .filter("NOT isnan(col) AND col IS NOT NULL")
            .groupBy(
                "pos", magnitude_bucket("col", _BUCKETS_PER_DOUBLING).alias("bucket")
            )
            .agg(expr("count(*) AS rows"), expr("max(col) AS edge"))
            .withColumns(
                {
                    "through": F.sum("rows").over(cumulative_window),
                    "next_rows": lead("rows").over(cumulative_window),
                    "total": F.sum("rows").over(Window.partitionBy("pos")),
                }
            )
            .filter(f"through < total AND ({ends_bin} OR {starts_bin})")
            .groupBy("pos")
            .agg(expr("sort_array(collect_list(edge))"))
        )
        numeric_edges = dict(edges_df.collect())
        category_edges = {
            name: list(range(len(categories)))
            for name, categories in self.categories.items()
        }
        edges = [
            category_edges.get(name, numeric_edges.get(pos, []))
            for pos, name in enumerate(self.names)
        ]
        return replace(self, edges=edges)


def to_bins(vectors: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert a batch of feature vectors to bin indices with shape (feature, row)."""
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), len(edges))
    )
    bins = np.zeros((len(edges), len(vectors)), np.uint8)
    for feature_bins, feature_values, feature_edges in zip(
        bins, np.ascontiguousarray(values.T), edges
    ):
        feature_bins += ~np.isnan(feature_values)
        feature_bins += (feature_values > np.float32(feature_edges)[:, None]).sum(
            axis=0, dtype=np.uint8
        )
    return bins


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with shape (position, row)."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(lists), -1).T)
