"""Scoring, saving and loading for trained boosters that share the same features."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from propensa.models.binning import FeatureBins, to_bins
from propensa.models.trees import Trees, predict
from propensa.sources.files import (
    reserve_output_dir,
    is_complete,
    mark_finished,
    read_text,
    write_text,
)
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import create_literal_df

_SAVED_SCHEMA = (
    "place int, name string, base double, depth int, splits array<int>, leaves array<float>,"
    " leaf_counts array<bigint>"
)
_FEATURES_FILE = "_features.json"
_NOTES_FILE = "_notes.txt"


class Booster(NamedTuple):
    """A classifier whose log-odds are ``base`` plus the sum of its trees' predictions.

    ``leaf_counts`` holds the training row count per tree and leaf, and is only needed for explanations.
    """

    base: float
    trees: Trees
    leaf_counts: np.ndarray | None = None

    def first(self, num_trees: int) -> Booster:
        """Return the model truncated to its first ``num_trees`` trees."""
        return Booster(
            self.base,
            Trees(self.trees.splits[:num_trees], self.trees.values[:num_trees]),
        )


@dataclass(frozen=True)
class Ensemble:
    """A collection of named boosters. Their size depends only on the config, not on the data."""

    bins: FeatureBins
    boosters: Mapping[str, Booster]

    def renamed(self, name_mapping: Mapping[str, str]) -> Ensemble:
        """Select and rename boosters using a mapping from old names to new names."""
        return Ensemble(
            self.bins, {new: self.boosters[old] for old, new in name_mapping.items()}
        )

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add a log-odds column named after each booster. Supports streaming DataFrames."""
        edges = self.bins.edges
        boosters = dict(self.boosters)

        @arrow_udf(", ".join(f"{name} double" for name in boosters))
        def score(vectors: pa.Array) -> pa.Array:
            bins = to_bins(vectors, edges)
            scores = [
                predict(bins, model.trees, model.base) for model in boosters.values()
            ]
            return pa.StructArray.from_arrays(scores, list(boosters))

        scored_df = df.withColumn("log_odds", score(self.bins.vector()))
        return scored_df.select("*", "log_odds.*").drop("log_odds")

    def save(self, spark: SparkSession, model_dir: str, notes: str = "") -> None:
        """Write a Parquet table with one row per booster, plus the feature metadata and any notes."""
        rows = [
            (
                position,
                name,
                base,
                splits.shape[1],
                splits.ravel(),
                values.ravel(),
                leaf_counts,
            )
            for position, (name, (base, (splits, values), leaf_counts)) in enumerate(
                self.boosters.items()
            )
        ]
        boosters_df = create_literal_df(spark, rows, _SAVED_SCHEMA)
        boosters_df.write.mode("overwrite").parquet(
            reserve_output_dir(spark, model_dir)
        )
        write_text(
            spark, f"{model_dir}/{_FEATURES_FILE}", json.dumps(asdict(self.bins))
        )
        write_text(spark, f"{model_dir}/{_NOTES_FILE}", notes)
        mark_finished(spark, model_dir)

    @staticmethod
    def notes(spark: SparkSession, model_dir: str) -> str:
        return read_text(spark, f"{model_dir}/{_NOTES_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Ensemble:
        if not is_complete(spark, model_dir):
            raise InvalidInputError(f"{model_dir} holds no saved models")
        boosters_table = (
            spark.read.schema(_SAVED_SCHEMA)
            .parquet(model_dir)
            .toArrow()
            .sort_by("place")
        )
        boosters = {}
        for row in boosters_table.to_pandas().itertuples():
            splits = row.splits.reshape(-1, row.depth, 3)
            trees = Trees(splits, row.leaves.reshape(len(splits), -1))
            boosters[row.name] = Booster(row.base, trees, row.leaf_counts)
        bins = FeatureBins(
            **json.loads(read_text(spark, f"{model_dir}/{_FEATURES_FILE}"))
        )
        return cls(bins, boosters)
