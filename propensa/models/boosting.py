"""Train multiple gradient-boosted classifiers together.

Each tree is fitted to the loss gradients of the preceding trees, and each split is the best over
all labelled rows, features and bins. MLlib would train one model at a time, requiring 140,000 Spark
jobs for a cross-validated run at the default sizes, so the models share each pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from propensa.models.binning import FeatureBins, to_bins
from propensa.models.by_models import train_model_parallel, max_task_bytes
from propensa.models.by_rows import grow_by_rows
from propensa.models.ensemble import Booster, Ensemble
from propensa.models.growth import UNLABELLED, GrowingModel
from propensa.models.trees import Trees
from propensa.operators.skew import fits_broadcast
from propensa.settings import BoostingConfig

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """Specification of one classifier to train.

    ``label`` is a SQL expression that evaluates to 0 or 1 for training rows and null for all
    others. ``features`` restricts the model to a subset of the features.
    """

    name: str
    label: str
    boosting: BoostingConfig
    features: Sequence[str] | None = None


def fit_boosters(rows: DataFrame, bins: FeatureBins, tasks: Sequence[Task]) -> Ensemble:
    """Train all tasks together. ``rows`` is read twice.

    Binned rows take less than a byte per feature. If each model's rows fit the broadcast budget,
    training is model-parallel; otherwise it is data-parallel. The resulting trees do not depend on
    the strategy, row order or partitioning.
    """
    count_exprs = ", ".join(
        f"array(count({task.label}), count_if({task.label} = 1))" for task in tasks
    )
    row_count, label_counts = rows.selectExpr(
        "count(*)", f"array({count_exprs})"
    ).first()
    if degenerate_tasks := [
        task.name
        for task, (n, positives) in zip(tasks, label_counts)
        if not 0 < positives < n
    ]:
        log.warning(
            "these models lack rows of one class or of both: %s",
            ", ".join(degenerate_tasks),
        )
    models = [
        GrowingModel(
            task.boosting, np.isin(bins.names, task.features or bins.names), *counts
        )
        for task, counts in zip(tasks, label_counts)
    ]

    if row_count and bins.names:
        labelled_df = _labelled_vectors(rows, bins, tasks)
        if fits_broadcast(rows, max_task_bytes(bins, models)):
            train_model_parallel(labelled_df, bins, models)
        else:
            grow_by_rows(_binned_rows(labelled_df, bins), row_count, bins, models)
    boosters = [
        Booster(model.base, Trees(model.splits, model.values)) for model in models
    ]
    return Ensemble(
        bins, {task.name: booster for task, booster in zip(tasks, boosters)}
    )


def _labelled_vectors(
    rows: DataFrame, bins: FeatureBins, tasks: Sequence[Task]
) -> DataFrame:
    label_exprs = ", ".join(
        f"tinyint(coalesce({task.label}, {UNLABELLED}))" for task in tasks
    )
    return rows.select(
        bins.vector().alias("vector"), expr(f"array({label_exprs}) AS labels")
    )


def _binned_rows(labelled_df: DataFrame, bins: FeatureBins) -> DataFrame:
    edges = bins.edges

    @arrow_udf("array<tinyint>")
    def bin_vectors(vectors: pa.Array) -> pa.Array:
        binned = to_bins(vectors, edges).T.ravel().view(np.int8)
        return pa.FixedSizeListArray.from_arrays(binned, len(edges)).cast(
            pa.list_(pa.int8())
        )

    return labelled_df.select(bin_vectors("vector").alias("bins"), "labels")
