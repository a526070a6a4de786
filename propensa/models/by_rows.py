"""Data-parallel boosting with one Spark aggregation per tree level.

The binned rows are evenly repartitioned and packed once, and never shuffled again. All models share
every pass; see :mod:`propensa.models.level_sums`. Losing an executor only loses its share of the
work on the current trees, because the rows are checkpointed and no cached histogram outlives its tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensa.models.binning import FeatureBins, to_matrix
from propensa.models.bundles import FeatureBundles
from propensa.models.growth import GrowingModel
from propensa.models.level_sums import HistogramRequest, best_splits, sum_level
from propensa.models.row_blocks import BLOCK_SCHEMA, RowBlock, read_blocks
from propensa.models.trees import Trees, predict
from propensa.sources.workspace import checkpoint

# Rows store their log-odds as of the last checkpoint; tasks add the predictions of newer trees.
_PASSES_PER_UPDATE = 48
_PARTITION_BYTES = 128 * 2**20


def grow_by_rows(
    binned_df: DataFrame,
    row_count: int,
    bins: FeatureBins,
    models: Sequence[GrowingModel],
) -> None:
    """Train the models in place on the ``bins`` and ``labels`` columns, with one label per model."""
    bundles = FeatureBundles(
        np.unique(np.concatenate([model.features for model in models])), bins.sizes
    )
    row_bytes = len(bins.names) + len(models) * (np.int8().nbytes + np.float64().nbytes)
    rows = _pack_row_blocks(
        _repartition_evenly(binned_df, row_count * row_bytes), bundles, models
    )
    while depth := _max_unfinished_depth(models):
        rows, applied_tree_counts = checkpoint(rows).persist(), [
            model.tree for model in models
        ]
        try:
            for _ in range(math.ceil(_PASSES_PER_UPDATE / depth)):
                _grow_trees(rows, bins, bundles, models, applied_tree_counts)
        finally:
            rows.unpersist()
        recent_trees = [
            model.trees_from(start) for model, start in zip(models, applied_tree_counts)
        ]
        rows = _add_trees(rows, bundles, recent_trees)


def _repartition_evenly(rows: DataFrame, size: int) -> DataFrame:
    """Repartition evenly to a multiple of the core count, since each pass waits for its slowest task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(size / cores / _PARTITION_BYTES))


def _pack_row_blocks(
    binned_df: DataFrame, bundles: FeatureBundles, models: Sequence[GrowingModel]
) -> DataFrame:
    base_log_odds = np.array([[model.base] for model in models])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, labels = map(to_matrix, batch.columns)
            yield RowBlock(
                bundles.pack(bins), labels, base_log_odds.repeat(len(batch), axis=1)
            ).to_batch()

    return binned_df.mapInArrow(pack_batches, BLOCK_SCHEMA)


def _max_unfinished_depth(models: Sequence[GrowingModel]) -> int:
    """Return the maximum tree depth among unfinished models, or 0 if all are finished."""
    return max((model.shape.depth for model in models if not model.finished), default=0)


def _grow_trees(
    rows: DataFrame,
    bins: FeatureBins,
    bundles: FeatureBundles,
    models: Sequence[GrowingModel],
    applied_tree_counts: Sequence[int],
) -> None:
    """Grow one tree for the deepest models, and as many as fit in those passes for the others.

    ``applied_tree_counts`` is the number of trees per model already included in the rows' log-odds.
    """
    active_models = [
        (model_id, model) for model_id, model in enumerate(models) if not model.finished
    ]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    level_df = None
    with ExitStack() as cache_cleanup:
        for passes_left in range(_max_unfinished_depth(models), 0, -1):
            lanes = np.arange(
                len(active_models) * math.ceil(cores / len(active_models))
            )
            requests = [
                HistogramRequest.of(
                    model, model_id, applied_tree_counts[model_id], model_lanes.tolist()
                )
                for (model_id, model), model_lanes in zip(
                    active_models, np.split(lanes, len(active_models))
                )
                if not model.finished and model.levels_left <= passes_left
            ]
            level_df = sum_level(rows, bins, bundles, requests, above=level_df)
            if passes_left > 1:
                cache_cleanup.callback(level_df.persist().unpersist)
            for model_id, split in best_splits(level_df).items():
                models[model_id].add(split)


def _add_trees(
    rows: DataFrame, bundles: FeatureBundles, recent_trees: Sequence[Trees]
) -> DataFrame:
    split_features = {
        feature
        for trees in recent_trees
        for feature in trees.splits[..., 0].ravel().tolist()
    }

    def update_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in read_blocks(batch)):
            binned = bundles.unpack(block.words, split_features)
            updated_log_odds = np.stack(
                [predict(binned, *pair) for pair in zip(recent_trees, block.log_odds)]
            )
            yield block._replace(log_odds=updated_log_odds).to_batch()

    return rows.mapInArrow(update_log_odds, BLOCK_SCHEMA)
