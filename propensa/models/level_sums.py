"""Compute one tree level for multiple boosted models in a single Spark aggregation.

Each task aggregates its rows' derivatives into histograms and shuffles only the nonzero cells.
Spark merges these by lane (a subset of one model's features) and finds each lane's best split.
One candidate per lane is collected to the driver.

Below the root, tasks aggregate only the side of the previous split with the smaller hessian sum.
The parent histograms are kept in a DataFrame, and the other side is derived by histogram
subtraction. Derivatives are summed exactly, so the subtraction is exact too.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensa.models.binning import FeatureBins
from propensa.models.bundles import FeatureBundles, row_batch_slices
from propensa.models.growth import UNLABELLED, GrowingModel
from propensa.models.row_blocks import RowBlock, joined, read_blocks
from propensa.models.trees import (
    Histograms,
    Split,
    Trees,
    derivatives,
    find_leaves,
    predict,
)

_CELLS = "lane long, filled binary, cells binary"
_CANDIDATE = (
    "model long, gain float, feature long, low long, end long, sums array<double>"
)


class HistogramRequest(NamedTuple):
    """One model's inputs to an aggregation pass. ``lanes`` maps each lane ID to its features."""

    model: int
    lanes: dict[int, np.ndarray]
    recent: Trees
    upper_levels: np.ndarray
    lighter_side: int
    last_level: bool
    l2: float

    @classmethod
    def of(
        cls,
        model: GrowingModel,
        model_id: int,
        applied_tree_count: int,
        lanes: Sequence[int],
    ) -> HistogramRequest:
        """Build the next level's request. The rows' log-odds include the first ``applied_tree_count`` trees."""
        features = np.flatnonzero(model.offered)
        return cls(
            model_id,
            dict(zip(lanes, np.array_split(features, min(len(lanes), len(features))))),
            model.trees_from(applied_tree_count),
            model.splits[model.tree, : model.level],
            model.lighter_side,
            model.levels_left == 1,
            model.shape.l2,
        )

    @property
    def nodes_added(self) -> int:
        """The number of nodes that tasks aggregate: the root, or one child per parent node."""
        return 2 ** max(len(self.upper_levels) - 1, 0)

    @property
    def features_asked(self) -> list[int]:
        """The features needed to compute a row's log-odds and node."""
        return np.union1d(self.recent.splits[..., 0], self.upper_levels[:, 0]).tolist()


def pack_cells(histogram: np.ndarray) -> dict[str, bytes]:
    """Serialize a histogram as a bitmap of nonzero cells (``filled``) and their values (``cells``)."""
    is_nonzero = histogram != 0
    return {
        "filled": np.packbits(is_nonzero).tobytes(),
        "cells": histogram[is_nonzero].tobytes(),
    }


def add_cells(histogram: np.ndarray, packed: Mapping[str, bytes]) -> None:
    """Add a packed histogram of the same shape to ``histogram`` in place."""
    is_nonzero = np.unpackbits(
        np.frombuffer(packed["filled"], np.uint8), count=histogram.size
    )
    histogram[is_nonzero.view(bool).reshape(histogram.shape)] += np.frombuffer(
        packed["cells"], complex
    )


def sum_level(
    rows: DataFrame,
    bins: FeatureBins,
    bundles: FeatureBundles,
    requests: Sequence[HistogramRequest],
    above: DataFrame | None,
) -> DataFrame:
    """Return one row per ``lane`` with its ``model``, best split and, except at the last level, histogram.

    ``above`` is the previous pass's result, required for every level except the root.
    """
    sizes, is_categorical = bins.sizes, bins.nominal
    requests_by_lane = {lane: request for request in requests for lane in request.lanes}

    def find_best_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lane = key[0].as_py()
        request = requests_by_lane[lane]
        layout = Histograms(request.lanes[lane], sizes, is_categorical)
        histograms = _merge_node_histograms(request, len(layout.owners), batches)
        packed = pack_cells(histograms[:0] if request.last_level else histograms)
        split = layout.best_split(
            layout.accumulate(histograms), request.l2, np.ones(len(sizes), bool)
        )
        candidate = {
            "model": request.model,
            **split._asdict(),
            "sums": split.sums.view(float),
        }
        yield pa.RecordBatch.from_pylist([{"lane": lane, **packed, **candidate}])

    columns = "int(lane) AS lane", "filled", "cells"
    cells_df = _partial_sums(rows, bins, bundles, requests).selectExpr(
        *columns, "false AS above"
    )
    if above is not None:
        cells_df = cells_df.union(
            above.filter("length(filled) > 0").selectExpr(*columns, "true")
        )
    num_partitions = min(
        max(requests_by_lane) + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    grouped_by_lane = cells_df.repartitionById(num_partitions, "lane").groupBy("lane")
    return grouped_by_lane.applyInArrow(find_best_split, f"{_CELLS}, {_CANDIDATE}")


def best_splits(level_df: DataFrame) -> dict[int, Split]:
    """Return the highest-gain split for each model, breaking ties by lowest feature index."""
    candidates = level_df.select("model", *Split._fields).collect()
    worst_first = sorted(
        candidates, key=lambda candidate: (candidate.gain, -candidate.feature)
    )
    return {
        model_id: Split(*split_fields, np.array(child_sums).view(complex))
        for model_id, *split_fields, child_sums in worst_first
    }


def _partial_sums(
    rows: DataFrame,
    bins: FeatureBins,
    bundles: FeatureBundles,
    requests: Sequence[HistogramRequest],
) -> DataFrame:
    """Compute packed histograms per partition and ``lane`` for the rows on ``lighter_side``."""
    sizes, is_categorical = bins.sizes, bins.nominal
    split_features = {
        feature for request in requests for feature in request.features_asked
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for request in requests:
            layout = Histograms(
                np.concatenate(list(request.lanes.values())), sizes, is_categorical
            )
            histograms = np.zeros((request.nodes_added, len(layout.owners)), complex)
            partials.append((request, layout, histograms))

        for block in (
            block for batch in batches for block in joined(read_blocks(batch))
        ):
            binned = bundles.unpack(block.words, split_features)
            for request, layout, histograms in partials:
                bundles.scatter(
                    layout,
                    block.words,
                    *_select_histogram_rows(request, block, binned),
                    histograms,
                )

        for request, _, histograms in partials:
            lane_ends = np.cumsum(
                [sizes[features].sum() for features in request.lanes.values()]
            )
            lane_histograms = zip(
                request.lanes, np.split(histograms, lane_ends[:-1], axis=1)
            )
            yield pa.RecordBatch.from_pylist(
                [{"lane": lane, **pack_cells(cells)} for lane, cells in lane_histograms]
            )

    return rows.mapInArrow(aggregate_partition, _CELLS)


def _select_histogram_rows(
    request: HistogramRequest, block: RowBlock, binned: np.ndarray
) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """Return selected row indices (None for all), each row's node, and derivatives (set only if selected)."""
    labels = block.labels[request.model]
    log_odds = block.log_odds[request.model]
    (leaves,) = find_leaves(binned, request.upper_levels[None])
    sides = leaves // request.nodes_added
    nodes = leaves & (request.nodes_added - 1)
    row_indices = np.flatnonzero(
        (labels != UNLABELLED) & (sides == request.lighter_side)
    )
    use_all_rows = len(row_indices) == len(labels) and request.nodes_added == 1

    splits = request.recent.splits.copy()
    features, splits[..., 0].flat = np.unique(
        splits[..., 0].ravel(), return_inverse=True
    )
    binned = binned[features]
    recent_trees = Trees(splits, request.recent.values)
    grad_hess = np.empty(len(labels), complex)
    for row_slice in row_batch_slices(len(row_indices)):
        selection = row_slice if use_all_rows else row_indices[row_slice]
        batch_bins = (
            binned[:, selection] if use_all_rows else binned.take(selection, axis=1)
        )
        grad_hess[selection] = derivatives(
            predict(batch_bins, recent_trees, log_odds[selection]), labels[selection]
        )
    return None if use_all_rows else row_indices, nodes, grad_hess


def _merge_node_histograms(
    request: HistogramRequest, num_cells: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Merge a lane's partial histograms by node and bin, deriving siblings from the parent histograms."""
    merged, parents = np.zeros((2, request.nodes_added, num_cells), complex)
    for batch in batches:
        for packed in batch.to_pylist():
            add_cells(parents if packed["above"] else merged, packed)
    if not len(request.upper_levels):
        return merged
    siblings = parents - merged
    return np.concatenate(
        [siblings, merged] if request.lighter_side else [merged, siblings]
    )
