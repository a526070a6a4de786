"""Model-parallel boosting: partition the rows by model when each model's rows fit in one task.

A deep model has thousands of levels. On small data, one Spark job per level would be dominated by
scheduling overhead. The trees are identical to those from :mod:`propensa.models.by_rows`. Rows are
shuffled from the binning tasks to the training tasks, and only the trees are collected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensa.models.bin_index import BinIndex
from propensa.models.binning import FeatureBins, to_bins, to_matrix
from propensa.models.bundles import FeatureBundles, row_batch_slices
from propensa.models.growth import UNLABELLED, GrowingModel
from propensa.models.paired_rows import PairedRows
from propensa.models.trees import Histograms, Split, derivatives

# Below this many rows per leaf, computing bundle marginals costs more than bundling saves.
_FEWEST_LEAF_ROWS = 2**10
# Sample size for estimating which child of a node is smaller. A wrong estimate only costs time.
_ROWS_PER_GUESS = 2**12
# Rows of at most this many words have few enough features that duplicates are common.
_MOST_MERGED_WORDS = 2


def max_task_bytes(bins: FeatureBins, models: Sequence[GrowingModel]) -> int:
    """Return the largest task input in bytes. Each task receives only its model's training rows."""
    word_bytes = np.uint64().nbytes
    label_bytes = np.int8().nbytes
    row_sizes = (
        FeatureBundles(model.features, bins.sizes).width * word_bytes + label_bytes
        for model in models
    )
    return max(model.labelled * row_size for model, row_size in zip(models, row_sizes))


def train_model_parallel(
    rows: DataFrame, bins: FeatureBins, models: Sequence[GrowingModel]
) -> None:
    """Train the models in place on ``vector`` and ``labels``. The caller must check the data size."""
    edges = bins.edges
    sizes = bins.sizes
    is_categorical = bins.nominal
    training_order = _order_longest_first(models)
    bundles_by_features = {
        key: FeatureBundles(key, sizes)
        for key in {tuple(model.features) for model in models}
    }

    def pack_model_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Binning in a separate step would require a second Python worker per task.
            all_bins, labels = to_bins(batch["vector"], edges), to_matrix(
                batch["labels"]
            )
            packed = {
                features: bundles.pack(all_bins)
                for features, bundles in bundles_by_features.items()
            }
            for partition_id, model_id in enumerate(training_order):
                is_labelled = labels[model_id] != UNLABELLED
                words = packed[tuple(models[model_id].features)].compress(
                    is_labelled, axis=1
                )
                block = {
                    "words": [words.tobytes()],
                    "labels": [labels[model_id, is_labelled].tobytes()],
                }
                yield pa.record_batch({"turn": np.int32([partition_id])} | block)

    def load_training_data(
        batches: Iterator[pa.RecordBatch],
    ) -> dict[int, list[np.ndarray]]:
        buffers, offsets = {}, Counter()
        for block in (block for batch in batches for block in batch.to_struct_array()):
            model_id = training_order[block["turn"].as_py()]
            row_count = models[model_id].labelled
            width = bundles_by_features[tuple(models[model_id].features)].width
            if model_id not in buffers:
                buffers[model_id] = np.empty((width, row_count), np.uint64), np.empty(
                    row_count, np.int8
                )
            block_labels = np.frombuffer(block["labels"].as_buffer(), np.int8)
            block_words = np.frombuffer(block["words"].as_buffer(), np.uint64)
            (words, labels), dest = buffers[model_id], slice(
                offsets[model_id], offsets[model_id] + len(block_labels)
            )
            words[:, dest], labels[dest] = (
                block_words.reshape(width, len(block_labels)),
                block_labels,
            )
            offsets[model_id] = dest.stop
        return {
            model_id: [buffer[..., : offsets[model_id]] for buffer in buffers[model_id]]
            for model_id in buffers
        }

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, (words, labels) in load_training_data(batches).items():
            model = models[model_id]
            layout = Histograms(model.features, sizes, is_categorical)
            _boost(
                model,
                layout,
                bundles_by_features[tuple(model.features)],
                *_deduplicate_rows(words, labels),
            )
            trees = {"splits": [model.splits.ravel()], "values": [model.values.ravel()]}
            yield pa.record_batch({"model": [model_id]} | trees)

    blocks_df = rows.mapInArrow(
        pack_model_blocks, "turn int, words binary, labels binary"
    )
    partitioned_df = blocks_df.repartitionById(len(models), "turn")
    schema = "model long, splits array<int>, values array<float>"
    # A grouped apply would sort the blocks and keep them in memory alongside their copy during training.
    trained_models = partitioned_df.mapInArrow(train_partition, schema).toArrow()
    for model_id, splits, values in trained_models.to_pandas().itertuples(index=False):
        models[model_id].splits.flat, models[model_id].values.flat = splits, values


def _order_longest_first(models: Sequence[GrowingModel]) -> np.ndarray:
    """Order the models by descending estimated cost to avoid stragglers in the last task wave."""
    costs = [
        model.labelled * len(model.features) * model.splits.size for model in models
    ]
    return np.argsort(np.negative(costs), kind="stable")


def _boost(
    model: GrowingModel,
    layout: Histograms,
    bundles: FeatureBundles,
    words: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray | None = None,
) -> None:
    index = BinIndex.if_small(layout, bundles, words)
    row_slices = row_batch_slices(len(labels))
    build_histograms = _select_histogram_builder(
        layout, bundles, words, model.shape.depth, below_root=bool(index)
    )
    log_odds = np.full(len(labels), model.base)
    grad_hess = np.empty(len(labels), complex)
    histograms = np.empty((2 ** (model.shape.depth - 1), len(layout.owners)), complex)
    while not model.finished:
        for row_slice in row_slices:
            grad_hess[row_slice] = derivatives(log_odds[row_slice], labels[row_slice])
        if copies is not None:
            grad_hess *= copies
        nodes = np.zeros(len(labels), np.uint8)
        if index:
            index.add_up(grad_hess, histograms[:1])
        else:
            build_histograms(None, nodes, grad_hess, histograms[:1])
        for num_nodes in 2 ** np.arange(model.shape.depth):
            split = layout.best_split(
                histograms[:num_nodes], model.shape.l2, model.offered
            )
            model.add(split)
            inside = (
                index.inside(split) if index else _split_mask(bundles, words, split)
            )
            if model.level:
                # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
                outside_hist = histograms[:num_nodes]
                inside_hist = histograms[num_nodes : 2 * num_nodes]
                majority_inside = _majority_side_by_node(inside, nodes, num_nodes)
                build_histograms(
                    np.flatnonzero(inside != majority_inside.take(nodes)),
                    nodes,
                    grad_hess,
                    inside_hist,
                )
                for node in np.flatnonzero(majority_inside):
                    np.subtract(
                        outside_hist[node], inside_hist[node], out=inside_hist[node]
                    )
                outside_hist -= inside_hist
            nodes += np.uint8(num_nodes) * inside
        for row_slice in row_slices:
            log_odds[row_slice] += model.values[model.tree - 1].take(nodes[row_slice])


def _deduplicate_rows(
    words: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray | None, ...]:
    """Deduplicate narrow rows and count their occurrences. Duplicates always have equal derivatives."""
    if len(words) > _MOST_MERGED_WORDS:
        return words, labels, None
    order = np.lexsort((labels, *words))
    words = words.take(order, axis=1)
    labels = labels.take(order)
    is_first = np.ones(len(labels), bool)
    is_first[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0) | (
        labels[1:] != labels[:-1]
    )
    first_indices = np.flatnonzero(is_first)
    return (
        words.take(first_indices, axis=1),
        labels.take(first_indices),
        np.diff(first_indices, append=len(labels)),
    )


def _split_mask(bundles: FeatureBundles, words: np.ndarray, split: Split) -> np.ndarray:
    bins = bundles.bins(words, split.feature)
    return (int(split.low) <= bins) & (bins < int(split.end))


def _majority_side_by_node(
    inside: np.ndarray, nodes: np.ndarray, count: int
) -> np.ndarray:
    sample = slice(None, None, len(nodes) // _ROWS_PER_GUESS + 1)
    return np.bincount(nodes[sample], inside[sample] - 0.5, count) > 0


def _select_histogram_builder(
    layout: Histograms,
    bundles: FeatureBundles,
    words: np.ndarray,
    depth: int,
    below_root: bool,
) -> Callable:
    """Return :meth:`FeatureBundles.add_up` bound to these rows, or a faster equivalent.

    One alternative handles only non-root nodes (``below_root``); the other suits sparse histograms.
    """
    if words.shape[1] >= _FEWEST_LEAF_ROWS * 2**depth:
        if below_root and PairedRows.suits(layout, bundles):
            return PairedRows(layout, bundles, words).add_up
        return partial(bundles.add_up, layout, words)
    cells = layout.cells(bundles.unpack(words, layout.features))

    def build_histograms(
        row_indices: np.ndarray | None,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        histograms: np.ndarray,
    ) -> None:
        selection = slice(None) if row_indices is None else row_indices
        layout.add_up(
            cells[selection], nodes[selection], grad_hess[selection], histograms
        )

    return build_histograms
