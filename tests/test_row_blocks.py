"""Tests that distributed training rows are stored and reread as packed blocks."""

import numpy as np
import pyarrow as pa

from propensa.models import by_rows, row_blocks
from propensa.models.boosting import Task
from propensa.models.row_blocks import RowBlock, joined, read_blocks
from propensa.operators.skew import BROADCAST_BYTES
from propensa.settings import BoostingConfig
from tests.test_boosting import assert_same_trees, fit, make_synthetic_data, to_spark


def test_blocks_are_merged_until_size_threshold_and_preserve_rows(monkeypatch):
    monkeypatch.setattr(row_blocks, "_JOINED_ROWS", 5)
    values = np.arange(24).reshape(2, 12)
    full_block = RowBlock(np.uint64(values[:1]), np.int8(values % 3 - 1), values / 7)
    batches = [
        RowBlock(*(field[:, start : start + 4] for field in full_block)).to_batch()
        for start in (0, 4, 8)
    ]
    blocks = list(joined(read_blocks(pa.concat_batches(batches))))
    assert [block.words.shape[1] for block in blocks] == [8, 4]
    for chunks, expected in zip(zip(*blocks), full_block):
        np.testing.assert_array_equal(np.hstack(chunks), expected)


def test_training_pass_reads_blocks_instead_of_rows(spark, set_conf, monkeypatch):
    def spy_sum_level(blocks_df, *args, original=by_rows.sum_level, **kwargs):
        record_counts.append(blocks_df.count())
        return original(blocks_df, *args, **kwargs)

    train_df = to_spark(spark, make_synthetic_data(900, seed=6))
    record_counts = []
    tasks = [
        Task(
            "score", "additive", BoostingConfig(trees=1, depth=2, rate=0.5), ["a", "b"]
        )
    ]
    model_parallel = fit(train_df, tasks)
    set_conf({BROADCAST_BYTES: 0})
    monkeypatch.setattr(by_rows, "sum_level", spy_sum_level)
    assert_same_trees(
        fit(train_df, tasks).boosters["score"], model_parallel.boosters["score"]
    )
    assert max(record_counts) <= spark.sparkContext.defaultParallelism
