"""Packed binary blocks that store training rows between passes.

Spark serializes row values to Python one at a time. A block holds thousands of rows in three
binary columns, which makes rereading it for each tree level cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "row_count long, words binary, labels binary, log_odds binary"
_JOINED_ROWS = 2**18


class RowBlock(NamedTuple):
    """Bundled bins with shape (word, row); ``labels`` and ``log_odds`` with shape (model, row)."""

    words: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def to_batch(self) -> pa.RecordBatch:
        columns = {name: [array.tobytes()] for name, array in self._asdict().items()}
        return pa.record_batch({"row_count": [self.words.shape[1]]} | columns)


def read_blocks(batch: pa.RecordBatch) -> Iterator[RowBlock]:
    for row_count, *fields in zip(*batch.columns):
        typed_fields = zip(fields, (np.uint64, np.int8, np.float64))
        arrays = (
            np.frombuffer(field.as_buffer(), dtype) for field, dtype in typed_fields
        )
        yield RowBlock(*(field.reshape(-1, row_count.as_py()) for field in arrays))


def joined(blocks: Iterable[RowBlock]) -> Iterator[RowBlock]:
    """Coalesce blocks into larger ones of bounded size to amortize histogram overhead."""
    buffer = []
    for block in blocks:
        if sum(buffered.words.shape[1] for buffered in buffer) >= _JOINED_ROWS:
            yield RowBlock(*map(np.hstack, zip(*buffer)))
            buffer = []
        buffer.append(block)
    if buffer:
        yield RowBlock(*map(np.hstack, zip(*buffer)))
