"""NumPy and Arrow array utilities shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values or matrix rows in each segment. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and each element's zero-based dense rank."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    is_group_start = np.arange(len(order)) == 0
    for key in keys:
        is_group_start[1:] |= np.diff(key[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], ranks


def sort_and_group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort unsigned hashes and the offsets of each group of equal hashes.

    ``sort`` is much faster than ``argsort``, so each index is packed into its hash's low bits.
    """
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding ``target_size`` by at most its last element."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def text_slices(texts: Texts, target_bytes: int = 2**21) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` to limit memory use. Texts are never split."""
    return slices_by_size(to_numpy(pc.binary_length(texts), 0), target_bytes)


def text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


def to_numpy(
    values: pa.Array | pa.ChunkedArray, fill_value: object = None
) -> np.ndarray:
    filled = values if fill_value is None else values.fill_null(fill_value)
    return filled.to_numpy(zero_copy_only=False)


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return to_numpy(pc.list_flatten(lists))


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each list's offset in the output of :func:`flat`. Null lists count as empty."""
    return lengths_to_offsets(to_numpy(pc.list_value_length(lists), 0))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which Spark copies in bulk, not per element."""
    buffers = [
        None,
        pa.py_buffer(np.int32(offsets * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpacked(segments: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(segments.to_pylist()), dtype)


def utf8_bytes(texts: Texts) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offset. Null texts count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of :func:`utf8_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's offset. Null texts count as empty."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(to_numpy(pc.utf8_length(texts), 0))
