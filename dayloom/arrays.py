"""Conversions between Arrow list columns and NumPy matrices, used by executor-side helpers."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch, np.ndarray, range)


def iter_slices(rows: Rows, size: int) -> Iterator[Rows]:
    """Yield non-empty slices of at most ``size`` rows to limit the memory used by intermediate arrays."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows, preserving order. The last table may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        while n_buffered >= size:
            table = pa.Table.from_batches(buffered)
            yield table[:size]
            buffered = table[size:].to_batches()
            n_buffered = n_buffered - size
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column of packed ``dtype`` values into a single read-only array."""
    return np.frombuffer(b"".join(value.as_buffer() for value in packed), dtype)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
