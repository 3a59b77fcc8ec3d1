"""Executor-side helpers for Arrow batches and ragged NumPy arrays.

A ragged array is a pair of flat `values` and `offsets`: row `i` is `values[offsets[i]:offsets[i + 1]]`. It is shuffled
as a single binary column, which the JVM copies without deserializing the elements.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    most_bytes: int = 1024**2,
    most_rows: int = 1 << 16,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `most_rows` rows and under `most_bytes` bytes in `column`.

    The byte limit excludes the last row of each slice.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            slice_ids = (
                sizes_to_offsets(sizes)[:-1] // most_bytes
                + np.arange(batch.num_rows) // most_rows
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(slice_ids)), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values, which may be vectors. An empty row sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as a binary column."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into a ragged array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
