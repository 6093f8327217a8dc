"""Helpers for ragged arrays, stored as a flat NumPy array of values plus row offsets."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row."""
    return np.diff(sizes_to_offsets(values)[offsets])


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def unpack(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values (zero-copy) and row offsets of an Arrow string or binary array."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets. Inverse of :func:`unpack`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
