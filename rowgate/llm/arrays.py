"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array.

Each list is a *segment*. ``bounds`` holds the offsets, with one more entry than there are segments,
so segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=sums.dtype
    )
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their bounds.

    The segments of ``values`` are sorted in place.
    """
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split into contiguous index ranges, each weighing under ``limit`` without its last entry."""
    return list(pairwise(run_bounds(lengths_to_bounds(weights)[:-1] // limit).tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string or binary column without nulls into ``dtype`` values and segment bounds."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each segment."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def to_structs(**fields) -> pa.StructArray:
    """Build a struct column with one field per keyword argument."""
    return pa.record_batch(fields).to_struct_array()


def to_lists(values, bounds: np.ndarray) -> pa.ListArray:
    """Build a list column with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
