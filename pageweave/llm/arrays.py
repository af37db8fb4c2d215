"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sum_over_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` by key and return the group total for each element."""
    order = np.argsort(keys)
    totals = np.empty(len(keys), np.int64)
    starts, sizes = runs(keys[order])
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), sizes
    )
    return totals


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query in the ascending `keys`, or `default` if it is missing."""
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(parent_indices: np.ndarray, n_lists: int, values) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive segments of `values` into binary values, which Spark treats as opaque."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and per-row counts. Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def sliding_byte_windows(data: np.ndarray, dtype) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))
