"""NumPy helpers for ragged arrays and hashing. A ragged array is stored as flat values plus row start offsets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_HASH_BASE = 0xD1342543DE82EF95
_NUM_CACHED_POWERS = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run, given a mask of run starts."""
    boundaries = np.flatnonzero(np.append(is_run_start, True))
    return boundaries[:-1], boundaries[1:] - 1


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into index ranges. A range may exceed ``target_size``, but by less than the size of its last row."""
    chunk_starts, _ = find_run_bounds(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged byte array, treating nulls as empty."""
    _, offsets, data = (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .take(np.arange(len(texts)))
        .buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and ends. Empty intervals are ignored."""
    non_empty = starts < ends
    starts = np.sort(starts[non_empty])
    ends = np.sort(ends[non_empty])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    first, last = find_run_bounds(is_run_start)
    return starts[first], ends[last]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_intervals(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]`` in a single pass, regardless of overlap."""
    powers, inverses = (
        _get_cached_hash_powers()
        if len(values) < _NUM_CACHED_POWERS
        else _compute_hash_powers(len(values) + 1)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        + (ends - starts).astype(np.uint64) * GOLDEN_RATIO_64
    )


def pack_byte_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Pack the ``ngram_size`` bytes (at most 8) at each position into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        256**ngram_size - 1
    )


def _compute_hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@lru_cache(maxsize=1)
def _get_cached_hash_powers() -> list[np.ndarray]:
    return _compute_hash_powers(_NUM_CACHED_POWERS)
