"""Executor-side NumPy helpers for hashes, runs and ragged arrays."""

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def disable_huge_pages() -> None:
    """Disable NumPy's use of huge pages, whose allocation cost outweighs the benefit for short-lived arrays.

    This uses a private API. On NumPy versions without it, the call is a no-op and only performance is affected.
    """
    with contextlib.suppress(AttributeError):
        np._core.multiarray._set_madvise_hugepage(False)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. An idle Python worker would otherwise hold it between tasks."""
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def starts_window(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``length`` elements can start and fit within its segment."""
    is_valid_start = np.ones(offsets[-1], bool)
    tail_sizes = np.minimum(np.diff(offsets), length - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_valid_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the reduced value for each key."""
    order = np.argsort(keys)
    run_starts = run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], reducer.reduceat(values[order], run_starts)


def encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning zero-based indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def index_of(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def lookup_values(
    keys: np.ndarray, known_keys: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value for each key, using ``default`` for keys missing from ``known_keys``."""
    return np.append(values, default)[index_of(keys, known_keys)]


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Slice consecutive segments into chunks of about ``chunk_size`` elements. Empty input yields one empty slice."""
    bounds = run_offsets(offsets[:-1] // chunk_size).tolist()
    return map(slice, bounds, bounds[1:] or [0])
