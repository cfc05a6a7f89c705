"""Suffix sorting for a single shard by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from shelftag.llm.arrays import run_offsets
from shelftag.llm.texts import Texts

GRAM_BYTES = 8


def sort_suffixes(text: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text.data``, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix compared so far, and a pointer is the start
    index of a suffix's bucket. Suffixes are first bucketed by their leading q-gram. Each bucket with multiple
    suffixes is then sorted by the pointers of the suffixes at a later offset, and split. Pointers are updated in
    place, so the next iteration reuses them and doubles the prefix length. On return, two suffixes of at least
    ``depth`` bytes have the same pointer if and only if those bytes are equal.
    """
    size = len(text.data)
    sorted_depth = min(GRAM_BYTES, depth)
    suffixes = np.arange(size, dtype=np.int32)
    pointers = np.full(size + depth, -1, np.int32)
    grams = text.octets().byteswap() >> np.uint64(64 - 8 * sorted_depth)
    unsorted = _refine_buckets(suffixes, pointers, suffixes.copy(), grams)
    while sorted_depth < depth and len(unsorted):
        offset = min(sorted_depth, depth - sorted_depth)
        members = suffixes[unsorted]
        keys = (pointers[members].astype(np.int64) << 32) + pointers[members + offset]
        unsorted = _refine_buckets(suffixes, pointers, unsorted, keys)
        sorted_depth += offset
    return suffixes, pointers[:size]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at ``indices`` by ``keys`` in place, and return the indices that still share a bucket."""
    order = np.argsort(keys)
    bucket_offsets = run_offsets(keys[order])
    sizes = np.diff(bucket_offsets)
    members = suffixes[indices][order]
    suffixes[indices] = members
    pointers[members] = np.repeat(indices[bucket_offsets[:-1]], sizes)
    return indices[np.repeat(sizes > 1, sizes)]
