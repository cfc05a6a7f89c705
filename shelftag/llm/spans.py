"""Helpers for span lists, which operators use to report match positions within a text."""

import numpy as np
import pyarrow as pa

from shelftag.llm.arrays import sizes_to_offsets, segment_ids, run_offsets

# Positions are zero-based, and ``end`` is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def span_lists(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted spans over texts concatenated at ``offsets`` to a :data:`SPANS_SCHEMA` column, one row per text."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=len(offsets) - 1)), spans
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each group. Spans must be sorted by group, then start."""
    if not len(starts):
        return starts, ends, groups
    group_shifts = segment_ids(np.diff(run_offsets(groups))) * np.int64(ends.max() + 1)
    running_max_end = np.maximum.accumulate(ends + group_shifts)
    first_indices = np.flatnonzero(
        np.append(True, (starts + group_shifts)[1:] > running_max_end[:-1])
    )
    return (
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        groups[first_indices],
    )
