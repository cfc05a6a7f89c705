"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if every shorter window inside it does, so the full set of windows is
counted only at a short initial length. Repeated windows are extended to twice the length and counted again,
until no candidates remain or the target length is reached. The last step uses overlapping windows if the
target length is not exactly twice the previous one.

Words are split on space, tab, line feed, vertical tab, form feed and carriage return. Pruning produces
no false negatives. At the final level, windows are compared by their 64-bit hashes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from shelftag.llm.blocks import (
    BLOCK_BYTES,
    NULL_ID,
    KEY_VALUE_SCHEMA,
    Blocks,
    GlobalHashCounts,
    MinDocIds,
    get_doc_ids,
)
from shelftag.llm.spans import SPANS_SCHEMA, merge_spans, span_lists
from shelftag.llm.tables import stage
from shelftag.llm.texts import Texts, Words, word_spans

WINDOW_WORDS = 13
INITIAL_WINDOW_LENGTH = 4


def remove_repeated_windows(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    first_length: int = INITIAL_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``window_size`` words that also occurs in a document with a smaller id.

    Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words,
    joined by single spaces) and ``removed`` (spans of word indices). Windows are matched on the original text.

    A null text has no words, and nothing is removed from a text shorter than the window. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching. A very long
    text is processed whole, in a single task. Empty input produces an empty result, and other columns are ignored.
    """
    if min(window_size, first_length) < 1:
        raise ValueError("A window has at least one word")
    blocks = Blocks.of(documents, block_bytes)
    counts = GlobalHashCounts(blocks.route)
    min_doc_ids = MinDocIds(blocks.route)
    for length, repeated_windows in _levels(blocks, min(first_length, window_size)):
        if 2 * length >= window_size:
            break

    def emit_candidates(block_id: int, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        words = Words.of(Texts.of(rows["text"]))
        starts = _candidate_window_starts(
            words,
            _repeated_window_mask(words, counts, lookup, length),
            length,
            window_size,
        )
        return min_doc_ids.report(
            block_id,
            words.window_hashes(window_size)[starts],
            get_doc_ids(rows)[words.rows()[starts]],
        )

    def remove_duplicates(_: int, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        texts = Texts.of(rows["text"])
        words = Words.of(texts)
        doc_ids = np.repeat(get_doc_ids(rows), words.counts)
        is_duplicate = (
            min_doc_ids.read(lookup, words.window_hashes(window_size)) < doc_ids
        ) & (doc_ids != NULL_ID)
        starts = np.flatnonzero(is_duplicate & words.starts_window(window_size))
        return _remove_spans(
            rows,
            texts,
            words,
            *merge_spans(starts, starts + window_size, words.rows()[starts]),
        )

    first_occurrences = min_doc_ids.total(
        blocks.receive(repeated_windows, emit_candidates, KEY_VALUE_SCHEMA)
    )
    return blocks.receive(
        first_occurrences,
        remove_duplicates,
        f"doc_id bigint, n_words bigint, n_removed bigint, kept_text string, removed {SPANS_SCHEMA}",
    )


def find_longest_repeats(
    documents: DataFrame,
    *,
    first_length: int = INITIAL_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure repeat lengths by doubling the window until no candidates remain, to help choose a window size.

    Returns ``repeat_words`` for each distinct ``doc_id`` with a repeat: the largest tested length at which
    one of its windows occurs again, in the same or another row.
    """
    blocks = Blocks.of(documents, block_bytes)
    counts = GlobalHashCounts(blocks.route)
    level_dfs = (
        repeated.withColumn("length", F.lit(length))
        for length, repeated in _levels(blocks, first_length)
    )
    all_levels = functools.reduce(DataFrame.unionByName, level_dfs)

    def compute_max_lengths(_: int, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        words = Words.of(Texts.of(rows["text"]))
        max_lengths = np.zeros(rows.num_rows, np.int64)
        for length in sorted(pc.unique(lookup["length"]).to_pylist()):
            is_repeated = _repeated_window_mask(
                words, counts, lookup.filter(pc.equal(lookup["length"], length)), length
            )
            max_lengths[segment_sums(is_repeated, words.offsets) > 0] = length
        return pa.table({"doc_id": rows["doc_id"], "reached": max_lengths})

    repeat_lengths = blocks.receive(
        all_levels, compute_max_lengths, "doc_id bigint, reached bigint"
    ).filter("reached > 0")
    return repeat_lengths.groupBy("doc_id").agg(F.max("reached").alias("repeat_words"))


def _levels(blocks: Blocks, length: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its repeated windows, up to and including the first length with none.

    Each level is materialized, so only one level's shuffle files are on disk at a time.
    """
    repeated_windows = stage(_find_initial_repeats(blocks, length), "repeated-windows")
    yield length, repeated_windows
    while not repeated_windows.isEmpty():
        repeated_windows = stage(
            _find_doubled_repeats(blocks, repeated_windows, length), "repeated-windows"
        )
        length = 2 * length
        yield length, repeated_windows


def _find_initial_repeats(blocks: Blocks, length: int) -> DataFrame:
    """Count all windows of ``length`` words and return the repeated ones for each block."""
    counts = GlobalHashCounts(blocks.route)

    def count_windows(block_id: int, rows: pa.Table) -> pa.Table:
        words = Words.of(Texts.of(rows["text"]))
        return counts.report(
            block_id, words.window_hashes(length)[words.starts_window(length)]
        )

    return counts.total(blocks.apply(count_windows, KEY_VALUE_SCHEMA))


def _find_doubled_repeats(
    blocks: Blocks, repeated_windows: DataFrame, length: int
) -> DataFrame:
    """Find the repeated windows of ``2 * length`` words, given the repeated windows of ``length`` words."""
    counts = GlobalHashCounts(blocks.route)

    def count_candidates(block_id: int, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        words = Words.of(
            Texts.of(rows["text"] if lookup.num_rows else rows["text"][:0])
        )
        starts = _candidate_window_starts(
            words,
            _repeated_window_mask(words, counts, lookup, length),
            length,
            2 * length,
        )
        return counts.report(block_id, words.window_hashes(2 * length)[starts])

    return counts.total(
        blocks.receive(repeated_windows, count_candidates, KEY_VALUE_SCHEMA)
    )


def _repeated_window_mask(
    words: Words, counts: GlobalHashCounts, lookup: pa.Table, length: int
) -> np.ndarray:
    return (counts.read(lookup, words.window_hashes(length)) > 1) & words.starts_window(
        length
    )


def _candidate_window_starts(
    words: Words, is_repeated: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Return the start indices of ``target_length``-word windows whose ``length``-word subwindows all repeat."""
    n_subwindows = target_length - length + 1
    starts = np.flatnonzero(is_repeated & words.starts_window(target_length))
    prefix_sums = sizes_to_offsets(is_repeated)
    return starts[
        prefix_sums[starts + n_subwindows] - prefix_sums[starts] == n_subwindows
    ]


def _remove_spans(
    rows: pa.Table,
    texts: Texts,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    row_indices: np.ndarray,
) -> pa.Table:
    keep_mask = np.ones(len(words.hashes), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    n_kept = segment_sums(keep_mask, words.offsets)
    byte_offsets, sizes = word_spans(texts)
    kept_words = (
        texts.cut(byte_offsets[keep_mask], sizes[keep_mask])
        .to_arrow()
        .view(pa.string())
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "kept_text": pc.binary_join(
                pa.ListArray.from_arrays(sizes_to_offsets(n_kept), kept_words), " "
            ),
            "removed": span_lists(starts, ends, row_indices, words.offsets),
        }
    )
