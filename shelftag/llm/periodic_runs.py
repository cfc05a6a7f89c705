"""Detect and collapse periodic repetitions in text using sparse dynamic programming over diagonals.

A *run* is a maximal span in which words ``period`` apart are equal and which has no smaller period.
When a text is aligned with itself, a run is a contiguous series of matches on the diagonal of that
lag. Words are scanned from left to right. Each earlier occurrence of a word increments the match length of its
lag. An active lag ends when a word does not continue it, and is emitted immediately if it is long enough.

A text of one repeated word has quadratically many pairs of occurrences, so pairs that cannot be part of a run are
pruned first. A run contains its period at least three times, so an occurrence at lag ``q`` matters only once its
context (the last ``q`` words, rounded up to a power of two) also matches, and only the nearest such occurrence
can belong to a smallest period. This leaves at most one occurrence per word and power of two, without missing any run.
Words and contexts are compared exactly rather than by hash. No shuffle is required.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.llm.arrays import (
    encode,
    sizes_to_offsets,
    segment_ids,
    release_memory,
    run_offsets,
    segment_sums,
    disable_huge_pages,
)
from shelftag.llm.texts import Texts, word_spans

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
_LOW_32_BITS = 0xFFFFFFFF


def find_periodic_runs(
    documents: DataFrame, *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` of each ``text``, and ``collapsed_text`` with the repeats removed.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalization. ``runs`` lists the
    ``start``, ``length`` and ``period`` of each run of at least ``min_words`` words and ``min_repeats`` periods, sorted
    by start and then period. Runs may overlap or be nested. A word is dropped if it falls after the first period of
    any run containing it, and the remaining words are joined by single spaces.

    A null or blank text has no runs and collapses to ''. A very long text is scanned in full, in O(n log n) steps.
    Rows are processed independently, so IDs may be null or duplicated. All rows and other columns are preserved, but
    existing columns with these three names are replaced. Empty input gives an empty result.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times")

    def scan_batch(texts: pa.Array) -> pa.Array:
        disable_huge_pages()
        results = pa.concat_arrays(
            [
                _detect_runs(chunk, min_words, min_repeats)
                for chunk in Texts.of(texts).slices()
            ]
        )
        release_memory()
        return results

    # Marked nondeterministic so that Spark does not inline the UDF into a downstream filter and scan each text twice.
    scan_udf = F.arrow_udf(scan_batch, _RESULT_SCHEMA).asNondeterministic()
    scanned = documents.withColumn("runs", scan_udf(F.col("text").cast("string")))
    return scanned.withColumns(
        {name: F.col(f"runs.{name}") for name in ("n_words", "runs", "collapsed_text")}
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def scan_diagonals(
    matches: Iterable[tuple[int, int, int]], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each diagonal that is long enough, as soon as it ends.

    ``matches`` must be sorted by word position. Each holds a word's position, the lag to an earlier occurrence, and the
    number of words up to that position that are known to match at that lag.
    """
    active: dict[int, int] = {}
    prev_position = -1
    sentinel = [(None, ())]
    for position, occurrences in itertools.chain(
        itertools.groupby(matches, itemgetter(0)), sentinel
    ):
        extendable = active if position == prev_position + 1 else {}
        next_active = {
            lag: extendable.pop(lag, known_length - 1) + 1
            for _, lag, known_length in occurrences
        }
        for lag, match_length in active.items():
            if lag + match_length >= max(min_words, min_repeats * lag):
                yield prev_position + 1 - match_length - lag, lag + match_length, lag
        active, prev_position = next_active, position


def _find_matches(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Find the earlier occurrences that can be part of a run, given concatenated texts with one code per word.

    A context's ID is derived from the IDs of its two halves. Only contexts that recur within their text are doubled.
    """
    text_starts = np.repeat(offsets[:-1], np.diff(offsets))
    positions = np.arange(len(codes))
    context_ids = codes
    context_size = 1
    match_arrays = [np.zeros((3, 0), np.int64)]
    while len(positions):
        sorted_keys = np.sort(context_ids.astype(np.int64) << 32 | positions)
        positions = sorted_keys & _LOW_32_BITS
        counts = np.diff(run_offsets(sorted_keys >> 32, text_starts[positions]))
        context_ids = segment_ids(counts)
        lags = np.diff(positions)
        is_match = (
            (context_ids[1:] == context_ids[:-1])
            & (lags > context_size // 2)
            & (lags <= context_size)
        )
        match_arrays.append(
            np.stack(
                [
                    positions[1:][is_match],
                    lags[is_match],
                    np.full(is_match.sum(), context_size),
                ]
            )
        )

        is_repeated = np.repeat(counts > 1, counts)
        id_by_position = np.full(len(codes), -1)
        positions = positions[is_repeated]
        id_by_position[positions] = context_ids[is_repeated]
        positions = positions[positions - context_size >= text_starts[positions]]
        positions = positions[id_by_position[positions - context_size] >= 0]
        context_ids, _ = encode(
            id_by_position[positions - context_size] << 32 | id_by_position[positions]
        )
        context_size *= 2
    matches = np.hstack(match_arrays)
    return zip(*matches[:, np.argsort(matches[0])].tolist())


def _detect_runs(texts: Texts, min_words: int, min_repeats: int) -> pa.Array:
    starts, sizes = word_spans(texts)
    offsets = np.searchsorted(starts, texts.offsets)
    bounds = np.append(np.column_stack([starts, starts + sizes]), len(texts.data))
    words = Texts(texts.data, bounds).to_arrow().take(np.arange(0, 2 * len(starts), 2))

    detected_runs = scan_diagonals(
        _find_matches(encode(words)[0], offsets), min_words, min_repeats
    )
    start, length, period = (
        np.array(sorted(detected_runs, key=itemgetter(0, 2)), np.int64).reshape(-1, 3).T
    )
    list_offsets = np.searchsorted(start, offsets)
    relative_start = start - np.repeat(offsets[:-1], np.diff(list_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )

    repeat_starts, repeat_ends = (
        np.bincount(start + size, minlength=len(words) + 1) for size in (period, length)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(segment_sums(keep_mask, offsets)), words.filter(keep_mask)
    )
    columns = {
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(list_offsets, runs),
        "collapsed_text": pc.binary_join(retained_words, b" ").view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
