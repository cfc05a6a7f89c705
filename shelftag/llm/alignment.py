"""Batched Smith-Waterman local alignment of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from shelftag.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1


class Stretches(NamedTuple):
    """Non-empty word spans for one side of the pairs. Span ``i`` is ``sizes[i]`` words from ``words[starts[i]]``."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Stretches":
        """Select a subset of the spans."""
        return Stretches(self.words, self.starts[indices], self.sizes[indices])

    def backwards(self) -> "Stretches":
        """Reverse the word order of each span."""
        return Stretches(
            self.words[::-1], len(self.words) - self.starts - self.sizes, self.sizes
        )


def align(
    items: Stretches, passages: Stretches, match_scores: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its earliest end offset (exclusive) in the passage.

    The score matrices of all pairs are concatenated horizontally and filled row by row, one row per item word.
    With a linear gap penalty, gaps within a row reduce to a cumulative maximum. ``match_scores`` gives the score
    for matching each word in ``items``, from 0 to :data:`MATCH` (the default).
    """
    match_scores = (
        np.full(len(items.words), MATCH) if match_scores is None else match_scores
    )
    order = np.argsort(-items.sizes, kind="stable")
    items, passages = items.take(order), passages.take(order)
    offsets = sizes_to_offsets(passages.sizes)
    pair_ids = segment_ids(passages.sizes)
    passage_words = passages.words[concat_ranges(passages.starts, passages.sizes)]
    max_item_size = int(items.sizes.max(initial=0))
    # The offset between adjacent pairs exceeds any score, so gaps cannot cross pair boundaries.
    gap_offsets = np.arange(len(passage_words)) * -GAP + pair_ids * np.int64(
        MATCH * max_item_size
    )
    row = np.zeros(len(passage_words), np.int64)
    column_max = np.zeros(len(passage_words), np.int64)
    for position in range(max_item_size):
        num_active = np.count_nonzero(items.sizes > position)
        width = offsets[num_active]
        prev_row = row[:width]
        diagonal = np.roll(prev_row, 1)
        diagonal[offsets[:num_active]] = 0
        word_indices = items.starts[:num_active] + position
        item_word, match_score = (
            np.repeat(values[word_indices], passages.sizes[:num_active])
            for values in (items.words, match_scores)
        )
        diagonal += np.where(passage_words[:width] == item_word, match_score, MISMATCH)
        row = np.maximum(np.maximum(diagonal, prev_row + GAP), 0)
        row = np.maximum.accumulate(row + gap_offsets[:width]) - gap_offsets[:width]
        np.maximum(column_max[:width], row, out=column_max[:width])
    scores = np.maximum.reduceat(column_max, offsets[:-1])
    best_columns = np.flatnonzero(column_max == scores[pair_ids])
    ends = best_columns[np.searchsorted(best_columns, offsets[:-1])] + 1 - offsets[:-1]
    inverse_order = np.argsort(order)
    return scores[inverse_order], ends[inverse_order]
