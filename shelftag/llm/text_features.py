"""Fixed-length, language-agnostic text style features, each roughly in the range 0 to 1."""

import numpy as np

from shelftag.llm.arrays import count_values, segment_ids
from shelftag.llm.texts import Texts, Words, word_spans

WORD_BUCKETS = 128
# Word lengths are clipped to this value.
MAX_WORD_LENGTH = 23
REPEAT_LENGTHS = (1, 2, 5)
N_FEATURES = 256 + WORD_BUCKETS + MAX_WORD_LENGTH + 1 + 2 * len(REPEAT_LENGTHS) + 3


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a vector of :data:`N_FEATURES` features and the word count for each text.

    The features are the square roots of the relative frequencies of bytes, word hash buckets and word lengths;
    for words and short n-grams, the duplicate fraction overall and for the most frequent one; the fraction of
    words equal to the previous word; and two measures of text length.
    """
    starts, sizes = word_spans(texts)
    words = Words(
        texts.lowered().hash_spans(starts, sizes),
        np.searchsorted(starts, texts.offsets),
    )
    row_indices, n_words = words.rows(), words.counts
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    columns = [
        _sqrt_frequencies(texts.data, texts.sizes, 256),
        _sqrt_frequencies(
            (words.hashes % WORD_BUCKETS).view(np.int64), n_words, WORD_BUCKETS
        ),
        _sqrt_frequencies(
            np.minimum(sizes, MAX_WORD_LENGTH), n_words, MAX_WORD_LENGTH + 1
        ),
        *(_repetition_features(words, length) for length in REPEAT_LENGTHS),
        np.bincount(row_indices[1:][repeats_previous], minlength=len(texts))
        / n_words.clip(min=1),
        np.log1p(n_words) / 10,
        1 / np.sqrt(1 + n_words),
    ]
    return np.column_stack(columns), n_words


def _sqrt_frequencies(values: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        len(sizes), n_bins
    )
    return np.sqrt(counts / sizes.clip(min=1)[:, None])


def _repetition_features(words: Words, length: int) -> np.ndarray:
    """Return, per text, the fractions of word n-grams that repeat any earlier one and the most frequent one."""
    n_texts = len(words.counts)
    n_ngrams = (words.counts - length + 1).clip(min=0)
    ngram_hashes = words.window_hashes(length)[words.starts_window(length)]
    unique_keys, counts = count_values(
        segment_ids(n_ngrams).astype(np.uint64) << 40 | ngram_hashes >> 24
    )
    row_indices = (unique_keys >> 40).view(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, row_indices, counts - 1)
    return (
        np.column_stack([np.bincount(row_indices, counts - 1, n_texts), max_repeats])
        / n_ngrams.clip(min=1)[:, None]
    )
