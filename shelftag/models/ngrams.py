"""Vectorised n-gram hashing for batches of texts, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa

from shelftag.arrow import unpack_lists, list_sizes

_SEED = 42


def ngram_buckets(texts: pa.Array, salt: int, n_buckets: int) -> pa.Array:
    """Return the hash buckets of each text's character unigrams, then its bigrams. '' counts as one character.

    The result matches :func:`~shelftag.functions.tokens.hashed_ngrams`, whose lambda Spark interprets once per n-gram.
    """
    texts = unpack_lists(texts.cast(pa.large_binary()), np.int8)
    data = texts.flatten().to_numpy()
    byte_offsets = np.append(0, list_sizes(texts).cumsum())
    # As signed integers, UTF-8 continuation bytes are exactly the values below -64.
    char_starts = np.append(np.flatnonzero(data >= -64), len(data))
    char_offsets = np.searchsorted(char_starts, byte_offsets)
    char_counts = np.diff(char_offsets)
    ngram_counts = np.maximum(2 * char_counts - 1, 1)
    offsets = np.append(0, ngram_counts.cumsum())
    position = np.arange(offsets[-1]) - offsets[:-1].repeat(ngram_counts)
    n_chars = char_counts.repeat(ngram_counts)
    is_bigram = position >= n_chars
    first_char = char_offsets[:-1].repeat(ngram_counts) + position - is_bigram * n_chars
    hashes = _murmur3_hash(
        data,
        char_starts[first_char],
        char_starts[first_char + (1 + is_bigram) * (n_chars > 0)],
        salt,
    )
    return pa.LargeListArray.from_arrays(offsets, hashes.view(np.int32) % n_buckets)


def _murmur3_hash(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int
) -> np.ndarray:
    """Hash the salt, then each slice of up to eight bytes, with MurmurHash3. Tail bytes are mixed in one at a time."""
    padded = np.append(data, np.zeros(8, np.int8))
    sizes = (ends - starts).astype(np.uint32)
    words = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    state = _murmur3_finalise(
        _murmur3_mix(np.array([_SEED], np.uint32), np.array([salt], np.uint32)), 4
    )
    for offset in 0, 4:
        state = np.where(
            sizes >= offset + 4, _murmur3_mix(state, words[offset:].take(starts)), state
        )
    tail_starts = ends - (sizes & 3)
    for offset in range(3):
        state = np.where(
            sizes & 3 > offset,
            _murmur3_mix(state, padded[offset:].take(tail_starts).astype(np.uint32)),
            state,
        )
    return _murmur3_finalise(state, sizes)


def _murmur3_mix(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    words = words * 0xCC9E2D51
    state = state ^ (words << 15 | words >> 17) * 0x1B873593
    return (state << 13 | state >> 19) * 5 + 0xE6546B64


def _murmur3_finalise(state: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    state = state ^ sizes
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
