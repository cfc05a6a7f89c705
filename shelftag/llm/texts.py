"""Batches of texts stored as contiguous byte arrays, with vectorized tokenization and word hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftag.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    starts_window,
    chunk_slices,
    segment_sums,
)

# Byte-level operations run on chunks of about this size so the data stays in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated byte strings. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty strings."""
        values = pc.cast(column, pa.large_binary())
        values = values.fill_null(b"") if values.null_count else values
        if isinstance(values, pa.ChunkedArray):
            values = (
                values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
            )
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def slices(self, chunk_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield the texts in order, in chunks of about ``chunk_bytes`` bytes, without splitting any text."""
        for row_slice in chunk_slices(self.offsets, chunk_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | (self.data - np.uint8(0x41) < 26).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def framed(self, prefix: bytes, suffix: bytes) -> "Texts":
        """Wrap each text in ``prefix`` and ``suffix``."""
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, b"")
        )

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Extract the given byte spans of ``data`` as separate texts."""
        offsets = sizes_to_offsets(sizes)
        parts = [
            self.data[concat_ranges(starts[chunk], sizes[chunk])]
            for chunk in chunk_slices(offsets, SLICE_BYTES)
        ]
        return Texts(np.concatenate(parts), offsets)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each given byte span of ``data``. Spans must be non-empty."""
        chunks = self.octets()
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
        tail_chunks = (
            chunks[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64)),
            sizes_to_offsets(n_tail_chunks),
        )
        return mix64(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


@dataclass(frozen=True)
class Words:
    """The concatenated 64-bit word hashes of a batch of texts. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split the texts on whitespace and hash each word."""
        hashes, counts = [], []
        for chunk in texts.slices():
            starts, sizes = word_spans(chunk)
            hashes.append(chunk.hash_spans(starts, sizes))
            counts.append(np.diff(np.searchsorted(starts, chunk.offsets)))
        return cls(np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts)))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``length`` words within their text."""
        return starts_window(self.offsets, length)

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the window of ``length`` words starting at each word. See :meth:`starts_window` for validity."""
        hashes, current_length = self.hashes, 1
        while current_length < length:
            step = min(current_length, length - current_length)
            combined = hashes * GOLDEN_RATIO_64
            combined ^= combined >> 29
            combined[:-step] += hashes[step:]
            hashes = mix64(combined)
            current_length = current_length + step
        return hashes


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset in ``texts.data`` and its length in bytes."""
    is_word_byte = ~is_space(texts.data)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
