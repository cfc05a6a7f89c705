"""Byte-exact substring deduplication with sharded suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned into
shards so that any two with the same first ``length`` bytes are always co-located:

1. A suffix's *anchor* is its minimizer: the minimum hash of the q-grams within those bytes. Adjacent
   suffixes usually share an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted globally. A segment whose anchor occurs once has no match and is not shuffled.
3. The remaining segments are partitioned by anchor. To avoid skew, segments with a hot anchor are split into
   single suffixes, which are partitioned by all ``length`` bytes. Each block deduplicates segments before sending.
4. Each shard sorts its suffixes by bucket-pointer refinement. A suffix is a repeat if its final bucket
   contains a suffix from a smaller ``doc_id``.

Hashes are used only for partitioning. Repeats are detected by comparing the actual bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftag.llm.arrays import (
    GOLDEN_RATIO_64,
    encode,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    starts_window,
)
from shelftag.llm.blocks import (
    BLOCK_BYTES,
    NULL_ID,
    KEY_VALUE_SCHEMA,
    Blocks,
    GlobalHashCounts,
    Route,
    hash_to_bucket,
    map_groups,
    get_doc_ids,
)
from shelftag.llm.parcels import message_schema, record_sources, unpack_column
from shelftag.llm.spans import SPANS_SCHEMA, merge_spans, span_lists
from shelftag.llm.suffix_buckets import sort_suffixes
from shelftag.llm.texts import Texts

MATCH_BYTES = 50
# An anchor with more segments than this is a hot key: its segments alone would fill a shard.
HOT_SEGMENTS = 1 << 15
# Segments overlap and sorting needs about 50 bytes of memory per input byte, so use more shards than blocks.
SHARDS_PER_BLOCK = 4

_POSITIONS_PER_BATCH = 1 << 15
_NO_ORIGINAL = -1
_SEGMENTS_SCHEMA = message_schema("starts", "counts", "originals", "ids", "bytes")
_MATCHES_SCHEMA = message_schema("starts", "counts", "originals")


class _Segments(NamedTuple):
    """Runs of ``counts`` consecutive suffixes at byte offsets ``starts`` in a block, with their partitioning hashes."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> "_Segments":
        return _Segments(*(column[selector] for column in self))


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = MATCH_BYTES,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_segments: int = HOT_SEGMENTS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns, for each input row, ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans
    of removed bytes) and ``kept`` (the remaining bytes; binary, because a span may end mid-character).
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Rows with the same id are not
    deduplicated against each other. Rows with a null id are unchanged and cause no removals in other rows. A very
    long text is processed in full by a single task. Empty input gives an empty result, and other columns are ignored.
    """
    if length < 2:
        raise ValueError("A match has at least two bytes")
    blocks = Blocks.of(documents, block_bytes)
    anchor_counts = GlobalHashCounts(blocks.route)
    shards = Route.to(documents.sparkSession, SHARDS_PER_BLOCK * blocks.count)

    def count_anchors(block: int, rows: pa.Table) -> pa.Table:
        return anchor_counts.report(
            block, _build_segments(Texts.of(_sort_rows(rows)["text"]), length).anchors
        )

    def send_segments(block: int, rows: pa.Table, count_messages: pa.Table) -> pa.Table:
        rows = _sort_rows(rows)
        texts = Texts.of(rows["text"])
        segments = _build_segments(texts, length)
        frequencies = anchor_counts.read(count_messages, segments.anchors)
        is_hot = frequencies > hot_segments
        shared, shared_duplicates = _deduplicate_segments(
            texts, segments.take((frequencies > 1) & ~is_hot), length
        )
        hot, hot_duplicates = _deduplicate_segments(
            texts, segments.take(is_hot), length
        )
        suffixes, suffix_duplicates = _deduplicate_segments(
            texts, _split_into_suffixes(texts, hot, length), length
        )
        segment_messages = [
            _pack_segments(block, subset, texts, get_doc_ids(rows), length, shards)
            for subset in (shared, suffixes)
        ]
        duplicates = np.hstack([shared_duplicates, hot_duplicates, suffix_duplicates])
        return pa.concat_tables(
            [*segment_messages, _pack_duplicate_refs(block, *duplicates, shards)]
        )

    def sort_shard(shard: int, messages: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, messages, length, shards)

    def remove_block_repeats(_: int, rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _remove_repeats(_sort_rows(rows), matches, length)

    segments_df = blocks.receive(
        anchor_counts.total(blocks.apply(count_anchors, KEY_VALUE_SCHEMA)),
        send_segments,
        _SEGMENTS_SCHEMA,
    )
    matches_df = shards.deliver(
        map_groups(shards.deliver(segments_df), "target", sort_shard, _MATCHES_SCHEMA)
    )
    return blocks.receive(
        matches_df,
        remove_block_repeats,
        f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {SPANS_SCHEMA}, kept binary",
    )


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, so that byte positions are stable across passes."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _row_index_at(texts: Texts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, positions, side="right") - 1


def _build_segments(texts: Texts, length: int) -> _Segments:
    """Group all suffixes with at least ``length`` bytes left in their text into runs that share an anchor."""
    octets = texts.octets()
    has_full_window = starts_window(texts.offsets, length)
    batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for batch_start in range(0, len(octets) - length + 1, _POSITIONS_PER_BATCH):
        anchors = _minimizer_hashes(
            octets[batch_start : batch_start + _POSITIONS_PER_BATCH + length - 1],
            length,
        )
        is_valid = has_full_window[batch_start : batch_start + len(anchors)]
        runs = run_offsets(anchors, is_valid)
        starts = runs[:-1][is_valid[runs[:-1]]]
        counts = np.diff(runs)[is_valid[runs[:-1]]]
        batches.append((batch_start + starts, counts, mix64(anchors[starts])))
    return _Segments(*map(np.concatenate, zip(*batches)))


def _minimizer_hashes(octets: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum q-gram hash in each window of ``length`` bytes, with q about half the window length."""
    gram_size = min(length, max(8, length // 16 * 8))
    octet_hashes = mix64(octets << np.uint64(8 * max(0, 8 - gram_size)))
    min_hashes = octet_hashes[: len(octets) - gram_size + 1]
    for offset in range(8, gram_size, 8):
        min_hashes = (
            min_hashes * GOLDEN_RATIO_64
            + octet_hashes[offset : offset + len(min_hashes)]
        )
    covered, n_grams = 1, length - gram_size + 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _split_into_suffixes(texts: Texts, segments: _Segments, length: int) -> _Segments:
    starts = concat_ranges(segments.starts, segments.counts)
    return _Segments(
        starts,
        np.ones_like(starts),
        texts.hash_spans(starts, np.full_like(starts, length)),
    )


def _deduplicate_segments(
    texts: Texts, segments: _Segments, length: int
) -> tuple[_Segments, np.ndarray]:
    """Return the first occurrence of each distinct segment, and each duplicate's start, count and original's start."""
    codes, _ = encode(
        texts.cut(segments.starts, segments.counts + length - 1).to_arrow()
    )
    originals = segments.starts[np.unique(codes, return_index=True)[1][codes]]
    is_duplicate = originals != segments.starts
    return (
        segments.take(~is_duplicate),
        np.stack([segments.starts, segments.counts, originals])[:, is_duplicate],
    )


def _pack_segments(
    block: int,
    segments: _Segments,
    texts: Texts,
    ids: np.ndarray,
    length: int,
    shards: Route,
) -> pa.Table:
    return shards.pack(
        block,
        hash_to_bucket(segments.anchors, shards.places),
        **_pack_runs(
            segments.starts,
            segments.counts,
            np.full_like(segments.starts, _NO_ORIGINAL),
        ),
        ids=ids[_row_index_at(texts, segments.starts)],
        bytes=texts.cut(segments.starts, segments.counts + length - 1),
    )


def _pack_duplicate_refs(
    block: int,
    starts: np.ndarray,
    counts: np.ndarray,
    originals: np.ndarray,
    shards: Route,
) -> pa.Table:
    """Pack duplicate segments as references without bytes, which a shard passes back to their block unchanged."""
    empty_texts = Texts(np.zeros(0, np.uint8), np.zeros(len(starts) + 1, np.int64))
    target_shards = np.full_like(starts, SHARDS_PER_BLOCK * block)
    return shards.pack(
        block,
        target_shards,
        **_pack_runs(starts, counts, originals),
        ids=np.zeros_like(starts),
        bytes=empty_texts,
    )


def _pack_runs(
    starts: np.ndarray, counts: np.ndarray, originals: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "starts": np.int32(starts),
        "counts": np.int32(counts),
        "originals": np.int32(originals),
    }


def _unpack_runs(messages: pa.Table) -> list[np.ndarray]:
    return [
        unpack_column(messages, column, np.int32)
        for column in ("starts", "counts", "originals")
    ]


def _find_shard_repeats(
    shard: int, messages: pa.Table, length: int, shards: Route
) -> pa.Table:
    """Return messages for each source block with its runs of repeated suffixes and its duplicate references."""
    starts, counts, originals = _unpack_runs(messages)
    blocks = record_sources(messages, "starts", np.int32)
    is_duplicate = originals != _NO_ORIGINAL
    duplicate_refs = shards.pack(
        shard,
        blocks[is_duplicate],
        **_pack_runs(
            starts[is_duplicate], counts[is_duplicate], originals[is_duplicate]
        ),
    )
    starts = starts[~is_duplicate]
    counts = counts[~is_duplicate]
    blocks = blocks[~is_duplicate]

    codes, distinct = encode(
        Texts(
            unpack_column(messages, "bytes", np.uint8),
            sizes_to_offsets(counts + length - 1),
        ).to_arrow()
    )
    text = Texts.of(distinct)
    _, pointers = sort_suffixes(text, length)
    segment_indices = segment_ids(counts)
    buckets = pointers[concat_ranges(text.offsets[codes], counts)]
    ids = unpack_column(messages, "ids", np.int64)[~is_duplicate][segment_indices]
    min_ids = np.full(len(pointers), NULL_ID)
    np.minimum.at(min_ids, buckets, ids)
    is_repeat = min_ids[buckets] < ids

    repeats = concat_ranges(starts, counts)[is_repeat]
    run_starts, run_ends, segment_indices = merge_spans(
        repeats, repeats + 1, segment_indices[is_repeat]
    )
    matches = shards.pack(
        shard,
        blocks[segment_indices],
        **_pack_runs(
            run_starts, run_ends - run_starts, np.full_like(run_starts, _NO_ORIGINAL)
        ),
    )
    return pa.concat_tables([matches, duplicate_refs])


def _repeated_suffix_mask(
    texts: Texts, ids: np.ndarray, matches: pa.Table
) -> np.ndarray:
    """Return a mask of the positions in a block where a repeated suffix starts."""
    starts, counts, originals = _unpack_runs(matches)
    run_doc_ids = ids[_row_index_at(texts, starts)]
    is_same_id_duplicate = (originals != _NO_ORIGINAL) & (
        ids[_row_index_at(texts, originals)] == run_doc_ids
    )
    is_known_repeat = ~is_same_id_duplicate & (run_doc_ids != NULL_ID)
    is_repeat = np.zeros(len(texts.data), bool)
    is_repeat[concat_ranges(starts[is_known_repeat], counts[is_known_repeat])] = True
    # Same-id duplicates inherit their original's result. Two passes, as a hot original may itself contain duplicates.
    targets = concat_ranges(starts[is_same_id_duplicate], counts[is_same_id_duplicate])
    sources = concat_ranges(
        originals[is_same_id_duplicate], counts[is_same_id_duplicate]
    )
    for _ in range(2):
        is_repeat[targets] = is_repeat[sources]
    return is_repeat


def _remove_repeats(rows: pa.Table, matches: pa.Table, length: int) -> pa.Table:
    texts = Texts.of(rows["text"])
    edges = np.flatnonzero(
        np.diff(
            _repeated_suffix_mask(texts, get_doc_ids(rows), matches),
            prepend=False,
            append=False,
        )
    )
    starts, ends, row_indices = merge_spans(
        edges[::2], edges[1::2] + length - 1, _row_index_at(texts, edges[::2])
    )
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": texts.sizes,
            "n_removed": n_removed,
            "removed": span_lists(starts, ends, row_indices, texts.offsets),
            "kept": Texts(
                texts.data[is_kept], sizes_to_offsets(texts.sizes - n_removed)
            ).to_arrow(),
        }
    )
