"""Fingerprint documents as Merkle trees with four levels: root, sections, paragraphs and phrases.

A paragraph is a line including its line feed. A section ends at a blank line, and also after one in eight paragraphs,
selected by digest. A phrase ends at the end of a sentence, and also after one in sixteen words, selected by
byte sum. This content-defined chunking also splits texts without blank lines or punctuation, and an insertion does not
shift other boundaries. Each node is the SHA-256 of its level's tag plus its content or its children's digests.

Equal roots mean equal texts. When roots differ, only the differing sections and paragraphs are traversed, and
their phrases locate the edit. A tree is an ordinary column, so versions can be compared without their texts.
"""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftag.arrow import list_sizes
from shelftag.llm.arrays import (
    count_values,
    index_of,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    disable_huge_pages,
)
from shelftag.llm.spans import SPANS_SCHEMA, merge_spans, span_lists
from shelftag.llm.texts import Texts, is_space, word_spans

PARAGRAPHS_PER_SECTION = 8
WORDS_PER_PHRASE = 16
# Sentence terminators. The ASCII marks must be followed by whitespace; the full-width marks need not be.
SENTENCE_MARKS = ".!?"
WIDE_SENTENCE_MARKS = "。！？"

# The root is the full digest in hex. Other digests are truncated to 64 bits, and sizes are in code points.
TREE_SCHEMA = (
    "struct<root: string, sections: array<struct<digest: bigint, paragraphs: array<struct<digest: bigint, "
    "phrases: array<bigint>, sizes: array<int>>>>>>"
)
COMPARISON_SCHEMA = f"struct<equal: boolean, likeness: double, removed: {SPANS_SCHEMA}, added: {SPANS_SCHEMA}>"
VERSIONS_SCHEMA = f"struct<root: string, others: array<struct<root: string, comparison: {COMPARISON_SCHEMA}>>>"

_TREES_AT_ONCE, _SLICE_BYTES = 512, 1 << 20


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree (:data:`TREE_SCHEMA`) of a full text. Null and empty texts give a tree with no sections."""

    def build(texts: pa.Array) -> pa.Array:
        disable_huge_pages()
        return _build_trees(texts)

    return F.arrow_udf(build, TREE_SCHEMA)(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Compare two trees, returning :data:`COMPARISON_SCHEMA`. A null tree has no phrases and never compares equal.

    ``removed`` and ``added`` are the code point spans of unmatched phrases in the old and new text,
    respectively. Each phrase matches at most one phrase on the other side, regardless of position.
    ``likeness`` is the fraction of both texts outside these spans, and is 1 for equal texts.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        disable_huge_pages()
        groups = _groups(len(old_trees))
        return pa.concat_arrays(
            [
                _compare_tree_arrays(
                    _Forest.of(old_trees[group]), _Forest.of(new_trees[group])
                )
                for group in groups
            ]
        )

    return F.arrow_udf(compare, COMPARISON_SCHEMA)(old, new)


def compare_versions(text: Column | str, *others: Column | str) -> Column:
    """Return the root hash of a text plus the root hash and diff of each other version, as :data:`VERSIONS_SCHEMA`.

    Equivalent to :func:`merkle_tree` followed by :func:`compare_trees`, but the trees are not materialized as columns,
    which saves memory when all texts are available. Null texts are treated as empty, and long texts are not truncated.
    This is a column expression, so IDs, duplicate rows, other columns and empty input do not affect it.
    """
    n_versions = len(others)
    if not n_versions:
        raise ValueError("There is no version to compare with")

    def compare_group(texts: pa.Array, *versions: pa.Array) -> pa.Array:
        base_trees, results = _build_trees(texts), []
        base_forest = _Forest.of(base_trees)
        n_rows = len(texts)
        for trees in map(_build_trees, versions):
            fields = [
                trees.field("root"),
                _compare_tree_arrays(base_forest, _Forest.of(trees)),
            ]
            results.append(pa.StructArray.from_arrays(fields, ["root", "comparison"]))
        by_row = pa.concat_arrays(results).take(
            np.add.outer(np.arange(n_rows), np.arange(n_versions) * n_rows).ravel()
        )
        result_lists = pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * n_versions, by_row
        )
        return pa.StructArray.from_arrays(
            [base_trees.field("root"), result_lists], ["root", "others"]
        )

    def compare(*columns: pa.Array) -> pa.Array:
        disable_huge_pages()
        return pa.concat_arrays(
            [
                compare_group(*(texts[group] for texts in columns))
                for group in _groups(len(columns[0]))
            ]
        )

    return F.arrow_udf(compare, VERSIONS_SCHEMA)(text, *others)


def _groups(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _TREES_AT_ONCE)
        for start in range(0, n_rows or 1, _TREES_AT_ONCE)
    ]


def _build_trees(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_build_slice_trees(chunk) for chunk in Texts.of(texts).slices(_SLICE_BYTES)]
    )


def _hash_segments(tag: bytes, content: bytes, offsets: np.ndarray) -> bytes:
    bounds = offsets.tolist()
    return b"".join(
        [
            hashlib.sha256(tag + content[start:end]).digest()
            for start, end in zip(bounds, bounds[1:])
        ]
    )


def _truncate_digests(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<i8")[::4]


def _phrase_starts(texts: Texts, paragraph_starts: np.ndarray) -> np.ndarray:
    """Return the start offsets of the phrases. Boundaries within a paragraph depend only on that paragraph."""
    starts, sizes = word_spans(texts)
    last_positions = starts + sizes - 1
    running_sums = np.cumsum(texts.data, dtype=np.uint8)
    byte_sums = running_sums[last_positions] - running_sums[starts] + texts.data[starts]
    ends_phrase = np.isin(texts.data[last_positions], list(SENTENCE_MARKS.encode())) | (
        byte_sums % WORDS_PER_PHRASE == 0
    )
    same_paragraph = (
        np.diff(np.searchsorted(paragraph_starts, starts, side="right")) == 0
    )

    three_byte_starts = np.flatnonzero(texts.data >> 4 == 0xE)
    wide_marks = np.array(
        [int.from_bytes(mark.encode(), "little") for mark in WIDE_SENTENCE_MARKS],
        np.uint64,
    )
    wide_mark_ends = (
        three_byte_starts[
            np.isin(texts.octets()[three_byte_starts] & 0xFFFFFF, wide_marks)
        ]
        + 3
    )
    return _union_positions(
        paragraph_starts, starts[1:][ends_phrase[:-1] & same_paragraph], wide_mark_ends
    )


def _union_positions(*positions: np.ndarray) -> np.ndarray:
    return count_values(np.concatenate(positions))[0]


def _build_slice_trees(texts: Texts) -> pa.Array:
    paragraph_starts = _union_positions(
        np.flatnonzero(texts.data == 0x0A) + 1, texts.offsets
    )
    phrase_starts = _phrase_starts(texts, paragraph_starts)
    phrase_digests = _hash_segments(b"L", texts.data.tobytes(), phrase_starts)
    first_phrases = np.searchsorted(phrase_starts, paragraph_starts)
    paragraph_digests = _hash_segments(b"P", phrase_digests, 32 * first_phrases)
    is_blank = np.logical_and.reduceat(is_space(texts.data), paragraph_starts[:-1])
    ends_section = is_blank | (
        _truncate_digests(paragraph_digests) % PARAGRAPHS_PER_SECTION == 0
    )

    first_paragraphs = np.searchsorted(paragraph_starts, texts.offsets)
    section_starts = _union_positions(
        np.flatnonzero(ends_section) + 1, first_paragraphs
    )
    section_digests = _hash_segments(b"S", paragraph_digests, 32 * section_starts)
    first_sections = np.searchsorted(section_starts, first_paragraphs)
    roots = (
        _hash_segments(b"D", section_digests, 32 * first_sections).hex(" ", 32).split()
    )

    sizes = segment_sums(texts.data & 0xC0 != 0x80, phrase_starts).astype(np.int32)
    phrase_fields = [
        pa.ListArray.from_arrays(first_phrases, values)
        for values in (_truncate_digests(phrase_digests), sizes)
    ]
    paragraph_nodes = pa.StructArray.from_arrays(
        [_truncate_digests(paragraph_digests), *phrase_fields],
        ["digest", "phrases", "sizes"],
    )
    section_nodes = pa.StructArray.from_arrays(
        [
            _truncate_digests(section_digests),
            pa.ListArray.from_arrays(section_starts, paragraph_nodes),
        ],
        ["digest", "paragraphs"],
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(roots, pa.string()),
            pa.ListArray.from_arrays(first_sections, section_nodes),
        ],
        ["root", "sections"],
    )


class _Level(NamedTuple):
    """The nodes at one depth across a batch of trees, each with its parent index and tree index."""

    digests: np.ndarray
    parents: np.ndarray
    trees: np.ndarray


@dataclass(frozen=True)
class _Forest:
    """A flattened column of trees: root hashes, levels from sections down to phrases, and phrase sizes."""

    roots: np.ndarray
    levels: list[_Level]
    sizes: np.ndarray

    @classmethod
    def of(cls, trees: pa.Array) -> "_Forest":
        roots, section_lists = trees.flatten()
        sections, paragraph_lists = section_lists.flatten().flatten()
        paragraphs, phrase_lists, size_lists = paragraph_lists.flatten().flatten()
        level_arrays = (
            (sections, section_lists),
            (paragraphs, paragraph_lists),
            (phrase_lists.flatten(), phrase_lists),
        )
        levels, tree_ids = [], np.arange(len(trees))
        for digests, child_lists in level_arrays:
            parents = segment_ids(list_sizes(child_lists))
            tree_ids = tree_ids[parents]
            levels.append(_Level(digests.to_numpy(), parents, tree_ids))
        return cls(
            roots.to_numpy(zero_copy_only=False),
            levels,
            size_lists.flatten().to_numpy().astype(np.int64),
        )

    def locate(self, mask: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return, per tree, the spans of the phrases selected by ``mask``, their total size and the text size."""
        tree_ids = self.levels[-1].trees
        starts = sizes_to_offsets(self.sizes)
        tree_offsets = sizes_to_offsets(
            np.bincount(tree_ids, minlength=len(self.roots))
        )
        spans = merge_spans(starts[:-1][mask], starts[1:][mask], tree_ids[mask])
        return (
            span_lists(*spans, starts[tree_offsets]),
            segment_sums(self.sizes * mask, tree_offsets),
            np.diff(starts[tree_offsets]),
        )


def _compare_tree_arrays(old: _Forest, new: _Forest) -> pa.Array:
    equal = (old.roots == new.roots) & old.roots.astype(bool)
    diff_masks = [~equal, ~equal]
    for levels in zip(old.levels, new.levels):
        diff_masks = _find_unmatched_children(levels, diff_masks)
    (removed, n_removed, old_sizes), (added, n_added, new_sizes) = map(
        _Forest.locate, (old, new), diff_masks
    )
    n_matched = old_sizes - n_removed + new_sizes - n_added
    similarity = np.where(equal, 1.0, n_matched / np.maximum(old_sizes + new_sizes, 1))
    return pa.StructArray.from_arrays(
        [equal, similarity, removed, added], ["equal", "likeness", "removed", "added"]
    )


def _find_unmatched_children(
    sides: tuple[_Level, _Level], parent_diff_masks: list[np.ndarray]
) -> list[np.ndarray]:
    """Return a mask per side of the children of differing parents that match no such child on the other side."""
    child_masks = [
        parent_mask[side.parents] for side, parent_mask in zip(sides, parent_diff_masks)
    ]
    keys = [
        _node_keys(side.digests[mask], side.trees[mask])
        for side, mask in zip(sides, child_masks)
    ]
    for mask, side_keys, other_keys in zip(child_masks, keys, keys[::-1]):
        mask[np.flatnonzero(mask)] = index_of(side_keys, other_keys) < 0
    return child_masks


def _node_keys(digests: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Build a join key for each node from its digest, its tree and its rank among duplicates within that tree."""
    keys = mix64(digests.view(np.uint64) + tree_ids.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    run_lengths = np.diff(run_offsets(keys[order]))
    keys[order] += concat_ranges(np.zeros_like(run_lengths), run_lengths).view(
        np.uint64
    )
    return keys
