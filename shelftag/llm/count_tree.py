"""An R-tree over the count vectors of sets, used for a Jaccard similarity join within one tile of sets.

Tokens are hashed into buckets, and a set's *count vector* holds its number of tokens per bucket. In each bucket,
two sets share at most the smaller of their two counts, so the sum of the element-wise minima is an upper bound
on their overlap. Replacing one vector with the upper corner of a node's bounding box gives an upper bound on
the overlap with every set in that node's subtree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelftag.llm.arrays import (
    encode,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

GROUPS = 128
FANOUT = 16


class _TreeLevel(NamedTuple):
    """One tree level: the upper corner of each node's bounding box and the minimum set size in its subtree."""

    corners: np.ndarray
    least_sizes: np.ndarray


class CountTree:
    """A packed R-tree. The children of node ``i`` are the ``FANOUT`` entries from ``i * FANOUT`` one level down."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _tile_recursively(
            np.column_stack([sizes, points]), np.arange(len(sizes))
        )
        self._levels = [_TreeLevel(points[self._order], sizes[self._order])]
        while len(self._levels[0].corners) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            parents = _TreeLevel(
                np.maximum.reduceat(corners, starts),
                np.minimum.reduceat(min_sizes, starts),
            )
            self._levels.insert(0, parents)

    def search(
        self,
        point: np.ndarray,
        size: int,
        threshold_percent: int,
        is_eligible: np.ndarray,
    ) -> np.ndarray:
        """Return the eligible sets whose upper bound on similarity to the query reaches ``threshold_percent``."""
        nodes = np.zeros(1, np.int64)
        for level in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.corners)]
            if level is self._levels[-1]:
                nodes = nodes[is_eligible[self._order[nodes]]]
            max_overlap = np.minimum(level.corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(
                    max_overlap, size, level.least_sizes[nodes], threshold_percent
                )
            ]
        return self._order[nodes]


def is_similar(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold_percent``, using integer arithmetic."""
    return 100 * overlap >= threshold_percent * (size + other_sizes - overlap)


def _tile_recursively(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so that each subtree is contiguous: split along the widest axis, then recurse into each slab."""
    if len(indices) <= FANOUT:
        return indices
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    slab_size = FANOUT
    while slab_size * FANOUT < len(indices):
        slab_size *= FANOUT
    slabs = np.split(indices, range(slab_size, len(indices), slab_size))
    return np.concatenate([_tile_recursively(points, slab) for slab in slabs])


class Tile:
    """Sets indexed by an R-tree for a Jaccard self-join at ``threshold_percent``.

    Set ``i`` has ``sizes[i]`` tokens, of which only ``tokens[offsets[i]:offsets[i + 1]]`` can occur in other sets.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold_percent: int,
    ):
        self._offsets = offsets
        self._counts = np.diff(offsets)
        self._sizes = sizes
        self._percent = threshold_percent
        bins = segment_ids(self._counts) * np.int64(GROUPS) + tokens % GROUPS
        self._points = (
            np.bincount(bins, minlength=len(sizes) * GROUPS)
            .astype(np.int32)
            .reshape(-1, GROUPS)
        )
        self._tree = CountTree(self._points, sizes)
        self._codes, vocabulary = encode(tokens)
        self._last_holder = np.full(len(vocabulary), -1, np.int32)

    def partners(
        self, probe: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find eligible candidates in the tree, verify them against the probe, and return matches and similarities."""
        offsets, sizes = self._offsets, self._sizes
        candidates = self._tree.search(
            self._points[probe], sizes[probe], self._percent, is_eligible
        )
        if not len(candidates):
            return candidates, np.zeros(0)
        self._last_holder[self._codes[offsets[probe] : offsets[probe + 1]]] = probe
        in_probe = (
            self._last_holder[
                self._codes[
                    concat_ranges(offsets[candidates], self._counts[candidates])
                ]
            ]
            == probe
        )
        overlaps = segment_sums(in_probe, sizes_to_offsets(self._counts[candidates]))
        is_match = is_similar(overlaps, sizes[probe], sizes[candidates], self._percent)
        return (
            candidates[is_match],
            (overlaps / (sizes[probe] + sizes[candidates] - overlaps))[is_match],
        )

    def connect(
        self, labels: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield edges (probe, match, similarity) until no probe is similar to a set in another component.

        Merged components take the smallest of their ``labels``, which are updated in place. Sets with the same label
        are already connected and are skipped, which keeps the cost for a large near-duplicate cluster close to linear.
        """
        is_pending = np.ones(len(labels), bool)
        for probe in probes.tolist():
            is_pending[probe] = False
            matches, similarities = self.partners(
                probe, is_pending & (labels != labels[probe])
            )
            if len(matches):
                match_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, [labels[probe], *match_labels])] = min(
                    labels[probe], match_labels[0]
                )
                yield from ((probe, matches[i], similarities[i]) for i in first_indices)
