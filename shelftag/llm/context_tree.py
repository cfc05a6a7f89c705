"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes.

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has its own context tree,
which branches on the preceding bytes, most recent first. An *n-gram* is an integer that packs those context bytes,
most recent highest, above the byte that follows them. A Krichevsky-Trofimov (KT) estimate depends only on counts,
not on symbol order, so a tree built from aggregated counts is identical to one built by a sequential corpus scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelftag.llm.arrays import index_of, reduce_by_key, run_offsets, starts_window
from shelftag.llm.texts import Texts

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
BEFORE_TEXT, END_OF_TEXT = b"\xfe", b"\xff"


def extract_ngrams(texts: Texts, depth: int) -> np.ndarray:
    """Return the packed n-gram for each byte and each end-of-text marker, in order."""
    padded = texts.framed(BEFORE_TEXT * depth, END_OF_TEXT)
    octets = padded.octets()[starts_window(padded.offsets, depth + 1)].view(np.int64)
    return (octets & (1 << 8 * depth) - 1) << 8 | octets >> 8 * depth & 0xFF


@dataclass(frozen=True)
class Level:
    """The tree nodes at one depth, sorted by key. A node key packs the decision id above the context bytes."""

    nodes: np.ndarray
    # Counts of outcomes 0 and 1, one column each.
    counts: np.ndarray
    # Natural log of the weighted probability of those outcomes.
    log_weighted: np.ndarray
    # Mixture weight of the node's own KT estimate in that probability; the remainder goes to its children.
    own_share: np.ndarray

    @classmethod
    def leaves(
        cls, ngrams: np.ndarray, ngram_counts: np.ndarray, depth: int
    ) -> "Level":
        """Build the leaf level from distinct n-grams and their counts."""
        nodes, bits = _binary_decisions(ngrams, depth)
        counts = np.column_stack([1 - bits, bits]) * np.repeat(ngram_counts, 8)[:, None]
        nodes, counts = reduce_by_key(nodes, counts, np.add)
        return cls(nodes, counts, _log_kt_probability(counts), np.ones(len(nodes)))

    @classmethod
    def above(
        cls, nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray
    ) -> "Level":
        """Build a level of internal nodes, each weighting its own KT estimate and its children equally."""
        log_kt = _log_kt_probability(counts)
        log_total = np.logaddexp(log_kt, log_children)
        return cls(nodes, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def parents(self) -> "Level":
        """Return the parent level, whose contexts are one byte shorter."""
        group_starts = run_offsets(self.nodes >> 8)[:-1]
        sums = (
            np.add.reduceat(values, group_starts)
            for values in (self.counts, self.log_weighted)
        )
        return Level.above(self.nodes[group_starts] >> 8, *sums)


def code_lengths(levels: Sequence[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given all levels ordered from leaves to roots."""
    nodes, bits = _binary_decisions(ngrams, len(levels) - 1)
    probs = np.full(len(nodes), 0.5)
    for level in levels:
        indices = index_of(nodes, level.nodes)
        seen = np.flatnonzero(indices >= 0)
        indices = indices[seen]
        estimate = (level.counts[indices, bits[seen]] + 0.5) / (
            level.counts.sum(axis=1)[indices] + 1
        )
        probs[seen] += level.own_share[indices] * (estimate - probs[seen])
        nodes = nodes >> 8
    return -np.log2(probs).reshape(-1, 8).sum(axis=1)


def _binary_decisions(ngrams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and outcome bit for each of the eight binary decisions of each n-gram."""
    prefixed_bytes = (ngrams & 0xFF | 0x100)[:, None]
    remaining_bits = np.arange(8, 0, -1)
    nodes = prefixed_bytes >> remaining_bits << 8 * depth | (ngrams >> 8)[:, None]
    return nodes.ravel(), (prefixed_bytes >> remaining_bits - 1 & 1).ravel()


def _log_kt_probability(counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of a sequence with the given counts."""
    return (
        _log_gamma(counts + 0.5).sum(axis=1)
        - _log_gamma(counts.sum(axis=1) + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        inverse
    ].reshape(values.shape)
