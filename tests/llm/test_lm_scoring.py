"""Test sharded context-tree weighting and the unigram baseline against reference implementations."""

import functools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from shelftag.llm import jobs
from shelftag.llm.lm_scoring import score_texts, train_language_model
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    fold,
    lowered,
    random_words,
    table,
    words,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit value) for each bit."""
    data = b"\xfe" * depth + lowered(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


class ReferenceContextTree:
    """Recursive context tree that trains bit by bit and scores a bit by how it would change the root probability."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.log_own = Counter()
        self.children = defaultdict(set)
        for text in texts:
            for prefix, context, bit in iter_bit_contexts(text, depth):
                for length in range(depth + 1):
                    node = prefix, context[:length]
                    self.log_own[node] += math.log(self.estimate(node, bit))
                    self.counts[node, bit] += 1
                    self.children[node].add((prefix, context[: length + 1]))
        self.log_weighted = functools.cache(self.log_weighted)

    def estimate(self, node, bit):
        return (self.counts[node, bit] + 0.5) / (
            self.counts[node, 0] + self.counts[node, 1] + 1
        )

    def log_weighted(self, node, context=None, bit=None):
        log_node = self.log_own[node] + (
            math.log(self.estimate(node, bit)) if context else 0
        )
        if len(node[1]) == self.depth:
            return log_node
        path_child = context and (node[0], context[: len(node[1]) + 1])
        log_children = sum(
            self.log_weighted(child) for child in self.children[node] - {path_child}
        )
        log_children += self.log_weighted(path_child, context, bit) if context else 0
        return max(log_node, log_children) + math.log(
            (1 + math.exp(-abs(log_node - log_children))) / 2
        )

    def log10(self, text):
        steps = iter_bit_contexts(text, self.depth)
        nats = sum(
            self.log_weighted((p, b""), context, bit) - self.log_weighted((p, b""))
            for p, context, bit in steps
        )
        return nats / math.log(10)


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*words(lowered(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in tokenize(text)]
        yield len(freqs), sum(map(bool, freqs)), counts.total(), sum(
            math.log10((n + 0.1) / smoothed_total) for n in freqs
        )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_recursive_reference(spark, depth):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 15, "abÉ")) for _ in range(12)]
    texts += [text for text in EDGE_CASE_TEXTS if len(text or "") < 99]
    train_texts = texts[::2] + texts[:2]
    model = train_language_model(documents(spark, list(enumerate(train_texts))), depth)
    scored = (
        score_texts(model, documents(spark, list(enumerate(texts))), block_bytes=400)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(ReferenceContextTree(train_texts, depth).log10, texts))
    )
    assert all(
        row.bits_per_byte * (row.n_bytes + 1)
        == pytest.approx(-row.score * math.log2(10))
        for row in scored
    )


def test_unigram_baseline_matches_reference_on_edge_case_rows(spark):
    rows = make_edge_case_rows()
    model = train_language_model(documents(spark, rows[::2]))
    scored = score_texts(model, documents(spark, rows), block_bytes=100_000).collect()
    expected = reference_unigram_scores(
        [text for _, text in rows[::2]], [text for _, text in rows]
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, row.n_known, model.n_tokens, row.base_score)
            for row in scored
        ],
        [(doc_id, *metrics) for (doc_id, _), metrics in zip(rows, expected)],
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_model_scores_eight_bits_per_byte(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_texts(model, documents(spark, [(1, "two words")])).collect()
    assert (
        row.bits_per_byte,
        row.n_tokens,
        row.n_known,
        row.base_score,
    ) == pytest.approx((8, 3, 0, 0))
    assert score_texts(model, documents(spark, [])).collect() == []


def test_job_trains_on_nine_folds_and_compresses_held_out_fold(spark, small):
    rows = table(small, "documents", "doc_id", "text")
    expected = reference_unigram_scores(
        [text for doc_id, text in rows if fold(doc_id, 10)], [text for _, text in rows]
    )
    scored = jobs.score_documents(spark, small).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        [
            (doc_id, fold(doc_id, 10) == 0, *metrics)
            for (doc_id, _), metrics in zip(rows, expected)
        ],
    )
    assert statistics.median(row.bits_per_byte for row in scored if row.held_out) < 3
