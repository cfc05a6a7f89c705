"""Score texts by their code length under context-tree weighting, alongside a word-unigram baseline.

Both models are count tables over all training texts, with A to Z lowercased. They grow with the
corpus and are never pruned, collected or broadcast. The subtrees below two bytes of context are
independent of each other, so they are weighted in shards. Only the two levels above them, with at most
255 * 257 nodes, are collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.llm.arrays import (
    count_values,
    mix64,
    sizes_to_offsets,
    reduce_by_key,
    segment_sums,
)
from shelftag.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    DistributedLookup,
    Route,
    map_batches,
    map_groups,
)
from shelftag.llm.context_tree import Level, code_lengths, extract_ngrams
from shelftag.llm.tables import select_id_and_text, stage
from shelftag.llm.texts import Texts, Words
from shelftag.sizing import task_count

# At this depth a subtree has at most 256 ** 3 n-grams, regardless of corpus size.
CONTEXT_BYTES = 4
# Additive smoothing constant that the baseline adds to every token count.
SMOOTHING = 0.1
GRAMS_PER_SHARD = 50_000
# Limits the model keys held by one task, even when only a few texts are scored.
KEYS_PER_BUCKET = 1_000_000

_SHARD_DEPTH = 2
_SLICE_BYTES = 1 << 21
_SCORES_SCHEMA = "doc_id bigint, n_bytes bigint, code_bits double, n_tokens bigint, n_known bigint, base_score double"


@dataclass(frozen=True)
class LanguageModel:
    """Counts produced by :func:`train_language_model`. The tables are staged in the shared directory."""

    depth: int
    # Count tables with columns ``key`` (n-gram or word hash) and ``uses`` (occurrence count).
    grams: DataFrame
    words: DataFrame
    # The context-tree levels with one and zero bytes of context.
    top_levels: tuple[Level, Level]
    n_texts: int
    # Total and distinct token counts, including one end-of-text token per text.
    n_tokens: int
    n_types: int


def train_language_model(
    documents: DataFrame, depth: int = CONTEXT_BYTES
) -> LanguageModel:
    """Count the words and the n-grams with ``depth`` bytes of context in the full ``text`` of every row.

    Null texts are treated as empty. Duplicate rows are counted once per occurrence.
    """
    if not _SHARD_DEPTH <= depth <= 6:
        raise ValueError("The depth must be between 2 and 6 bytes")
    texts = documents.select(F.col("text").cast("string"))
    ngram_counts = stage(
        _count_keys(texts, lambda chunk: extract_ngrams(chunk, depth)), "gram-counts"
    )
    word_counts = stage(
        _count_keys(texts, lambda chunk: Words.of(chunk).hashes.view(np.int64)),
        "word-counts",
    )
    n_texts = texts.count()
    n_words, n_distinct = word_counts.agg(F.sum("uses"), F.count("*")).first()
    n_tokens = (n_words or 0) + n_texts
    n_types = n_distinct + bool(n_texts)
    return LanguageModel(
        depth,
        ngram_counts,
        word_counts,
        _top_levels(ngram_counts, depth),
        n_texts,
        n_tokens,
        n_types,
    )


def score_texts(
    model: LanguageModel, documents: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full ``text`` of every row, including the end-of-text marker, without updating the model.

    Returns, for each input row, ``doc_id`` and

    - from the context tree: ``n_bytes``, ``score`` (the text's log10 probability) and ``bits_per_byte``,
      where the end-of-text marker counts as a byte;
    - from the baseline: ``n_tokens`` (words plus the end-of-text marker), ``n_known`` (tokens seen in training) and
      ``base_score`` (the log10 probability of all tokens under additive smoothing).

    Null texts are scored as empty. IDs are passed through, so they may be null or duplicated. A model
    trained on an empty corpus assigns eight bits per byte. Empty input gives an empty result, and other columns
    are ignored.
    """
    blocks = Blocks.of(documents, block_bytes)
    n_buckets = max(
        blocks.count, (model.grams.count() + model.n_types) // KEYS_PER_BUCKET + 1
    )
    lookup = DistributedLookup(Route.to(documents.sparkSession, n_buckets))
    depth, n_texts = model.depth, model.n_texts
    log_normalizer = math.log10(model.n_tokens + SMOOTHING * (model.n_types + 1))

    def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
        texts = Texts.of(rows["text"]).lowered()
        ngram_hashes = [
            _hash_ngrams(count_values(extract_ngrams(chunk, depth))[0])
            for chunk in texts.slices(_SLICE_BYTES)
        ]
        return lookup.request(
            block_id, np.concatenate([*ngram_hashes, Words.of(texts).hashes])
        )

    def score_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = Texts.of(rows["text"]).lowered()
        bits = [
            segment_sums(
                lookup.read(responses, _hash_ngrams(extract_ngrams(chunk, depth))),
                sizes_to_offsets(chunk.sizes + 1),
            )
            for chunk in texts.slices(_SLICE_BYTES)
        ]
        words = Words.of(texts)
        word_counts = lookup.read(responses, words.hashes)
        log_counts = segment_sums(
            np.log10(word_counts + SMOOTHING), words.offsets
        ) + math.log10(n_texts + SMOOTHING)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": texts.sizes,
                "code_bits": np.concatenate(bits),
                "n_tokens": words.counts + 1,
                "n_known": segment_sums(word_counts > 0, words.offsets) + bool(n_texts),
                "base_score": log_counts - (words.counts + 1) * log_normalizer,
            }
        )

    values = _ngram_code_lengths(model, select_id_and_text(documents)).unionByName(
        model.words.withColumnRenamed("uses", "value")
    )
    scored = blocks.receive(
        lookup.answer(blocks.apply(build_requests, DistributedLookup.REQUESTS), values),
        score_block,
        _SCORES_SCHEMA,
    )
    bits = F.col("code_bits")
    metrics = {
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / (F.col("n_bytes") + 1),
    }
    return scored.withColumns(metrics).drop("code_bits")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return mix64(ngrams.view(np.uint64))


def _count_keys(
    texts: DataFrame, extract_keys: Callable[[Texts], np.ndarray]
) -> DataFrame:
    """Count the occurrences (``uses``) of each ``key`` in all texts, pre-aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        chunks = Texts.of(batch["text"]).slices(_SLICE_BYTES)
        keys_and_counts = zip(
            *(count_values(extract_keys(chunk.lowered())) for chunk in chunks)
        )
        return pa.table(
            reduce_by_key(*map(np.concatenate, keys_and_counts), np.add),
            ["key", "uses"],
        )

    partial_counts = map_batches(
        texts.select("text"), count_batch, "key bigint, uses bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))


def _map_shards(
    ngram_counts: DataFrame, depth: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(ngrams, levels)`` to each shard of complete subtrees, with levels ordered from the leaves up."""

    def process_shard(_: int, rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        levels = [Level.leaves(keys, rows["uses"].to_numpy(), depth)]
        for _ in range(depth - _SHARD_DEPTH):
            levels.append(levels[-1].parents())
        return func(keys, levels)

    n_shards = max(
        math.ceil(ngram_counts.count() / GRAMS_PER_SHARD),
        task_count(ngram_counts.sparkSession),
    )
    subtree_key = F.shiftright("key", 8 * (depth + 1 - _SHARD_DEPTH))
    return map_groups(
        ngram_counts.withColumn("shard", F.pmod(F.xxhash64(subtree_key), n_shards)),
        "shard",
        process_shard,
        schema,
    )


def _top_levels(ngram_counts: DataFrame, depth: int) -> tuple[Level, Level]:
    def extract_subtree_roots(_: np.ndarray, levels: list[Level]) -> pa.Table:
        level = levels[-1]
        return pa.table(
            [level.nodes >> 8, *level.counts.T, level.log_weighted],
            ["node", "zeros", "ones", "weight"],
        )

    subtrees = _map_shards(
        ngram_counts,
        depth,
        extract_subtree_roots,
        "node bigint, zeros bigint, ones bigint, weight double",
    )
    sums = (
        subtrees.groupBy("node")
        .sum("zeros", "ones", "weight")
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, log_children = (column.to_numpy() for column in sums.columns)
    first_level = Level.above(nodes, np.column_stack([zeros, ones]), log_children)
    return first_level, first_level.parents()


def _ngram_code_lengths(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """Return the hashed ``key`` and code length in bits (``value``) of every n-gram in the model or in ``texts``."""
    depth, top_levels = model.depth, model.top_levels

    def compute_code_lengths(ngrams: np.ndarray, levels: list[Level]) -> pa.Table:
        bits = code_lengths([*levels, *top_levels], ngrams)
        return pa.table({"key": _hash_ngrams(ngrams).view(np.int64), "value": bits})

    query_ngrams = _count_keys(
        texts, lambda chunk: extract_ngrams(chunk, depth)
    ).withColumn("uses", F.lit(0))
    ngram_counts = (
        model.grams.unionByName(query_ngrams)
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )
    return _map_shards(
        stage(ngram_counts, "scored-grams"),
        depth,
        compute_code_lengths,
        "key bigint, value double",
    )
