"""Detect benchmark items in training documents using rare seeds and local alignment.

Texts are compared as lowercased words, with punctuation treated as whitespace. In scripts that are written without
spaces, such as Chinese, Japanese and Thai, each character is a word.

1. Boilerplate shared by many items, such as an instruction, is excluded from seeding and scoring.
2. The items' words are counted over the whole corpus. An item's *seeds* are its rarer skip-bigrams: word pairs with
   zero or one word between them. An alignment score only grows from matches that close together, so a copy retains
   such pairs however regular its edits are. Rarity is ranked within a small window of bigrams, so every part of an
   item has seeds, even if its words are common or it is heavily duplicated in the corpus.
3. Where enough seeds of one item occur close together, the surrounding passage becomes a candidate for that item.
4. Smith-Waterman alignment scores each candidate against its item: 2 for a matching word, and -1 for a
   substitution, insertion or deletion.

The corpus is never shuffled. The benchmark is broadcast one size-bounded partition at a time.
"""

import functools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.llm.alignment import MATCH, Stretches, align
from shelftag.llm.arrays import (
    GOLDEN_RATIO_64,
    count_values,
    encode,
    index_of,
    lookup_values,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    chunk_slices,
    segment_sums,
)
from shelftag.llm.blocks import map_batches, share
from shelftag.llm.spans import merge_spans
from shelftag.llm.tables import select_id_and_text, stage
from shelftag.llm.texts import Texts, Words

log = logging.getLogger(__name__)

# In each window of four consecutive bigrams, the rarer half are selected as seeds.
SEED_WINDOW_SIZE = 4
SEED_SHARE = 0.5
# A candidate needs one seed hit per this many words of the leak threshold. A verbatim match always has enough.
WORDS_PER_HIT = 4
# An n-gram of MIN_MATCH_WORDS words is boilerplate if it occurs in at least this many differently worded items.
BOILERPLATE_ITEM_THRESHOLD = 10
MIN_SIMILARITY = 0.5
# A score equivalent to this many consecutive matching words is always a leak, regardless of item length.
SUFFICIENT_MATCH_WORDS = 13
# A score below that of this many consecutive matching words is a leak only if the whole item matches.
MIN_MATCH_WORDS = 6
# Target size of the benchmark text in each broadcast.
PARTITION_BYTES = 16 << 20

_SLICE_BYTES = 1 << 21
_HITS_AT_ONCE = 1 << 18
_CELLS_AT_ONCE = 1 << 17
_SPACE_FOR_PUNCTUATION = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
)
# Non-ASCII punctuation and whitespace.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\P{P}]|[^\x00-\x7F\P{Z}]|[\x{85}\x{200B}]"
# A character of an unspaced script with its combining marks. Kana long-vowel marks are listed explicitly
# because they belong to no specific Unicode script.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
_LEAKS_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, score bigint, similarity double, "
    "start_word bigint, end_word bigint"
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    seed_share: float = SEED_SHARE,
    boilerplate_threshold: int = BOILERPLATE_ITEM_THRESHOLD,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return one row per passage of ``documents`` that copies an item (``item_id``, ``text``) of ``benchmark``.

    The output has ``doc_id`` and ``text_hash``, which together identify the input row, ``item_id``, the alignment
    ``score``, ``similarity`` (the score as a fraction of a verbatim copy's) and the span [``start_word``,
    ``end_word``). A passage is a leak if it reaches ``min_similarity``, with the threshold clamped to between
    :data:`MIN_MATCH_WORDS` and :data:`SUFFICIENT_MATCH_WORDS` words.

    Only non-boilerplate words are scored. If an item has fewer than :data:`MIN_MATCH_WORDS` of them, the nearest
    boilerplate words are added to reach that number; if it has none, all its words are scored. Verbatim leaks are
    always found and edited ones nearly always; with a ``seed_share`` of 1, every bigram is a seed. Items of one or two
    words match wherever those words occur, and a warning reports the number of such items.

    Documents and items that are null or have no words match nothing, and very long ones are not truncated. Ids are
    only passed through, so they may be null or duplicated. If either input is empty, so is the result. Other columns
    are ignored.
    """
    if not SEED_SHARE <= seed_share <= 1:
        raise ValueError(
            f"The share of seeds lies between {SEED_SHARE} and 1, or verbatim leaks could be missed"
        )
    corpus = select_id_and_text(documents).withColumn("text_hash", _text_hash())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).distinct()
    n_partitions = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / part_bytes
    )
    items = items.filter("text IS NOT NULL").withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), n_partitions)
    )
    boilerplate = _find_boilerplate_ngrams(items, boilerplate_threshold)
    leak_dfs = []
    for partition_id in range(n_partitions):
        item_table, ngrams = (
            df.filter(F.col("part") == partition_id).toArrow()
            for df in (items, boilerplate)
        )
        seed_index = _Items.of(
            item_table,
            ngrams["run"].to_numpy().view(np.uint64),
            corpus,
            seed_share,
            min_similarity,
        )
        leak_dfs.append(stage(_search_corpus(corpus, seed_index), "leaks"))
    return functools.reduce(DataFrame.unionByName, leak_dfs)


def flag_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_leaks`` and the columns of the best leak for each input row.

    The best leak has the highest similarity, with ties broken by the smallest item id. For a clean row the
    similarity and score are 0, and the item and span are null.
    """
    details = F.struct("item_id", "score", "similarity", "start_word", "end_word")
    best_leak = F.min_by(
        details, F.struct(-F.col("similarity"), "item_id", "start_word")
    ).alias("best")
    leak_summary = (
        leaks.distinct()
        .groupBy(_leak_row_key())
        .agg(F.count("*").alias("n_leaks"), best_leak)
    )
    keyed_docs = select_id_and_text(documents).select("doc_id", _row_key().alias("row"))
    joined = _join_on_row_key(keyed_docs, leak_summary, "left")
    contaminated = F.col("best").isNotNull().alias("contaminated")
    return joined.select("doc_id", contaminated, "n_leaks", "best.*").fillna(
        0, ["n_leaks", "score", "similarity"]
    )


def remove_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that have no leak, preserving all columns."""
    keyed_docs = documents.select(
        F.struct("*").alias("document"), _row_key().alias("row")
    )
    return _join_on_row_key(
        keyed_docs, leaks.select(_leak_row_key()).distinct(), "left_anti"
    ).select("document.*")


def _join_on_row_key(
    keyed_docs: DataFrame, keyed_leaks: DataFrame, how: str
) -> DataFrame:
    # Materialize the right side: Spark splits a skewed key across tasks when joining a stored table, not an aggregate.
    return keyed_docs.join(stage(keyed_leaks, "leaked-rows"), "row", how)


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _row_key() -> Column:
    """Build the join key for a document row. The struct makes the comparison of ids null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), _text_hash().alias("text_hash")
    )


def _leak_row_key() -> Column:
    return F.struct("doc_id", "text_hash").alias("row")


def _tokenize_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    segmented = Texts.of(
        pc.replace_substring_regex(lowercased, _UNSPACED_SCRIPTS, r" \0 ")
    )
    normalized = segmented.data.tobytes().translate(_SPACE_FOR_PUNCTUATION)
    return Words.of(Texts(np.frombuffer(normalized, np.uint8), segmented.offsets))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    return (
        batch[chunk] for chunk in chunk_slices(sizes_to_offsets(sizes), _SLICE_BYTES)
    )


class _Candidates(NamedTuple):
    """Candidate passages to align, each with its benchmark item index and document row index."""

    item: np.ndarray
    row: np.ndarray
    passages: Stretches


def _find_boilerplate_ngrams(items: DataFrame, boilerplate_threshold: int) -> DataFrame:
    """Return the n-gram hashes (``run``) in each partition (``part``) that many items of the whole benchmark share."""

    def hash_ngrams(batch: pa.RecordBatch) -> pa.Table:
        words = _tokenize_words(batch["text"])
        starts = np.flatnonzero(words.starts_window(MIN_MATCH_WORDS))
        digests = segment_sums(
            mix64(words.hashes + _positions_in_segment(words.counts).view(np.uint64)),
            words.offsets,
        )
        item = words.rows()[starts]
        hashes = words.window_hashes(MIN_MATCH_WORDS)[starts].view(np.int64)
        return pa.table(
            {
                "part": batch["part"].take(item),
                "run": hashes,
                "wording": digests[item].view(np.int64),
            }
        )

    ngrams = map_batches(items, hash_ngrams, "part bigint, run bigint, wording bigint")
    stats = ngrams.groupBy("run").agg(
        F.count_distinct("wording").alias("items"), F.collect_set("part").alias("parts")
    )
    return stage(
        stats.filter(F.col("items") >= boilerplate_threshold).selectExpr(
            "explode(parts) AS part", "run"
        ),
        "runs",
    )


def _positions_in_segment(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    return concat_ranges(np.zeros_like(sizes), sizes)


def _non_boilerplate_mask(words: Words, boilerplate: np.ndarray) -> np.ndarray:
    """Return a mask of the item words to score, falling back to boilerplate words where an item has too few others."""
    starts = np.flatnonzero(
        np.isin(words.window_hashes(MIN_MATCH_WORDS), boilerplate)
        & words.starts_window(MIN_MATCH_WORDS)
    )
    is_scored = np.ones(len(words.hashes), bool)
    item = words.rows()
    is_scored[concat_ranges(starts, np.full(len(starts), MIN_MATCH_WORDS))] = False
    item_gap = len(is_scored)
    positions = np.arange(item_gap) + item.astype(np.int64) * item_gap
    scored_positions = np.r_[-np.inf, positions[is_scored], np.inf]
    next_index = np.searchsorted(scored_positions, positions)
    distance = np.minimum(
        scored_positions[next_index] - positions,
        positions - scored_positions[next_index - 1],
    )
    is_scored[
        np.lexsort([distance, item])[
            _positions_in_segment(words.counts) < MIN_MATCH_WORDS
        ]
    ] = True
    return is_scored | (distance >= item_gap)


def _hash_skip_bigrams(words: Words, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with the one ``distance`` later. Also return a mask of the pairs that lie within one text."""
    return words.hashes * GOLDEN_RATIO_64 + np.roll(
        words.hashes, -distance
    ), words.starts_window(distance + 1)


def _select_seed_positions(
    words: Words,
    is_scored: np.ndarray,
    log_counts: np.ndarray,
    distance: int,
    seed_share: float,
) -> np.ndarray:
    """Return the start positions of the rarer bigrams in each window. Distance 0 applies only to single-word items."""
    hashes, in_bounds = _hash_skip_bigrams(words, distance)
    is_eligible = (
        is_scored | np.roll(is_scored, -distance)
        if distance
        else np.repeat(words.counts == 1, words.counts)
    )
    positions = np.flatnonzero(in_bounds & is_eligible)
    item, (codes, _) = words.rows()[positions], encode(hashes[positions])
    frequency_score = (
        log_counts[positions]
        + log_counts[positions + distance]
        + np.log(np.bincount(codes)[codes])
    )
    window = _positions_in_segment(np.diff(run_offsets(item))) // SEED_WINDOW_SIZE
    window_offsets = run_offsets(item, window)
    rarest = concat_ranges(
        window_offsets[:-1], np.ceil(seed_share * np.diff(window_offsets)).astype(int)
    )
    return positions[np.lexsort([frequency_score, window, item])[rarest]]


@dataclass(frozen=True)
class _Items:
    """A benchmark partition with an inverted index of its seeds.

    Seed ``seeds[i]`` starts at the word positions ``places[firsts[i]:firsts[i + 1]]``. ``gains`` holds the match score
    of each word, and an item's leak threshold is the score of ``needed_words`` consecutive matching words.
    """

    ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    gains: np.ndarray
    needed_words: np.ndarray
    distances: tuple[int, ...]
    seeds: np.ndarray
    firsts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        items: pa.Table,
        boilerplate: np.ndarray,
        corpus: DataFrame,
        seed_share: float,
        min_similarity: float,
    ) -> "_Items":
        words = _tokenize_words(items["text"])
        if n_short := np.isin(words.counts, [1, 2]).sum():
            log.warning(
                "%d benchmark items have only one or two words, and match wherever those occur",
                n_short,
            )
        is_scored = _non_boilerplate_mask(words, boilerplate)
        log_counts = np.log1p(_corpus_word_counts(corpus, words.hashes))
        n_scored = segment_sums(is_scored, words.offsets)
        distances = (0, 1, 2) if 1 in words.counts else (1, 2)
        min_words = np.minimum(
            np.clip(min_similarity * n_scored, MIN_MATCH_WORDS, SUFFICIENT_MATCH_WORDS),
            n_scored,
        )

        selected = [
            _select_seed_positions(words, is_scored, log_counts, distance, seed_share)
            for distance in distances
        ]
        seeds = np.concatenate(
            [
                _hash_skip_bigrams(words, distance)[0][starts]
                for distance, starts in zip(distances, selected)
            ]
        )
        positions = np.concatenate(selected)
        order = np.lexsort([positions, seeds])
        # If a seed repeats within an item, keep its first and last positions: their passages cover the others.
        group_offsets = run_offsets(seeds[order], words.rows()[positions[order]])
        order = order[np.union1d(group_offsets[:-1], group_offsets[1:] - 1)]
        seed_offsets = run_offsets(seeds[order])
        fields = (
            items["item_id"].combine_chunks(),
            words.hashes,
            words.offsets,
            is_scored * np.int8(MATCH),
            min_words,
        )
        return cls(
            *fields,
            distances,
            seeds[order[seed_offsets[:-1]]],
            seed_offsets,
            positions[order],
        )

    def passages(self, words: Words) -> Iterator[_Candidates]:
        """Yield the candidate passages found by seed hits, one chunk of items at a time.

        Chunking bounds memory even if a seed is frequent in both the documents and the benchmark. A seed also matches
        a bigram at the other skip distance, which allows for an inserted or deleted word.
        """
        hashes, in_bounds = map(
            np.concatenate,
            zip(*(_hash_skip_bigrams(words, distance) for distance in self.distances)),
        )
        seed_ids = index_of(hashes, self.seeds)
        hits = np.flatnonzero((seed_ids >= 0) & in_bounds)
        hits = hits[np.argsort(seed_ids[hits])]
        hit_offsets = run_offsets(seed_ids[hits])
        matched_seeds = seed_ids[hits[hit_offsets[:-1]]]
        hits = hits % max(len(words.hashes), 1)
        n_postings = np.diff(self.firsts)[matched_seeds]
        positions = self.places[concat_ranges(self.firsts[matched_seeds], n_postings)]
        order = np.argsort(positions)
        positions = positions[order]
        hit_group = np.repeat(np.arange(len(matched_seeds)), n_postings)[order]
        item = np.searchsorted(self.offsets, positions, side="right") - 1
        n_hits = np.diff(hit_offsets)[hit_group]
        item_offsets = run_offsets(item)
        for chunk in chunk_slices(
            sizes_to_offsets(n_hits)[item_offsets], _HITS_AT_ONCE
        ):
            postings = np.arange(item_offsets[chunk.start], item_offsets[chunk.stop])
            exploded = np.repeat(postings, n_hits[postings])
            yield self._around(
                words,
                hits[concat_ranges(hit_offsets[hit_group[postings]], n_hits[postings])],
                item[exploded],
                positions[exploded],
            )

    def _around(
        self,
        words: Words,
        hits: np.ndarray,
        item: np.ndarray,
        seed_positions: np.ndarray,
    ) -> _Candidates:
        """Extend each seed hit to the item's expected span, padded by half the item's length on both sides.

        Overlapping spans of the same item are merged, and kept if they have enough seed hits.
        """
        row = np.searchsorted(words.offsets, hits, side="right") - 1
        sizes = np.diff(self.offsets)[item]
        expected_starts = hits - (seed_positions - self.offsets[item])
        starts = np.maximum(expected_starts - sizes // 2, words.offsets[row])
        ends = np.minimum(expected_starts + sizes + sizes // 2, words.offsets[row + 1])
        order = np.lexsort([starts, item])
        hit_keys = item[order] << 32 | starts[order]
        starts, ends, item_row_keys = merge_spans(
            starts[order], ends[order], (item << 32 | row)[order]
        )
        item = item_row_keys >> 32
        row = item_row_keys & 0xFFFFFFFF
        n_hits = np.diff(
            np.searchsorted(hit_keys, item << 32 | starts), append=len(hit_keys)
        )
        keep = n_hits >= self.needed_words[item] // WORDS_PER_HIT
        return _Candidates(
            item[keep],
            row[keep],
            Stretches(words.hashes, starts, ends - starts).take(keep),
        )


def _corpus_word_counts(corpus: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each given word in the whole corpus."""
    broadcast_vocabulary = corpus.sparkSession.sparkContext.broadcast(
        count_values(word_hashes)[0]
    )

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        vocabulary = broadcast_vocabulary.value
        batch_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in _split_batch(batch):
            hashes, counts = count_values(_tokenize_words(chunk["text"]).hashes)
            batch_counts[index_of(hashes, vocabulary)] += counts
        nonzero = np.flatnonzero(batch_counts[:-1])
        return pa.table(
            {"word": vocabulary[nonzero].view(np.int64), "uses": batch_counts[nonzero]}
        )

    partial_counts = map_batches(
        corpus.select("text"), count_batch, "word bigint, uses bigint"
    )
    seen_words, totals = partial_counts.groupBy("word").sum("uses").toArrow().columns
    return lookup_values(
        word_hashes.view(np.int64), seen_words.to_numpy(), totals.to_numpy(), 0
    )


def _search_corpus(corpus: DataFrame, seed_index: _Items) -> DataFrame:
    get_seed_index = share(corpus.sparkSession, seed_index)

    def search_batch(batch: pa.RecordBatch) -> pa.Table:
        index, tables = get_seed_index(), []
        for chunk in _split_batch(batch):
            words = _tokenize_words(chunk["text"])
            tables.extend(
                _build_leaks_table(chunk, words, index, candidates)
                for candidates in index.passages(words)
            )
        return pa.concat_tables(tables)

    return map_batches(corpus, search_batch, _LEAKS_SCHEMA)


def _build_leaks_table(
    batch: pa.RecordBatch, words: Words, index: _Items, candidates: _Candidates
) -> pa.Table:
    item, row, passages = candidates
    items = Stretches(index.words, index.offsets[item], np.diff(index.offsets)[item])
    scores, ends = _align_in_batches(items, passages, index.gains)
    leaks = np.flatnonzero(scores >= MATCH * index.needed_words[item])
    leaked_items = items.take(leaks)
    verbatim_scores = segment_sums(
        index.gains[concat_ranges(*leaked_items[1:])].astype(np.int64),
        sizes_to_offsets(leaked_items.sizes),
    )
    # Recover each alignment's start position by aligning in reverse from its end.
    prefixes = Stretches(passages.words, passages.starts, ends).take(leaks)
    _, lengths = _align_in_batches(
        leaked_items.backwards(), prefixes.backwards(), index.gains[::-1]
    )
    end_words = prefixes.starts + prefixes.sizes - words.offsets[row[leaks]]
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row[leaks]),
            "text_hash": batch["text_hash"].take(row[leaks]),
            "item_id": index.ids.take(item[leaks]),
            "score": scores[leaks],
            "similarity": scores[leaks] / verbatim_scores,
            "start_word": end_words - lengths,
            "end_word": end_words,
        }
    )


def _align_in_batches(
    items: Stretches, passages: Stretches, gains: np.ndarray
) -> tuple[np.ndarray, ...]:
    chunks = chunk_slices(sizes_to_offsets(passages.sizes), _CELLS_AT_ONCE)
    return tuple(
        map(
            np.concatenate,
            zip(
                *(
                    align(items.take(chunk), passages.take(chunk), gains)
                    for chunk in chunks
                )
            ),
        )
    )
