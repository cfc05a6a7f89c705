"""Statistical word segmentation that learns out-of-vocabulary words from the store names.

Dictionary terms are matched first and are never split. In the *gaps* between them, an n-gram is accepted
as a word if it is frequent, has high cohesion (pointwise mutual information) and has varied neighbours
on both sides (branching entropy; Jin and Tanaka-Ishii, 2006). Words too rare for these statistics are
recognised by how often their characters occur at the start, middle and end of known words. Each distinct
gap is then segmented once, along its most likely path. Word length is unbounded; long n-grams are counted by
their 64-bit hashes.
"""

import math
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import list_sizes
from shelftag.functions.text import HAN, char_ngrams
from shelftag.functions.wide import array_of, number_array
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import skewed_join
from shelftag.operators.lookups import (
    ANCHOR_LENGTH,
    with_contained_words,
    with_known_words,
    with_anchored_substrings,
)
from shelftag.operators.segmentation import Segmenter
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sizing import task_count, repartition_if_small
from shelftag.sources.files import export_parquet

# Minimum number of occurrences for an n-gram to be accepted as a word.
MIN_COUNT = 5
# Cohesion and branching entropy are in nats.
MIN_COHESION = 2.5
MIN_BRANCHING_ENTROPY = 0.5
# Assumed fraction of the words in gaps that are too rare to be discovered from counts.
UNSEEN_WORD_SHARE = 0.05

_BOUNDARY_MARKER = "_"
# All n-grams up to this length are counted; longer ones only if their prefix survives pruning.
_INITIAL_NGRAM_LENGTH = 4
# Entropy below this value is floating-point error.
_ENTROPY_EPSILON = 1e-12


class StatisticalSegmenter:
    """A dictionary segmenter extended with words discovered in the ``text`` column of a corpus.

    Texts are deduplicated before counting, so that the name of a chain with many branches does not become a word.
    """

    def __init__(
        self,
        dictionary: Segmenter,
        corpus: DataFrame,
        text: str = "name",
        min_count: int = MIN_COUNT,
    ):
        self._dictionary = dictionary
        self._corpus, self._text = corpus, text
        tokens = dictionary.split_at_terms(
            repartition_if_small(corpus.select(text).distinct()), text
        )
        tokens = aggregate(
            tokens.selectExpr("explode_outer(words) AS word"), ["word"], "count(*) AS n"
        )
        gaps = tokens.filter(f"word RLIKE r'[{HAN}]'").join(
            dictionary.terms(), "word", "left_anti"
        )
        # Gaps are small but expensive to process, so repartition explicitly to keep them from being coalesced.
        gaps = gaps.withColumnRenamed("word", "gap").repartition(
            task_count(corpus.sparkSession), "gap"
        )
        self._gaps = checkpoint(gaps)
        self._grams = _find_frequent_ngrams(self._gaps, min_count)
        self._n_characters = (
            self._gaps.agg(F.expr("sum(n * length(gap))")).first()[0] or 1
        )

    def new_words(self) -> DataFrame:
        """Return ``word`` and ``n_uses`` for n-grams with enough branching entropy and cohesion at every split point.

        A prefix or suffix that is always extended the same way may be missing from the n-gram table. It takes the
        count of the next longer one.
        """

        def count_expr(side_filter: str, order_by: str) -> str:
            return f"greatest(n_uses, max(if({side_filter}, n_half, 0)) OVER (PARTITION BY word ORDER BY {order_by}))"

        prefix = "true, size, left(word, size)"
        suffix = "false, length(word) - size, right(word, size)"
        halves = (
            self._grams.filter(
                f"length(word) > 1 AND freedom >= {MIN_BRANCHING_ENTROPY}"
            )
            .selectExpr(
                "word",
                "n_uses",
                f"explode({number_array(_distinct_word_lengths(self._grams), 'int')}) AS size",
            )
            .filter("size < length(word)")
            .selectExpr(
                "word",
                "n_uses",
                f"stack(2, {prefix}, {suffix}) AS (is_head, cut, half)",
            )
        )
        log_marginals = f"ln({count_expr('is_head', 'cut DESC')}) + ln({count_expr('NOT is_head', 'cut')})"
        splits = skewed_join(
            halves, self._grams.selectExpr("word AS half", "n_uses AS n_half"), "half"
        )
        splits = splits.withColumn(
            "cohesion",
            F.expr(f"ln(n_uses) + ln({self._n_characters}) - ({log_marginals})"),
        )
        word_cohesion = aggregate(
            splits, ["word", "n_uses"], "min(cohesion) AS cohesion"
        )
        return word_cohesion.filter(F.col("cohesion") >= MIN_COHESION).drop("cohesion")

    def segmented_corpus(self) -> DataFrame:
        """Return the corpus with ``words``, which concatenate to each text's letters, digits and Han characters."""
        costs = checkpoint(self._costs())
        gaps_with_costs = with_contained_words(
            self._gaps, "gap", costs, HAN, _distinct_word_lengths(costs)
        )

        def segment_gaps(gaps: pa.Array, known: pa.Array) -> pa.Array:
            segments = (
                viterbi_segment(gap, dict(pairs))
                for gap, pairs in zip(gaps.to_pylist(), known.to_pylist())
            )
            return pa.array(segments, pa.list_(pa.string()))

        segments = gaps_with_costs.select(
            "gap", F.arrow_udf(segment_gaps, "array<string>")("gap", "known")
        )
        df = self._dictionary.split_at_terms(
            repartition_if_small(self._corpus), self._text
        )
        df = with_known_words(
            df, "words", "words", checkpoint(segments.toDF("word", "value"))
        )
        return df.withColumn(
            "words", F.arrow_udf(_expand_segments, "array<string>")("words", "known")
        ).drop("known")

    def _costs(self) -> DataFrame:
        """Return ``word`` and ``value``: the negative log probability of each token as a standalone word.

        Characters also get the costs of being the first, an inner or the last character of an unseen word. A
        character's standalone count is the number of its occurrences not covered by the new words.
        """
        new_words = checkpoint(self.new_words())
        words = new_words.union(self._dictionary.terms().withColumn("n_uses", F.lit(0)))
        char_positions = (
            words.union(self._grams.filter("length(word) = 1").drop("freedom"))
            .selectExpr("word", "n_uses", "length(word) AS size")
            .selectExpr(
                "n_uses", "size", "posexplode(split(word, '')) AS (at, character)"
            )
            .selectExpr(
                "character",
                "n_uses",
                """CASE WHEN size = 1 THEN 'anywhere' WHEN at = 0 THEN 'first'
                        WHEN at = size - 1 THEN 'last' ELSE 'inner' END AS place""",
            )
        )
        n_standalone = "greatest(sum(if(place = 'anywhere', n_uses, -n_uses)), 1)"
        n_words = words.count() + 1
        char_costs = [f"ln({self._n_characters} / {n_standalone})"]
        char_costs += [
            f"ln({n_words} / (count_if(place = '{pos}') + 0.1D))"
            for pos in ("first", "inner", "last")
        ]
        word_costs = new_words.selectExpr(
            "word", f"array(ln({self._n_characters} / n_uses)) AS value"
        )
        return word_costs.union(
            aggregate(char_positions, ["character"], array_of(char_costs))
        )


def _distinct_word_lengths(words: DataFrame) -> list[int]:
    """Return the sorted distinct lengths of ``word``, always including 1."""
    return sorted(
        {
            1,
            *(
                length
                for (length,) in words.selectExpr("length(word)").distinct().collect()
            ),
        }
    )


def _find_frequent_ngrams(gaps: DataFrame, min_count: int) -> DataFrame:
    """Return all characters and frequent n-grams with their counts and branching entropy (``freedom``).

    N-grams are grown level by level until none can be extended, at most doubling in length per level. An n-gram is
    pruned if extending it cannot yield a word: it is rare, always has the same left neighbour, or just repeats a
    short pattern.
    """
    padded = gaps.selectExpr(
        "n", f"concat('{_BOUNDARY_MARKER}', gap, '{_BOUNDARY_MARKER}') AS text"
    )
    windows = ", ".join(
        char_ngrams("text", length + 2, HAN + _BOUNDARY_MARKER)
        for length in range(1, _INITIAL_NGRAM_LENGTH + 1)
    )
    ngrams = level = checkpoint(
        _ngram_statistics(
            padded.selectExpr("n", f"explode(concat({windows})) AS window"), min_count
        )
    )
    length = _INITIAL_NGRAM_LENGTH
    while True:
        is_periodic = f"{length > _INITIAL_NGRAM_LENGTH} AND contains(substring(word, 2), left(word, {length // 2}))"
        stems = level.filter(
            f"length(word) = {length} AND is_open AND NOT ({is_periodic})"
        ).select("word")
        if stems.isEmpty():
            return ngrams.drop("is_open")
        extend_prefixes = (
            _extend_short_prefixes if length < ANCHOR_LENGTH else _extend_long_prefixes
        )
        level, length = (
            checkpoint(extend_prefixes(padded, stems, length, min_count)),
            2 * length,
        )
        ngrams = ngrams.union(level)


def _extend_short_prefixes(
    padded: DataFrame, stems: DataFrame, length: int, min_count: int
) -> DataFrame:
    """Compute statistics for the frequent n-grams that extend a prefix in ``stems`` to at most ``2 * length``."""
    suffixes = _filter_by_prefix(_extract_suffixes(padded, length), stems, length)
    windows = f"explode(transform(sequence({length + 3}, length(tail)), size -> left(tail, size))) AS window"
    return _ngram_statistics(suffixes.selectExpr("n", windows), min_count)


def _extend_long_prefixes(
    padded: DataFrame, stems: DataFrame, length: int, min_count: int
) -> DataFrame:
    """Like :func:`_extend_short_prefixes`, but keep only candidate words and the next level's stems.

    Materialising every prefix of a suffix is quadratic in its length, so prefixes are counted by a cumulative
    hash and only the retained ones are extracted as strings.
    """
    texts = padded.filter(f"length(text) > {length + 2}")
    patterns = stems.withColumn("length", F.lit(2 * length))
    matches = with_anchored_substrings(
        texts, "text", patterns, HAN, margin=1
    ).selectExpr("n", "explode(_stretches) AS (tail, times)")
    suffixes = aggregate(
        _filter_by_prefix(matches, stems, length),
        ["tail"],
        "sum(n * times) AS n",
        "xxhash64(tail) AS id",
    )
    # Write to Parquet: a checkpoint would keep the optimizer's size estimate, which the joins multiply at each level.
    suffixes = export_parquet(
        suffixes, new_scratch_path(suffixes.sparkSession, "tails")
    )
    characters = "posexplode(split(substring(tail, 2), '')) AS (size, next)"
    window_spec = (
        "PARTITION BY id ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prefixes = (
        suffixes.selectExpr("id", "n", "left(tail, 1) AS previous", characters)
        .withColumn(
            "word", F.expr(f"hex(bit_xor(xxhash64(size, next)) OVER ({window_spec}))")
        )
        .filter(f"size > {length}")
    )
    stats = _ngram_statistics(
        prefixes.selectExpr("n", "concat(previous, word, next) AS window"), min_count
    )
    examples = aggregate(prefixes, ["word"], "min(id) AS id", "min(size) AS size")
    candidates = stats.join(examples, "word").filter(
        f"freedom > {_ENTROPY_EPSILON} OR size = {2 * length}"
    )
    return (
        candidates.join(suffixes, "id")
        .withColumn("word", F.expr("substring(tail, 2, size)"))
        .select(stats.columns)
    )


def _extract_suffixes(padded: DataFrame, length: int) -> DataFrame:
    """Extract a ``tail`` of ``length + 1`` to ``2 * length`` characters, plus both neighbours, at each position."""
    pattern = f"(?=(.[{HAN}]{{{length + 1},{2 * length}}}.))"
    return padded.selectExpr(
        "n", f"explode(regexp_extract_all(text, r'{pattern}', 1)) AS tail"
    )


def _filter_by_prefix(suffixes: DataFrame, stems: DataFrame, length: int) -> DataFrame:
    return skewed_join(
        suffixes.withColumn("word", F.substring("tail", 2, length)), stems, "word"
    )


def _ngram_statistics(windows: DataFrame, min_count: int) -> DataFrame:
    """Compute statistics for the n-grams in ``window``, each of which includes one neighbour on either side.

    ``freedom`` is the lower of the left and right branching entropies, and ``is_open`` is true if the left
    neighbour varies. Each gap boundary counts as a distinct neighbour.
    """
    neighbours = windows.selectExpr(
        "n",
        "substring(window, 2, length(window) - 2) AS word",
        "stack(2, true, ascii(window), false, ascii(right(window, 1))) AS (before, neighbour)",
    )
    counts = aggregate(neighbours, ["word", "before", "neighbour"], "sum(n) AS n")
    is_boundary = f"neighbour = {ord(_BOUNDARY_MARKER)}"
    n_log_n = f"if({is_boundary}, 0, n * ln(n))"
    ngrams = aggregate(
        counts,
        ["word"],
        "sum(if(before, n, 0)) AS n_uses",
        f"greatest(sum(if(before, {n_log_n}, 0)), sum(if(before, 0, {n_log_n}))) AS repeats",
        f"count_if(before) > 1 OR any(before AND {is_boundary}) AS is_open",
    )
    frequent = ngrams.filter(f"n_uses >= {int(min_count)} OR length(word) = 1")
    return frequent.selectExpr(
        "word", "n_uses", "ln(n_uses) - repeats / n_uses AS freedom", "is_open"
    )


def viterbi_segment(gap: str, costs: Mapping[str, Sequence[float]]) -> list[str]:
    """Segment a gap along its minimum-cost path, breaking ties in favour of the longest last word.

    ``costs`` holds each known word's cost and, for each character, its costs as a standalone word and as the first,
    an inner and the last character of an unseen word. The search keeps only a window of path costs as long as the
    longest word, the best path ending inside an unseen word, and one backpointer per position, so it runs in time
    linear in the gap length.
    """
    lengths_by_last_char = defaultdict(set)
    unseen_penalty = -math.log(UNSEEN_WORD_SHARE)
    for token in costs:
        lengths_by_last_char[token[-1]].add(len(token))
    path_costs = deque([0.0], maxlen=max(map(len, costs)))
    backpointers = [0]
    unseen_cost, unseen_start = math.inf, 0
    for end, character in enumerate(gap, 1):
        _, first_cost, inner_cost, last_cost = costs[character]
        best = unseen_cost + last_cost, unseen_start
        for length in lengths_by_last_char[character]:
            if length <= end and (token_costs := costs.get(gap[end - length : end])):
                best = min(best, (path_costs[-length] + token_costs[0], end - length))
        unseen_cost, unseen_start = min(
            (unseen_cost + inner_cost, unseen_start),
            (path_costs[-1] + first_cost + unseen_penalty, end - 1),
        )
        path_costs.append(best[0])
        backpointers.append(best[1])
    words, end = [], len(gap)
    while end:
        words.append(gap[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _expand_segments(texts: pa.Array, known: pa.Array) -> pa.Array:
    """Replace each token in ``texts`` with its segmentation from the ``known`` maps, if it has one."""
    tokens = texts.flatten()
    singletons = pa.ListArray.from_arrays(np.arange(len(tokens) + 1), tokens)
    segments = pc.coalesce(
        known.items.cast(singletons.type).take(pc.index_in(tokens, known.keys)),
        singletons,
    )
    offsets = np.r_[0, list_sizes(segments).cumsum()][
        np.r_[0, list_sizes(texts).cumsum()]
    ]
    return pa.ListArray.from_arrays(offsets, segments.flatten(), mask=texts.is_null())
