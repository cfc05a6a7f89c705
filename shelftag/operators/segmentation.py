"""Word segmentation of store names using a do-not-split dictionary and a stop word list.

A run of ASCII letters and digits is one word. Han runs are segmented by forward maximum matching: take the
longest dictionary term at each position, falling back to a single character. Other characters are delimiters.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.text import (
    ALPHANUMERIC,
    HAN,
    clean_name,
    all_non_empty,
    trim_white_space,
)
from shelftag.operators.grouping import aggregate
from shelftag.operators.lookups import with_contained_words
from shelftag.sizing import collect_if_small

# Word lists within these limits are compiled into the query plan. Larger ones are looked up per text.
MAX_COMPILED_TERMS = 20_000
MAX_COMPILED_TERM_LENGTH = 64

_LATIN_WORD_PATTERN = f"[{ALPHANUMERIC}]+"
_MAX_BRANCHES_PER_ALTERNATION = 24


def trim_terms(terms: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from each term and drop empty terms."""
    return terms.withColumn("term", F.expr(trim_white_space("term"))).filter(
        all_non_empty("term")
    )


class Segmenter:
    """Segments text using ``terms`` of kind 'keep' (dictionary terms) and 'stop' (stop words).

    Typical word lists are compiled into one regex and one set, so segmentation is a plain projection in
    the JVM. For larger lists, the terms contained in each text are looked up first.
    """

    def __init__(self, terms: DataFrame):
        can_match = (
            rf"kind = 'keep' AND term RLIKE r'\A[{HAN}]{{2,}}\z' OR "
            rf"kind = 'stop' AND term RLIKE r'\A(?:{_LATIN_WORD_PATTERN}|[{HAN}]+)\z'"
        )
        self._terms = trim_terms(terms).filter(can_match).select("term", "kind")
        self._compiled = _compile_dictionary(self._terms)

    def terms(self) -> DataFrame:
        """Return the distinct dictionary terms that can match, in a ``word`` column."""
        return self._terms.filter("kind = 'keep'").selectExpr("term AS word").distinct()

    def segment(self, df: DataFrame, text_col: str = "name") -> DataFrame:
        """Add ``words``, an array of all words in the text, in order. Null text yields null."""
        return self._with_words(df, text_col).drop("_text", "_stop_words")

    def split_at_terms(self, df: DataFrame, text_col: str = "name") -> DataFrame:
        """Like :meth:`segment`, but keep consecutive unmatched Han characters together as one word."""
        return self._with_words(df, text_col, whole_gaps=True).drop(
            "_text", "_stop_words"
        )

    def cut(self, df: DataFrame, text_col: str = "name") -> DataFrame:
        """Add ``words`` from the cleaned text, removing stop words unless that would leave no words."""
        is_stop = (
            self._compiled.is_stop_word
            if self._compiled
            else "array_contains(_stop_words, word)"
        )
        non_stop_words = F.expr(f"filter(words, word -> ({is_stop}) IS NOT TRUE)")
        return (
            self._with_words(df, clean_name(text_col))
            .withColumn("_kept", non_stop_words)
            .withColumn("words", F.expr("if(size(_kept) > 0, _kept, words)"))
            .drop("_text", "_kept", "_stop_words")
        )

    def _with_words(
        self, df: DataFrame, text_expr: str, whole_gaps: bool = False
    ) -> DataFrame:
        df = df.withColumn("_text", F.expr(text_expr))
        if self._compiled:
            terms = [self._compiled.term_pattern] if self._compiled.term_pattern else []
            gap_end = "|".join([*terms, rf"[^{HAN}]|\z"])
            pattern = "|".join(
                [
                    _LATIN_WORD_PATTERN,
                    *terms,
                    f"[{HAN}]+?(?={gap_end})" if whole_gaps else f"[{HAN}]",
                ]
            )
            return df.withColumn(
                "words", F.regexp_extract_all("_text", F.lit(pattern), 0)
            )
        term_kinds = aggregate(self._terms, ["term"], "collect_set(kind)").toDF(
            "word", "value"
        )
        lengths = sorted(
            length
            for (length,) in term_kinds.selectExpr("length(word)").distinct().collect()
        )
        df = with_contained_words(
            df, "_text", term_kinds, ALPHANUMERIC + HAN, lengths or [1]
        )
        terms_of_kind = "map_keys(map_filter(known, (term, kinds) -> array_contains(kinds, '{}')))".format

        def segment_runs(runs: pa.Array, terms: pa.Array) -> pa.Array:
            words = (
                _split_on_terms(*row, whole_gaps)
                for row in zip(runs.to_pylist(), terms.to_pylist())
            )
            return pa.array(words, pa.list_(pa.string()))

        runs = F.regexp_extract_all(
            "_text", F.lit(f"{_LATIN_WORD_PATTERN}|[{HAN}]+"), 0
        )
        words = F.arrow_udf(segment_runs, "array<string>").asNondeterministic()(
            runs, F.expr(terms_of_kind("keep"))
        )
        return df.withColumns(
            {"words": words, "_stop_words": F.expr(terms_of_kind("stop"))}
        ).drop("known")


def _split_on_terms(
    runs: list[str] | None, terms: list[str], whole_gaps: bool
) -> list[str] | None:
    """Split a text's Latin and Han character runs into words, using the few terms that occur in the text."""
    term_set = set(terms)
    lengths = sorted({len(term) for term in terms}, reverse=True)

    def split_run(run: str) -> Iterator[str]:
        gap_start = pos = 0
        while pos < len(run):
            term = next(
                (run[pos : pos + n] for n in lengths if run[pos : pos + n] in term_set),
                "",
            )
            if not term and whole_gaps:
                pos += 1
                continue
            yield run[gap_start:pos]
            yield term or run[pos]
            gap_start = pos = pos + (len(term) or 1)
        yield run[gap_start:]

    return runs and [
        word
        for run in runs
        for word in ([run] if run.isascii() else split_run(run))
        if word
    ]


class _CompiledDictionary(NamedTuple):
    term_pattern: str
    is_stop_word: str


def _compile_dictionary(terms: DataFrame) -> _CompiledDictionary | None:
    """Build the dictionary regex and the stop word predicate on ``word``, or return None if the lists are too large.

    Terms contain only letters, digits and Han characters, so they need no escaping.
    """
    table = collect_if_small(terms, MAX_COMPILED_TERMS)
    if table is None:
        table = collect_if_small(terms.distinct(), MAX_COMPILED_TERMS)
    if table is None:
        return None
    entries = set(zip(table["term"].to_pylist(), table["kind"].to_pylist()))
    keep_terms = sorted(term for term, kind in entries if kind == "keep")
    if any(len(term) > MAX_COMPILED_TERM_LENGTH for term in keep_terms):
        return None
    stop_list = ", ".join(
        sorted(f"'{term}'" for term, kind in entries if kind == "stop")
    )
    return _CompiledDictionary(
        longest_match_pattern(keep_terms),
        f"word IN ({stop_list})" if stop_list else "false",
    )


def longest_match_pattern(terms: Sequence[str]) -> str:
    """Build a regex that matches the longest of ``terms``, which must be sorted.

    Spark compares the pattern with its cached copy for every row, so it is kept short: common prefixes are
    factored out, and leading characters with the same suffix pattern are merged into a character class.
    """
    suffix_patterns = {
        char: longest_match_pattern([term[1:] for term in group])
        for char, group in itertools.groupby(
            filter(None, terms), key=lambda term: term[0]
        )
    }
    branches = _regex_branches(suffix_patterns)
    if branches and terms[0] == "":
        return f"(?:{'|'.join(branches)})?"
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _regex_branches(suffix_patterns: dict[str, str]) -> list[str]:
    """Build regex alternatives by first character. Large alternations are grouped behind range lookaheads."""
    chars_by_suffix = defaultdict(str)
    for char, suffix in suffix_patterns.items():
        chars_by_suffix[suffix] += char
    if len(chars_by_suffix) <= _MAX_BRANCHES_PER_ALTERNATION:
        return [
            (chars if len(chars) == 1 else f"[{chars}]") + suffix
            for suffix, chars in chars_by_suffix.items()
        ]
    chunks = itertools.batched(
        suffix_patterns.items(),
        math.ceil(len(suffix_patterns) / _MAX_BRANCHES_PER_ALTERNATION),
    )
    return [
        f"(?=[{chunk[0][0]}-{chunk[-1][0]}])(?:{'|'.join(_regex_branches(dict(chunk)))})"
        for chunk in chunks
    ]
