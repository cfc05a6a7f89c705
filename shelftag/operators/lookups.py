"""Match the words of each text against a lookup table of any size."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from shelftag.arrow import list_sizes
from shelftag.functions.text import digest, char_ngrams
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.sizing import collect_if_small

MAX_SHIPPED_WORDS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
# Longer words are searched for only at positions where their prefix of this length matches.
ANCHOR_LENGTH = 32


def with_known_words(
    df: DataFrame, text_col: str, words_expr: str, lookup_df: DataFrame
) -> DataFrame:
    """Add ``known``, a map from each of the row's words found in ``lookup_df`` to its lookup value.

    ``words_expr`` is an array expression that depends only on ``text_col``. ``lookup_df`` has a unique
    ``word`` and a ``value``. A small lookup table is broadcast in a UDF to avoid a shuffle. A large one
    is joined to the words of the distinct texts.
    """
    lookup_df = lookup_df.select("word", "value")
    map_type = MapType(StringType(), lookup_df.schema.toNullable()["value"].dataType)
    words_expr = f"array_distinct({words_expr})"
    arrow_table = collect_if_small(lookup_df, MAX_SHIPPED_WORDS)
    if arrow_table is not None and arrow_table.nbytes <= MAX_BROADCAST_BYTES:
        return df.withColumn(
            "known", _make_lookup_udf(arrow_table, map_type)(F.expr(words_expr))
        )

    def explode_words(texts: DataFrame) -> DataFrame:
        hashed = (
            texts.select(text_col)
            .distinct()
            .selectExpr("*", f"{digest(text_col)} AS _digest")
        )
        return hashed.selectExpr("_digest", f"explode({words_expr}) AS word")

    matches = skewed_join(
        explode_words(df),
        lookup_df,
        "word",
        left_probe=explode_words(sample_for_skew(df)),
    )
    matches_by_text = aggregate(
        matches,
        ["_digest"],
        "map_from_entries(collect_list(struct(word, value))) AS known",
    )
    joined = skewed_join(
        df.withColumn("_digest", F.expr(digest(text_col))),
        matches_by_text,
        "_digest",
        "left",
    )
    empty_map = F.create_map().cast(map_type)
    return joined.withColumn("known", F.coalesce("known", empty_map)).drop("_digest")


def with_contained_words(
    df: DataFrame,
    text_col: str,
    lookup_df: DataFrame,
    characters: str,
    lengths: Sequence[int],
) -> DataFrame:
    """Add ``known`` for the lookup words of the given lengths that are substrings of the text."""
    long_substrings = "array()"
    if max(lengths) > ANCHOR_LENGTH:
        long_words = lookup_df.selectExpr("word", "length(word) AS length").filter(
            f"length > {ANCHOR_LENGTH}"
        )
        df = with_anchored_substrings(df, text_col, long_words, characters)
        long_substrings = "map_keys(_stretches)"
    df = df.withColumn(
        "_sought",
        F.expr(
            f"struct({text_col} AS text, CAST({long_substrings} AS array<string>) AS long)"
        ),
    )
    short_ngrams = (
        char_ngrams("_sought.text", length, characters)
        for length in lengths
        if length <= ANCHOR_LENGTH
    )
    words_expr = f"concat({', '.join([*short_ngrams, '_sought.long'])})"
    return with_known_words(
        df.drop("_stretches"), "_sought", words_expr, lookup_df
    ).drop("_sought")


def with_anchored_substrings(
    df: DataFrame,
    text_col: str,
    long_words: DataFrame,
    characters: str,
    margin: int = 0,
) -> DataFrame:
    """Add ``_stretches``, a map from each candidate substring for a long word to its occurrence count.

    Wherever the first :data:`ANCHOR_LENGTH` characters of a ``word`` in ``long_words`` match, a substring of its
    ``length`` is extracted, extended by ``margin`` on each side and clipped to the text. Extracting at every
    position would cost O(text length * word length).
    """

    def count_substrings(
        text: str | None, lengths_by_anchor: dict[str, list[int]]
    ) -> Counter[str]:
        return Counter(
            text[max(start - margin, 0) : start + length + margin]
            for start in range(len(text) if lengths_by_anchor else 0)
            for length in lengths_by_anchor.get(text[start : start + ANCHOR_LENGTH], ())
        )

    def extract_substrings(texts: pa.Array, anchor_matches: pa.Array) -> pa.Array:
        counters = map(
            count_substrings, texts.to_pylist(), map(dict, anchor_matches.to_pylist())
        )
        return pa.array(
            [list(counter.items()) for counter in counters],
            pa.map_(pa.string(), pa.int64()),
        )

    anchors = long_words.selectExpr(f"left(word, {ANCHOR_LENGTH}) AS word", "length")
    anchors = aggregate(anchors, ["word"], "sort_array(collect_set(length)) AS value")
    anchored = with_known_words(
        df, text_col, char_ngrams(text_col, ANCHOR_LENGTH, characters), anchors
    )
    substrings_udf = F.arrow_udf(
        extract_substrings, "map<string, bigint>"
    ).asNondeterministic()
    return anchored.withColumn("_stretches", substrings_udf(text_col, "known")).drop(
        "known"
    )


def _make_lookup_udf(table: pa.Table, map_type: MapType):
    keys = table["word"].combine_chunks()
    values = table["value"].combine_chunks()

    def lookup_words(word_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(word_lists.flatten(), keys)
        cumulative_matches = np.r_[
            0, indices.is_valid().to_numpy(zero_copy_only=False).cumsum()
        ]
        offsets = cumulative_matches[np.r_[0, list_sizes(word_lists).cumsum()]].astype(
            np.int32
        )
        matched_indices = indices.drop_null()
        return pa.MapArray.from_arrays(
            offsets, keys.take(matched_indices), values.take(matched_indices)
        )

    # Mark the UDF nondeterministic so Spark does not inline it into downstream lambdas, where it cannot run.
    return F.arrow_udf(lookup_words, map_type).asNondeterministic()
