"""Store name augmentation by synonym replacement, insertion and word swaps (Wei and Zou, 2019).

Input rows need a unique ``row_id`` and at least one word in ``words``. Every edit is a row-level
expression, so augmentation requires no shuffle and does not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.draws import SEED, draw, random_int, random_uniform
from shelftag.functions.wide import array_of
from shelftag.operators.grouping import aggregate
from shelftag.operators.lookups import with_known_words
from shelftag.scratch import checkpoint

# By default, request nine variants and edit 10% of the words in each.
NUM_AUG = 9
EDIT_RATE = 0.1
SWAP_ATTEMPTS = 3
TECHNIQUES = ("replace", "swap")


def with_synonyms(df: DataFrame, nearest_synonyms: DataFrame) -> DataFrame:
    """Add ``synonyms``, mapping each word to its synonyms, nearest first. Words with none are omitted."""
    synonyms_expr = (
        "sort_array(collect_list(struct(position, synonym))).synonym AS value"
    )
    lookup_df = checkpoint(aggregate(nearest_synonyms, ["word"], synonyms_expr))
    return with_known_words(df, "words", "words", lookup_df).withColumnRenamed(
        "known", "synonyms"
    )


def replace_words(
    df: DataFrame,
    rate: float = EDIT_RATE,
    seed: int = SEED,
    keys: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add ``n_edits`` and ``augmented``, in which random words are replaced with their ``synonyms``.

    Each edit samples a distinct word, weighted 1, 2, 3 and so on by first appearance, and one of
    its synonyms, weighted 3, 2, 1. It replaces every occurrence of the word.
    """
    df = df.selectExpr("*", "array_distinct(words) AS distinct_words")
    df = df.selectExpr(
        "*", f"least({_edit_count_expr(rate)}, size(distinct_words)) AS n_edits"
    )
    return df.selectExpr("*", f"{_replace_words_expr(seed, keys)} AS augmented").drop(
        "distinct_words"
    )


def swap_positions(
    df: DataFrame,
    rate: float = EDIT_RATE,
    seed: int = SEED,
    keys: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add ``n_edits`` and ``augmented``, in which random pairs of words are swapped.

    A swap is skipped if all three attempts to sample a second position return the first one.
    """
    df = df.selectExpr("*", f"{_edit_count_expr(rate)} AS n_edits")
    return df.selectExpr("*", f"{_swap_words_expr(seed, keys)} AS augmented")


def insert_word(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``augmented``, with a synonym (``inserted``) of a random ``source_word`` inserted at ``position``."""

    def random_element(array: str, purpose: str) -> str:
        return f"{array}[{random_int(f'size({array})', seed, purpose, 'row_id')}]"

    position = (
        f"CAST({random_int('size(words)', seed, 'insert-at', 'row_id')} AS int) + 1"
    )
    return (
        df.selectExpr("*", f"{random_element('words', 'insert-source')} AS source_word")
        .selectExpr(
            "*",
            f"{random_element(_synonym_options_expr('source_word'), 'insert-synonym')} AS inserted",
        )
        .selectExpr("*", f"{position} AS position")
        .selectExpr("*", "array_insert(words, position, inserted) AS augmented")
    )


def generate_variants(
    df: DataFrame,
    num_aug: float = NUM_AUG,
    replace_rate: float = EDIT_RATE,
    swap_rate: float = EDIT_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Expand each row to one row per ``technique`` and ``variant``, with its words in ``augmented``.

    Replacement and swapping each generate ``num_aug // 4 + 1`` variants, of which at most ``num_aug``
    are kept in total. Below 1, ``num_aug`` is the expected number kept. The 'original' is always included.
    """
    keys = ("row_id", "variant")
    n_edits = (
        f"if(technique = 'swap', {_edit_count_expr(swap_rate)}, "
        f"least({_edit_count_expr(replace_rate)}, size(distinct_words)))"
    )
    augmented = (
        f"CASE technique WHEN 'replace' THEN {_replace_words_expr(seed, keys)} "
        f"WHEN 'swap' THEN {_swap_words_expr(seed, keys)} ELSE words END"
    )
    return (
        df.selectExpr("*", "array_distinct(words) AS distinct_words")
        .selectExpr(
            "*",
            f"inline(concat(array({_variant_expr('original', 1)}), {_kept(num_aug, seed)}))",
        )
        .withColumn("n_edits", F.expr(n_edits))
        .withColumn("augmented", F.expr(augmented))
        .drop("distinct_words", "n_edits")
    )


def _variant_expr(technique: str, variant_number: int) -> str:
    return f"named_struct('technique', '{technique}', 'variant', {variant_number})"


def _kept(num_aug: float, seed: int) -> str:
    """Return a SQL expression that samples the variants to keep per row, before any is computed."""
    if num_aug < 0:
        raise ValueError(f"num_aug must not be negative: {num_aug}")
    variant_numbers = range(1, int(num_aug // 4) + 2)
    variants = [
        _variant_expr(technique, number)
        for technique in TECHNIQUES
        for number in variant_numbers
    ]
    if num_aug >= len(variants):
        return array_of(variants)
    if num_aug < 1:
        random_value = random_uniform(seed, "keep", "row_id", "one")
        return f"filter({array_of(variants)}, one -> {random_value} < {num_aug / len(variants)}D)"
    sort_key = draw(seed, "keep", "row_id", "one")
    keyed_variants = (
        f"transform({array_of(variants)}, one -> struct({sort_key} AS lot, one AS one))"
    )
    return f"slice(sort_array({keyed_variants}), 1, {int(num_aug)}).one"


def _edit_count_expr(rate: float) -> str:
    return f"greatest(CAST({float(rate)} * size(words) AS int), 1)"


def _synonym_options_expr(word: str) -> str:
    return f"coalesce(synonyms[{word}], array({word}))"


def _replace_words_expr(seed: int, keys: Sequence[str]) -> str:
    # Word i has weight i + 1 out of m(m + 1)/2; the triangular root maps a random integer to its word index.
    total_weight = "(size(distinct_words) + 1L) * size(distinct_words) DIV 2"
    word_sample = random_int(total_weight, seed, "replace-word", *keys, "step")
    word = f"distinct_words[floor((sqrt(8 * {word_sample} + 1) - 1) / 2)]"
    # The weights of the first one, two or three synonyms sum to 3, 5 or 6.
    total_weight = (
        f"array(3, 5, 6)[least(size({_synonym_options_expr('word')}), 3) - 1]"
    )
    synonym_sample = random_int(total_weight, seed, "replace-synonym", *keys, "step")
    synonym = (
        f"{_synonym_options_expr('word')}[array(0, 0, 0, 1, 1, 2)[{synonym_sample}]]"
    )
    return f"""aggregate(
        transform(
            transform(sequence(1, n_edits), step -> {word}),
            (word, step) -> named_struct('word', word, 'synonym', {synonym})),
        CAST(words AS array<string>),
        (text, edit) -> transform(text, word -> if(word = edit.word, edit.synonym, word)))"""


def _swap_words_expr(seed: int, keys: Sequence[str]) -> str:
    first_index, *attempts = (
        random_int("size(words)", seed, "swap", *keys, "step", str(attempt))
        for attempt in range(SWAP_ATTEMPTS + 1)
    )
    when_clauses = " ".join(
        f"WHEN {attempt} <> {first_index} THEN {attempt}" for attempt in attempts
    )
    return f"""aggregate(
        transform(
            sequence(1, n_edits),
            step -> named_struct('a', {first_index}, 'b', CASE {when_clauses} ELSE {first_index} END)),
        CAST(words AS array<string>),
        (text, edit) -> transform(text, (word, place) ->
            CASE place WHEN edit.a THEN text[edit.b] WHEN edit.b THEN text[edit.a] ELSE word END))"""
