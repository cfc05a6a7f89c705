"""Transform texts for fill-in-the-middle (FIM) training (Bavarian et al., 2022), with one regular expression per row.

``regexp_count`` counts the units, such as lines, and two random values select the split points ``a <= b``. The per-row
pattern ``(unit{a}+)(unit{b-a}+)(.*)`` then captures prefix, middle and suffix in a single match, and the replacement
reorders them. Possessive quantifiers keep no backtracking state, so a match takes linear time and constant stack
space for any number of units. The transform needs no shuffle and uses only Spark SQL functions.

| Form  | Text                                 |
| ----- | ------------------------------------ |
| psm   | <P> prefix <S> suffix <M> middle     |
| spm   | <S> suffix <P> prefix <M> middle     |
| plain | unchanged                            |
"""

import itertools
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7
# The matches of each pattern cover any text without gaps. A word includes its trailing whitespace.
UNITS = {"line": r"[^\n]*+\n|[^\n]++", "word": r"\S++\s*+|\s++", "character": r"[\s\S]"}


@dataclass(frozen=True)
class Sentinels:
    """The tokens that precede each part. None may overlap itself or another, or parsing would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        proper_suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(tokens, 2)
        )
        if is_nested or any(token.startswith(proper_suffixes) for token in tokens):
            raise ValueError(f"The sentinels {tokens} overlap")


SENTINELS = Sentinels()


def fill_in_middle(
    documents: DataFrame,
    *,
    unit: str = "line",
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = SENTINELS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fim_text``, ``form``, ``n_units``, and the code point counts ``prefix_chars`` and ``middle_chars``.

    About ``fim_percent`` percent of the texts are transformed, and ``spm_percent`` percent of those use SPM order. All
    random values derive from the SHA-256 of ``seed:doc_id``, so they are deterministic across partitionings and
    retries. The split points may coincide or fall at either end of the text, which leaves a part empty.

    A text that is empty or contains a sentinel stays plain, and plain rows have null character counts. A null text
    is treated as empty, and a null id is hashed as the empty string. Long texts are not truncated, and duplicate rows
    get identical results. All rows and other columns are preserved, except that existing columns with these five
    names are overwritten. An empty input gives an empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {sorted(UNITS)}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    form = F.col("form")
    split_rand_a, split_rand_b, fim_rand, spm_rand = _random_columns(seed)
    is_plain = (text == "") | (fim_rand % 100 >= fim_percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    with_form = documents.withColumns(
        {
            "n_units": F.regexp_count(text, F.lit(UNITS[unit])).cast("bigint"),
            "form": F.when(is_plain, PLAIN)
            .when(spm_rand % 100 < spm_percent, SPM)
            .otherwise(PSM),
        }
    )

    splits = [rand % (F.col("n_units") + 1) for rand in (split_rand_a, split_rand_b)]
    unit_group = f"((?:{UNITS[unit]}){{%d}}+)"
    pattern = F.format_string(
        rf"(?s)\A{unit_group}{unit_group}(.*+)",
        F.least(*splits),
        F.abs(splits[0] - splits[1]),
    )
    group_tokens = sentinels.prefix, sentinels.middle, sentinels.suffix
    prefix, middle, suffix = (
        f"{_escape_replacement(token)}${group}"
        for group, token in enumerate(group_tokens, 1)
    )
    replacement = F.when(form == PSM, prefix + suffix + middle).otherwise(
        suffix + prefix + middle
    )
    fim_text = F.when(form == PLAIN, text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )
    fim_df = with_form.withColumn("fim_text", fim_text)

    parts = fim_parts(F.col("fim_text"), form, sentinels)
    return fim_df.withColumns(
        {
            f"{name}_chars": F.length(parts[name]).cast("bigint")
            for name in ("prefix", "middle")
        }
    )


def fim_parts(
    fim_text: Column, form: Column, sentinels: Sentinels = SENTINELS
) -> Column:
    """Parse a FIM text into a struct of ``prefix``, ``middle`` and ``suffix``. Return null for a plain text."""

    def extract_part(
        start_token: str, psm_end_token: str, spm_end_token: str
    ) -> Column:
        remainder = F.substring_index(fim_text, start_token, -1)
        psm_part, spm_part = (
            F.substring_index(remainder, token, 1)
            for token in (psm_end_token, spm_end_token)
        )
        return F.when(form == PSM, psm_part).otherwise(spm_part)

    parts = F.struct(
        extract_part(sentinels.prefix, sentinels.suffix, sentinels.middle).alias(
            "prefix"
        ),
        F.substring_index(fim_text, sentinels.middle, -1).alias("middle"),
        extract_part(sentinels.suffix, sentinels.middle, sentinels.prefix).alias(
            "suffix"
        ),
    )
    return F.when(form != PLAIN, parts)


def restored_text(
    fim_text: Column, form: Column, sentinels: Sentinels = SENTINELS
) -> Column:
    """Reconstruct the original text from the ``fim_text`` and ``form`` columns of :func:`fill_in_middle`."""
    parts = fim_parts(fim_text, form, sentinels)
    return F.coalesce(
        F.concat(parts["prefix"], parts["middle"], parts["suffix"]), fim_text
    )


def _random_columns(seed: int) -> list[Column]:
    """Derive four pseudorandom unsigned 32-bit integers per row from ``seed`` and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]


def _escape_replacement(token: str) -> str:
    """Escape a token for a regex replacement, where a bare dollar sign or digit could be read as a group reference."""
    return "".join(rf"\{character}" for character in token)
