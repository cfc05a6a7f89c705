"""Small test corpora with duplicates, near-duplicates and edge cases. All texts are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.warehouses import create_df

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = "block target source score lang_pred row document place key value rank host verdict ids digest".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two  words\n",
    "two words",
    "words two",
    "ÉCOLE école\N{NO-BREAK SPACE}日本語 😀 \x00 \x1c e\N{COMBINING ACUTE ACCENT}",
    "12 34 !?",
    "ha " * 300,
    "x" * 70_000,
    "<|endoftext|> it's   spaced \n\n out  <|endoftext|> ",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(n_words)]


def edited(rng: random.Random, original: list[str], n_edits: int) -> list[str]:
    """Return a copy with ``n_edits`` random edits, each replacing a word with zero to two new words."""
    result = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return result


def make_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows with exact and near duplicates, shared passages, a long text, and null and repeated ids."""
    rng = random.Random(seed)
    originals = [random_words(rng, rng.randint(8, 120)) for _ in range(25)]
    passage = random_words(rng, 30)
    long_text = random_words(rng, 40_000)
    texts = [edited(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(120)]
    texts += [
        random_words(rng, 20) + passage[: rng.randint(5, 30)] + random_words(rng, 5)
        for _ in range(25)
    ]
    texts += [passage * 3, long_text, edited(rng, long_text, 30)]
    texts = [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    unrelated = " ".join(random_words(rng, 40))
    return (
        rows
        + rows[:4]
        + [
            (rows[5][0], rows[6][1]),
            (None, rows[7][1]),
            (None, unrelated),
            (None, unrelated),
            (999, unrelated),
        ]
    )


def make_skewed_rows() -> list[tuple[int | None, str | None]]:
    """Build a few rows with overlapping text, three of them duplicated enough to fill several 20,000-byte blocks."""
    rng = random.Random(4)
    shared, unrelated = (" ".join(random_words(rng, 40)) for _ in range(2))
    hot_rows = [(5, shared), (6, unrelated), (None, shared)] * 150
    return [
        *hot_rows,
        (1, shared[:120]),
        (8, shared),
        (9, f"{shared} more"),
        (10, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose name collisions."""
    return create_df(spark, schema, rows).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def table(source: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(source) / f"{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
