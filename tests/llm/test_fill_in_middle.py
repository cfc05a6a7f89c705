"""Test the single-regex fill-in-the-middle transform against a list-slicing reference, and its round trip."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shelftag.llm import jobs
from shelftag.llm.fill_in_middle import (
    SENTINELS,
    Sentinels,
    fill_in_middle,
    fim_parts,
    restored_text,
)
from shelftag.llm.jobs_sql import FILL_IN_MIDDLE_DIGESTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, documents

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
ADDED_COLUMNS = ["n_units", "form", "fim_text", "prefix_chars", "middle_chars"]
# Synthetic edge cases for the regex, the replacement string and output parsing.
EDGE_CASE_FIM_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc\x85d e\n",
    "$1 \\2 ${x} %d\n\\\n$",
    "😀\n😀😀\ne\N{COMBINING ACUTE ACCENT}",
    "has\n<S>\na mark",
    "<\nP>\n<S\n>\n<M",
    "P><",
]


def reference_fill_in_middle(
    doc_id,
    text,
    unit="line",
    fim_percent=100,
    spm_percent=50,
    sentinels=SENTINELS,
    seed=7,
):
    text, digest = (
        text or "",
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(token in text for token in vars(sentinels).values())
        or draws[2] % 100 >= fim_percent
    ):
        return len(units), "plain", text, None, None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = parts = tuple(
        map("".join, (units[:start], units[start:end], units[end:]))
    )
    form = "psm"
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    if draws[3] % 100 < spm_percent:
        form, context = "spm", context[::-1]
    return (
        len(units),
        form,
        "".join(context) + sentinels.middle + middle,
        len(prefix),
        len(middle),
        parts,
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"unit": "word", "fim_percent": 70, "spm_percent": 20, "seed": 1},
        {"unit": "character"},
        {"sentinels": Sentinels("0fim_$1\\>", "7(suffix)", "🙂middle")},
    ],
    ids=["lines", "words", "characters", "other sentinels"],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, settings):
    rows = make_edge_case_rows() + [
        (doc_id, text) for text in EDGE_CASE_FIM_TEXTS for doc_id in range(25)
    ]
    input_df = documents(spark, rows).withColumns(
        {"form": F.lit(3), "fim_text": F.lit(4)}
    )
    result = fill_in_middle(input_df, **settings)
    assert result.columns == [
        *input_df.columns,
        "n_units",
        "prefix_chars",
        "middle_chars",
    ]
    parse_args = F.col("fim_text"), F.col("form"), settings.get("sentinels", SENTINELS)
    actual = result.select(
        "doc_id", *ADDED_COLUMNS, fim_parts(*parse_args), restored_text(*parse_args)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *reference_fill_in_middle(*row, **settings), row[1] or "")
        for row in rows
    )


def test_million_line_text_does_not_overflow_stack(spark):
    rows = [(doc_id, "line\n" * 1_000_000 + "end") for doc_id in range(2)]
    actual = (
        fill_in_middle(documents(spark, rows))
        .orderBy("doc_id")
        .select(ADDED_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        reference_fill_in_middle(*row)[:-1] for row in rows
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(documents(spark, []), unit="page")
    for tokens in (
        ("<a>", "<a>", "<b>"),
        ("", "<a>", "<b>"),
        ("|a|", "<a>", "<b>"),
        ("<a>", "<b>", ">c]"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*tokens)


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, medium, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for source in medium, str(tmp_path):
        result = jobs.rearrange_for_infilling(spark, source)
        with duckdb.connect() as connection:
            connection.register(
                "documents", spark.read.parquet(f"{source}/documents.parquet").toArrow()
            )
            expected = connection.sql(FILL_IN_MIDDLE_DIGESTS_SQL)
            assert result.columns == expected.columns
            assert_same_rows(result.collect(), expected.fetchall())
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_replace") == 1 and not re.search(
            "Python|Arrow|Pandas", plan
        )
