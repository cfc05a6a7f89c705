"""Test window deduplication by prefix doubling against a brute-force lookup of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from shelftag.llm import jobs
from shelftag.llm.window_dedup import find_longest_repeats, remove_repeated_windows
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_skewed_rows,
    documents,
    random_words,
    table,
    words,
)


def sliding_windows(text, length):
    tokens = words(text)
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def brute_force_dedup(rows, length):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(text, length), doc_id)
    for doc_id, text in rows:
        windows = sliding_windows(text, length) if doc_id is not None else []
        removed = {
            start + i
            for start, w in enumerate(windows)
            if min_doc_ids[w] < doc_id
            for i in range(length)
        }
        kept_words = [word for i, word in enumerate(words(text)) if i not in removed]
        yield doc_id, len(words(text)), len(removed), " ".join(kept_words), sorted(
            removed
        )


@pytest.mark.parametrize("window, first_length", [(13, 4), (5, 1), (2, 4)])
def test_edge_cases_match_brute_force_across_blocks(spark, window, first_length):
    rows = make_edge_case_rows()
    result = remove_repeated_windows(
        documents(spark, rows), window, first_length=first_length, block_bytes=30_000
    )
    actual = [
        (*row[:4], [i for span in row.removed for i in range(*span)])
        for row in result.collect()
    ]
    assert_same_rows(actual, list(brute_force_dedup(rows, window)))


def test_repeats_with_same_doc_id_are_preserved_across_blocks(spark):
    rows = make_skewed_rows()
    result = remove_repeated_windows(documents(spark, rows), block_bytes=20_000)
    assert_same_rows(
        [row[:4] for row in result.collect()],
        [row[:4] for row in brute_force_dedup(rows, 13)],
    )


def test_removes_only_full_windows_seen_in_lower_doc_id(spark):
    rows = [
        (2, "a b c d"),
        (1, "x a b c"),
        (3, "a b X a b"),
        (4, "p q r p q r"),
        (5, "b c\td\n\ne"),
    ]
    result = remove_repeated_windows(documents(spark, rows), 3)
    assert {row.doc_id: row.kept_text for row in result.collect()} == {
        1: "x a b c",
        2: "d",
        3: "a b X a b",
        4: "p q r p q r",
        5: "e",
    }


def test_doubling_continues_until_no_window_repeats(spark):
    rng = random.Random(1)
    passage = random_words(rng, 40)
    rows = [
        (size, " ".join(random_words(rng, 9) + passage[:size]))
        for size in (3, 5, 9, 20, 39, 40)
    ]
    expected = {}
    for length in (4, 8, 16, 32, 64):
        counts = Counter(w for _, text in rows for w in sliding_windows(text, length))
        expected |= {
            doc_id: length
            for doc_id, text in rows
            if any(counts[w] > 1 for w in sliding_windows(text, length))
        }
    assert dict(find_longest_repeats(documents(spark, rows)).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_job_hashes_deduplicated_text_and_reuses_shuffle_in_final_passes(spark, small):
    result = jobs.dedup_word_windows(spark, small)
    expected = brute_force_dedup(table(small, "documents", "doc_id", "text"), 13)
    assert_same_rows(
        result.collect(),
        [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected],
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1
