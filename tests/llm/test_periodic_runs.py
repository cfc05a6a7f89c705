"""Test sparse periodic run detection against a brute-force search over all periods and positions."""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftag.llm import jobs
from shelftag.llm.periodic_runs import (
    _detect_runs,
    _find_matches,
    find_periodic_runs,
    scan_diagonals,
)
from shelftag.llm.texts import Texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, documents, table, words

# Generate nested repeats from a small vocabulary so that runs overlap and nest.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda inner: st.builds(
        lambda prefix, unit, repeats: prefix + unit * repeats,
        inner,
        inner,
        st.integers(1, 5),
    ),
    max_leaves=5,
)


def brute_force_runs(tokens, min_words=6, min_repeats=4):
    token_ids, runs = np.unique(tokens, return_inverse=True)[1], {}
    for period in range(1, len(token_ids) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(token_ids[period:] != token_ids[:-period]),
            len(token_ids) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    runs = sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        token for i, token in enumerate(tokens) if i not in dropped_indices
    )


def summarize_runs(tokens):
    runs, collapsed_text = brute_force_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def scan_texts_for_runs(texts, min_words=6, min_repeats=4):
    results = _detect_runs(
        Texts.of(pa.array(texts, pa.string())), min_words, min_repeats
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed_text"])
        for row in results
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(REPETITIVE_SEQUENCES, max_size=4), st.integers(1, 8), st.integers(3, 5))
def test_runs_in_batched_texts_match_brute_force(texts, min_words, min_repeats):
    expected = [brute_force_runs(text, min_words, min_repeats) for text in texts]
    assert (
        scan_texts_for_runs([" ".join(text) for text in texts], min_words, min_repeats)
        == expected
    )


def test_detects_and_collapses_nested_runs():
    text = "so " + "no no no no no no way " * 4 + "no No"
    inner_runs = [(start, 6, 1) for start in (8, 15, 22)]
    assert scan_texts_for_runs([text]) == [
        ([(1, 6, 1), (1, 29, 7), *inner_runs], "so no way No")
    ]


def test_scan_diagonals_yields_runs_lazily():
    matches = iter(
        [
            *((position, 1, 1) for position in range(1, 7)),
            (20, 2, 2),
            (21, 2, 2),
            (22, 2, 2),
        ]
    )
    assert next(scan_diagonals(matches, 6, 4)) == (0, 7, 1)
    assert list(matches) == [(22, 2, 2)]


def test_match_count_stays_linear_for_long_repetitive_text():
    token_ids = np.tile(np.r_[np.zeros(99_999, np.int32), 1], 4)
    assert sum(
        1 for _ in _find_matches(token_ids, np.array([0, len(token_ids)]))
    ) < 2 * len(token_ids)
    inner_runs = [(start, 99_999, 1) for start in range(100_000, 400_000, 100_000)]
    assert scan_texts_for_runs([("a " * 99_999 + "b ") * 4]) == [
        ([(0, 99_999, 1), (0, 400_000, 100_000), *inner_runs], "a b")
    ]


def test_edge_case_rows_match_brute_force_and_preserve_other_columns(spark):
    rows = make_edge_case_rows() + [
        (1, "é\t😀\n" * 5),
        (2, "x y " * 4 + "z w " * 4 + "q " * 5),
    ]
    docs_df = documents(spark, rows).withColumn("runs", F.lit("other"))
    result_df = find_periodic_runs(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_words", "collapsed_text"]
    actual = {
        row.text: (row.n_words, list(map(tuple, row.runs)), row.collapsed_text)
        for row in result_df.collect()
    }
    assert actual == {
        text: (len(words(text)), *brute_force_runs(words(text))) for _, text in rows
    }
    expected = [(doc_id, *summarize_runs(words(text))) for doc_id, text in rows]
    assert_same_rows(jobs.summarise_runs(docs_df).collect(), expected)


def test_accepts_empty_input_and_rejects_min_repeats_below_three(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three times"):
        find_periodic_runs(documents(spark, []), min_repeats=2)


def test_job_reports_every_document(spark, medium):
    expected = [
        (doc_id, *summarize_runs(words(text)))
        for doc_id, text in table(medium, "documents", "doc_id", "text")
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(jobs.report_periodic_runs(spark, medium).collect(), expected)
