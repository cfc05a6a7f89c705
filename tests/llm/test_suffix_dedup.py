"""Test bucket-pointer refinement against a plain sort, and substring deduplication against brute force."""

import hashlib
import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftag.llm import jobs
from shelftag.llm.suffix_buckets import sort_suffixes
from shelftag.llm.suffix_dedup import remove_repeated_bytes
from shelftag.llm.texts import Texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_skewed_rows, documents, table


def brute_force_dedup(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[start : start + length], doc_id)
            for start in range(len(data) - length + 1)
        )
    for doc_id, data in rows:
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + length]] < doc_id
            ):
                removed[start : start + length] = b"\1" * length
        n_spans = sum(flag for flag, _ in itertools.groupby(removed))
        yield doc_id, len(data), sum(removed), n_spans, bytes(
            byte for byte, flag in zip(data, removed) if not flag
        )


@settings(deadline=None)
@given(st.text("ab\0", max_size=30), st.integers(1, 5), st.integers(1, 50))
def test_refinement_sorts_suffixes_and_buckets_equal_prefixes(unit, repeats, depth):
    data = (unit * repeats + unit[::-1]).encode()
    suffixes, pointers = sort_suffixes(Texts.of(pa.array([data])), depth)
    valid_starts = [start for start in suffixes.tolist() if start + depth <= len(data)]
    prefixes = [data[start : start + depth] for start in valid_starts]
    assert sorted(suffixes.tolist()) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    assert (
        len(set(zip(prefixes, pointers[valid_starts])))
        == len(set(prefixes))
        == len(set(pointers[valid_starts]))
    )


@pytest.mark.parametrize(
    "length, hot_segments, block_bytes",
    [(50, 1 << 15, 40_000), (50, 2, 40_000), (50, 2, 1 << 22), (7, 30, 200_000)],
    ids=["usual", "hot anchors", "hot anchors in large blocks", "short strings"],
)
def test_edge_cases_match_brute_force(spark, length, hot_segments, block_bytes):
    rows = make_edge_case_rows()
    result = remove_repeated_bytes(
        documents(spark, rows),
        length,
        block_bytes=block_bytes,
        hot_segments=hot_segments,
    )
    actual = [(*row[:3], len(row.removed), bytes(row.kept)) for row in result.collect()]
    assert_same_rows(actual, list(brute_force_dedup(rows, length)))


def test_repeats_with_same_doc_id_are_preserved_across_blocks(spark):
    rows = make_skewed_rows()
    result = remove_repeated_bytes(documents(spark, rows), block_bytes=20_000)
    actual = [(*row[:3], len(row.removed), bytes(row.kept)) for row in result.collect()]
    assert_same_rows(actual, list(brute_force_dedup(rows, 50)))


def test_matches_stay_within_documents_and_may_split_a_character(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xyzé"), (5, "-xyzè-")]
    result = {
        row.doc_id: row
        for row in remove_repeated_bytes(documents(spark, rows), 4).collect()
    }
    assert result[3].n_removed == 0
    assert (result[5].removed, result[5].kept) == ([(1, 5)], b"-\xa8-")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_job_hashes_deduplicated_bytes(spark, small):
    expected = brute_force_dedup(table(small, "documents", "doc_id", "text"), 50)
    expected_hashed = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_same_rows(jobs.dedup_byte_strings(spark, small).collect(), expected_hashed)
