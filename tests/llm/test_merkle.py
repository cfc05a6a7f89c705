"""Test Merkle roots against a reference implementation and check that tree diffs locate edits."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from shelftag.llm import jobs
from shelftag.llm.merkle import (
    TREE_SCHEMA,
    compare_trees,
    compare_versions,
    merkle_tree,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    edited,
    random_words,
    words,
)
from tests.warehouses import create_df


def paragraphs(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text or "")


def phrases(text):
    for paragraph in paragraphs(text):
        word_pairs = pairwise(re.finditer(r"[^\x20\x09-\x0D]+", paragraph))
        boundaries = {
            curr.start()
            for prev, curr in word_pairs
            if prev[0][-1] in ".!?" or sum(prev[0].encode()) % 16 == 0
        }
        boundaries |= {match.end() for match in re.finditer("[。！？]", paragraph)}
        yield from (
            paragraph[start:end]
            for start, end in pairwise(sorted(boundaries | {0, len(paragraph)}))
        )


def reference_merkle_root(text):
    sections = [b""]
    for paragraph in paragraphs(text):
        leaves = b"".join(
            hashlib.sha256(b"L" + phrase.encode()).digest()
            for phrase in phrases(paragraph)
        )
        digest = hashlib.sha256(b"P" + leaves).digest()
        sections[-1] += digest
        if not words(paragraph) or digest[0] % 8 == 0:
            sections.append(b"")
    return hashlib.sha256(
        b"D" + b"".join(hashlib.sha256(b"S" + s).digest() for s in sections if s)
    ).hexdigest()


def compare_text_pairs(spark, pairs):
    comparison = compare_trees(merkle_tree("old"), merkle_tree("new"))
    return [
        row[0]
        for row in create_df(spark, "old string, new string", pairs)
        .select(comparison)
        .collect()
    ]


def test_edge_case_roots_match_reference_and_are_unique_per_text(spark):
    rows = (
        documents(spark, make_edge_case_rows())
        .select("text", merkle_tree("text")["root"])
        .collect()
    )
    assert [root for _, root in rows] == [
        reference_merkle_root(text) for text, _ in rows
    ]
    assert len({root for _, root in rows}) == len({text or "" for text, _ in rows})


def test_diff_reports_edits_as_code_point_offsets(spark):
    old = [f"paragraph {i} 😀\n" for i in range(200)]
    new = [*old[:10], "an inserted line\n", *old[10:90], "changed\n", *old[92:]]
    old_text, new_text = "".join(old), "".join(new)
    (result,) = compare_text_pairs(spark, [(old_text, new_text)])
    assert [old_text[slice(*span)] for span in result.removed] == [old[90] + old[91]]
    assert [new_text[slice(*span)] for span in result.added] == [
        "an inserted line\n",
        "changed\n",
    ]
    assert not result.equal


def test_diff_narrows_paragraph_edit_to_changed_sentence(spark):
    pairs = [("It rains. We stay in! Do you?", "It rains. We go out! Do you?")]
    pairs += [("下雨了。我们在家！你呢？", "下雨了。我们出门！你呢？")]
    edit_spans = [
        (result.removed, result.added) for result in compare_text_pairs(spark, pairs)
    ]
    assert edit_spans == [([(10, 22)], [(10, 21)]), ([(4, 9)], [(4, 9)])]


def test_unpunctuated_line_stays_similar_after_insertion(spark):
    rng = random.Random(1)
    line, unrelated_line = (" ".join(random_words(rng, 2_000)) for _ in range(2))
    insertion_diff, unrelated_diff = compare_text_pairs(
        spark, [(line, f"first {line}"), (line, unrelated_line)]
    )
    assert 0.95 < insertion_diff.likeness < 1 and unrelated_diff.likeness < 0.01


def test_paragraph_chunking_is_independent_of_preceding_text(spark):
    (result,) = compare_text_pairs(spark, [("Done.\n  next line", "Open\n  next line")])
    assert (result.removed, result.added) == ([(0, 6)], [(0, 5)])


def test_similarity_is_length_weighted_dice_coefficient_of_phrases(spark):
    rng = random.Random(0)
    originals = [random_words(rng, rng.randint(8, 80), "aé") for _ in range(60)]
    pairs = [
        ("\n".join(lines), "\n".join(edited(rng, lines, rng.randint(0, 6))))
        for lines in originals
    ]
    pairs += [
        (left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS
    ] + [("a\n" * 90, "a\n" * 10)]
    pairs += [
        (". ".join(lines), ". ".join(edited(rng, lines, 3))) for lines in originals * 80
    ]
    for (old, new), result in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = old or "", new or ""
        shared_length = len(
            "".join((Counter(phrases(old)) & Counter(phrases(new))).elements())
        )
        assert result.equal == (old == new)
        assert result.likeness == pytest.approx(
            1 if old == new else 2 * shared_length / len(old + new)
        )


def test_compare_versions_matches_separate_tree_comparisons(spark):
    texts = [text and text[:200] for text in EDGE_CASE_TEXTS[:10]]
    df = create_df(
        spark, "old string, one string, other string", list(product(texts, repeat=3))
    ).coalesce(1)
    old, *new_trees = map(merkle_tree, df.columns)
    expected_col = F.struct(
        old["root"],
        F.array(*(F.struct(new["root"], compare_trees(old, new)) for new in new_trees)),
    )
    assert all(
        actual == expected
        for actual, expected in df.select(
            compare_versions(*df.columns), expected_col
        ).collect()
    )
    assert df.limit(0).select(compare_versions("old", "one")).collect() == []


def test_compare_trees_handles_null_tree_and_empty_input(spark):
    comparison = compare_trees(F.lit(None).cast(TREE_SCHEMA), merkle_tree("text"))
    assert documents(spark, [(1, "ab")]).select(comparison).first()[0] == (
        False,
        0.0,
        [],
        [(0, 2)],
    )
    assert documents(spark, []).select(comparison).collect() == []


def test_jobs_fingerprint_documents_and_compare_versions(spark, tmp_path):
    rows = make_edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    roots = (
        jobs.fingerprint_documents(spark, str(tmp_path))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert Counter(map(tuple, roots)) == Counter(
        (doc_id, reference_merkle_root(text)) for doc_id, text in rows
    )

    old, new = "Kept.\nOld.", "Kept.\nNew."
    versions_df = documents(
        spark,
        [(1, old, new, "Other.")],
        "doc_id int, text string, edited string, next_text string",
    )
    digest = hashlib.sha256(new.encode()).hexdigest()
    (result,) = jobs.compare_fingerprints(versions_df).collect()
    assert result == (
        1,
        10,
        digest,
        reference_merkle_root(old),
        reference_merkle_root(new),
        pytest.approx(0.6),
        0,
        6,
    )
