"""Tests for word hashing and for corpus-wide counts exchanged between blocks in batched messages."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftag import cli
from shelftag.llm import jobs
from shelftag.llm.blocks import KEY_VALUE_SCHEMA, Blocks, GlobalHashCounts
from shelftag.llm.texts import Texts, Words
from tests.llm.corpora import documents, lowered, words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\x85aAéÉ") | st.text("ab ")),
    st.integers(1, 7),
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, length):
    parsed = Words.of(Texts.of(pa.array(texts, pa.string())).lowered())
    tokenized = [words(lowered(text)) for text in texts]
    ngrams = [
        tuple(tokens[start : start + length])
        for tokens in tokenized
        for start in range(len(tokens) - length + 1)
    ]
    hashes = parsed.window_hashes(length)[parsed.starts_window(length)]
    assert parsed.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_duplicate_texts_are_balanced_and_hot_keys_are_shuffled_once_per_block(spark):
    rows = [(i, "hot hot copy" if i % 2 else f"hot word{i}") for i in range(3_000)]
    blocks = Blocks.of(documents(spark, rows), block_bytes=10_000)
    counts = GlobalHashCounts(blocks.route)
    sizes = Counter(row.block for row in blocks.rows.collect())
    assert (
        len(sizes) == blocks.count > 5
        and max(sizes.values()) < 1.3 * len(rows) / blocks.count
    )

    def hash_words(block_rows):
        return Words.of(Texts.of(block_rows["text"])).hashes

    partial_counts = blocks.apply(
        lambda block, block_rows: counts.report(block, hash_words(block_rows)),
        KEY_VALUE_SCHEMA,
    )
    assert (
        sum(len(message["keys"]) // 4 for message in partial_counts.collect())
        == 1_500 + 2 * blocks.count
    )

    def lookup_counts(_, block_rows, totals):
        return pa.table({"uses": counts.read(totals, hash_words(block_rows))})

    actual = blocks.receive(
        counts.total(partial_counts), lookup_counts, "uses bigint"
    ).collect()
    assert Counter(row.uses for row in actual) == {4_500: 4_500, 1_500: 1_500, 1: 1_500}


def test_block_assignment_of_duplicate_rows_is_balanced_and_independent_of_partitioning(
    spark,
):
    rows = [(i, f"text {i}") for i in range(1_000)]
    rows += [(7, "once more")] * 1_000 + [(None, None)] * 999 + [(8, "twice")] * 2
    baseline, repartitioned = (
        Blocks.of(df, block_bytes=8_000).rows.collect()
        for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(3))
    )
    assert Counter(baseline) == Counter(repartitioned) and Counter(
        row[:2] for row in baseline
    ) == Counter(rows)
    sizes = Counter(row.block for row in baseline)
    assert len(sizes) > 5 and max(sizes.values()) < 1.3 * len(rows) / len(sizes)


def test_jobs_run_from_cli(spark, small, capsys):
    cli.main(["dedup_byte_strings", "--source", small, "--show", "1"], [jobs])
    assert "kept_sha256" in capsys.readouterr().out
