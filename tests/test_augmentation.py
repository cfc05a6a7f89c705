"""Test that augmented variants follow the edit rules, match the expected distributions and are reproducible."""

import functools
from collections import Counter, defaultdict

import pytest

from shelftag.operators import augmentation as edits
from shelftag.plans import augmentation
from shelftag.plans.augmentation_sql import NEAREST_SYNONYMS
from shelftag.plans.shared_sql import segment_text_sql
from shelftag.schemas import TABLES
from tests.comparison import query_duckdb, assert_same_rows
from tests.warehouses import create_df

NUM_SAMPLES = 18_000


@functools.cache
def words_by_row(source):
    sql = f"SELECT row_id, words FROM reviewed_stores JOIN {segment_text_sql('reviewed_stores')} USING (name)"
    return {row_id: words for row_id, words in query_duckdb(source, sql)[1] if words}


@functools.cache
def synonyms_by_word(source):
    synonyms = defaultdict(set)
    for word, _, synonym, _ in query_duckdb(source, NEAREST_SYNONYMS)[1]:
        synonyms[word].add(synonym)
    return synonyms


def assert_is_replacement(words, variant, synonyms):
    n_edits = min(max(len(words) // 10, 1), len(set(words)))
    word_pairs = set(zip(words, variant, strict=True))
    assert len(word_pairs) == len(set(words))
    assert sum(old != new for old, new in word_pairs) <= n_edits
    for old, new in word_pairs:
        reachable = {old}
        for _ in range(n_edits):
            reachable = reachable.union(
                *(synonyms[word] for word in reachable & set(words))
            )
        assert new in reachable
    return n_edits


def assert_is_swap(words, variant):
    n_edits = max(len(words) // 10, 1)
    assert sorted(words) == sorted(variant)
    assert sum(old != new for old, new in zip(words, variant)) <= 2 * n_edits
    return n_edits


def make_repeated_rows(spark, words, count=NUM_SAMPLES):
    synonyms = "map('a', array('a1', 'a2', 'a3'), 'b', array('b1', 'b2')) AS synonyms"
    return spark.range(count).selectExpr(
        "id AS row_id", f"split('{words}', '') AS words", synonyms
    )


def variant_frequencies(df):
    return {
        " ".join(words): count / NUM_SAMPLES
        for words, count in df.groupBy("augmented").count().collect()
    }


def test_replacements(spark, source):
    rows = augmentation.replace_synonyms(spark, source).collect()
    assert sorted((row.row_id, row.words) for row in rows) == sorted(
        words_by_row(source).items()
    )
    for row in rows:
        assert row.n_edits == assert_is_replacement(
            row.words, row.augmented, synonyms_by_word(source)
        )


def test_insertions(spark, source):
    rows = augmentation.insert_synonym(spark, source).collect()
    assert sorted((row.row_id, row.words) for row in rows) == sorted(
        words_by_row(source).items()
    )
    for _, words, source_word, inserted, position, augmented in rows:
        assert (
            source_word in words and inserted in synonyms_by_word(source)[source_word]
        )
        assert 1 <= position <= len(words)
        assert augmented == [*words[: position - 1], inserted, *words[position - 1 :]]


def test_swaps(spark, source):
    rows = augmentation.swap_words(spark, source).collect()
    assert sorted((row.row_id, row.words) for row in rows) == sorted(
        words_by_row(source).items()
    )
    for row in rows:
        assert row.n_edits == assert_is_swap(row.words, row.augmented)


def test_each_name_yields_original_and_six_variants(spark, source):
    rows = augmentation.augment_store_names(spark, source).collect()
    variants = [("original", 1)] + [
        (technique, n) for technique in edits.TECHNIQUES for n in (1, 2, 3)
    ]
    expected = [
        (row_id, *variant)
        for row_id in sorted(words_by_row(source))
        for variant in variants
    ]
    assert sorted(row[:3] for row in rows) == expected
    for row in rows:
        words, variant = row.source.split(" "), row.augmented.split(" ")
        assert words == words_by_row(source)[row.row_id]
        if row.technique == "replace":
            assert_is_replacement(words, variant, synonyms_by_word(source))
        elif row.technique == "swap":
            assert_is_swap(words, variant)
        else:
            assert variant == words


def test_custom_vectors_override_warehouse_vectors(spark, odd, tmp_path):
    path = str(tmp_path / "vectors")
    create_df(
        spark, TABLES["word_vectors"], [("茶", [1.0]), ("茗", [2.0])]
    ).write.parquet(path)
    rows = augmentation.augment_store_names(spark, odd, vectors=path).collect()
    assert set().union(*(set(row.augmented) - set(row.source) for row in rows)) == {
        "茗"
    }


def test_replacement_probabilities(spark):
    expected = {
        "a1 b a1 c": 3,
        "a2 b a2 c": 2,
        "a3 b a3 c": 1,
        "a b1 a c": 7.2,
        "a b2 a c": 4.8,
        "a b a c": 18,
    }
    actual = variant_frequencies(edits.replace_words(make_repeated_rows(spark, "abac")))
    assert actual == pytest.approx(
        {text: weight / 36 for text, weight in expected.items()}, abs=0.012
    )


def test_insertion_probabilities(spark):
    expected = {
        "b1 b c": 1,
        "b b1 c": 1,
        "b2 b c": 1,
        "b b2 c": 1,
        "c b c": 2,
        "b c c": 2,
    }
    actual = variant_frequencies(edits.insert_word(make_repeated_rows(spark, "bc")))
    assert actual == pytest.approx(
        {text: weight / 8 for text, weight in expected.items()}, abs=0.012
    )


def test_swap_is_skipped_after_three_collisions(spark):
    actual = variant_frequencies(edits.swap_positions(make_repeated_rows(spark, "ab")))
    assert actual == pytest.approx({"a b": 1 / 8, "b a": 7 / 8}, abs=0.012)


@pytest.mark.parametrize("num_aug, n_rows", [(0, 1), (1, 2), (4, 5), (9, 7), (16, 11)])
def test_variants_are_capped_at_num_aug(spark, num_aug, n_rows):
    rows = edits.generate_variants(
        make_repeated_rows(spark, "abc", 50), num_aug
    ).collect()
    assert set(Counter(row.row_id for row in rows).values()) == {n_rows}
    assert sum(row.technique == "original" for row in rows) == 50


@pytest.mark.parametrize("num_aug", [0.5, 1])
def test_techniques_are_sampled_with_equal_probability(spark, num_aug):
    actual = dict(
        edits.generate_variants(make_repeated_rows(spark, "abc"), num_aug)
        .groupBy("technique")
        .count()
        .collect()
    )
    expected = {
        "original": NUM_SAMPLES,
        "replace": NUM_SAMPLES * num_aug / 2,
        "swap": NUM_SAMPLES * num_aug / 2,
    }
    assert actual == pytest.approx(expected, rel=0.04)


def test_variants_of_same_row_are_independent(spark):
    swaps_df = edits.generate_variants(make_repeated_rows(spark, "ab")).filter(
        "technique = 'swap' AND augmented[0] = 'b'"
    )
    n_all_swapped = swaps_df.groupBy("row_id").count().filter("count = 3").count()
    assert n_all_swapped / NUM_SAMPLES == pytest.approx((7 / 8) ** 3, abs=0.012)


@pytest.mark.parametrize(
    "job", [augmentation.augment_store_names, augmentation.insert_synonym]
)
def test_output_depends_on_seed_but_not_row_order(spark, small, small_reordered, job):
    expected = job(spark, small).collect()
    assert_same_rows(job(spark, small_reordered).collect(), expected)
    assert set(map(repr, job(spark, small, seed=1).collect())) != set(
        map(repr, expected)
    )
