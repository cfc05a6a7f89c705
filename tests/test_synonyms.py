"""Tests for nearest-neighbour search against a brute-force baseline, and for word vector training."""

import logging
import random
from collections import Counter

import numpy as np
import pytest

from shelftag.operators.synonyms import approximate_nearest_words, nearest_words
from shelftag.operators.vector_cells import CellTree
from shelftag.operators.word_vectors import learn_word_vectors
from shelftag.plans import augmentation
from shelftag.schemas import TABLES
from tests.warehouses import create_df, read_table_rows


def cosine_similarity_matrix(vectors):
    words = sorted(word for word, vector in vectors if any(vector))
    by_word = dict(vectors)
    unit_vectors = np.array(
        [by_word[word] / np.linalg.norm(by_word[word]) for word in words]
    ).reshape(len(words), 32)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return {word: i for i, word in enumerate(words)}, similarities


def random_vectors(count, copies=0):
    matrix = np.random.default_rng(1).normal(size=(count, 32))
    matrix[:copies] = matrix[0]
    return [(f"w{i}", row.tolist()) for i, row in enumerate(matrix)] + [
        ("zero", [0.0] * 32)
    ]


def assert_good_neighbours(rows, vectors):
    word_index, similarities = cosine_similarity_matrix(vectors)
    k = min(3, max(len(word_index) - 1, 0))
    assert [row[:2] for row in sorted(rows)] == [
        (w, i + 1) for w in word_index for i in range(k)
    ]
    assert len({(row.word, row.synonym) for row in rows}) == len(rows)
    if rows:
        expected = np.array(
            [
                similarities[word_index[row.word], word_index[row.synonym]]
                for row in sorted(rows)
            ]
        )
        expected = expected.reshape(-1, k)
        actual = np.reshape([row.similarity for row in sorted(rows)], expected.shape)
        assert (
            np.allclose(actual, expected, rtol=0, atol=1e-9)
            and (np.diff(actual) <= 0).all()
        )
        assert (
            expected >= np.partition(similarities, -k)[:, [-k]] - 1e-6
        ).mean() >= 0.9


def test_exact_search_over_many_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("shelftag.operators.synonyms.MAX_BLOCK_WORDS", 40)
    vectors = random_vectors(200, copies=30)
    word_index, similarities = cosine_similarity_matrix(vectors)
    words = list(word_index)
    expected = [
        (word, rank + 1, words[j])
        for word, i in word_index.items()
        for rank, j in enumerate(
            np.argsort(-similarities[i].round(9), kind="stable")[:3]
        )
    ]
    neighbours_df = nearest_words(create_df(spark, TABLES["word_vectors"], vectors))
    assert sorted(neighbours_df.drop("similarity").collect()) == expected


def test_similarity_is_independent_of_vector_magnitude(spark):
    vectors = [("tiny", [3e-200, 4e-200]), ("huge", [4e200, 3e200])]
    rows = nearest_words(create_df(spark, TABLES["word_vectors"], vectors)).collect()
    assert [row.similarity for row in rows] == pytest.approx([0.96, 0.96])


def test_approximate_search_on_warehouse_vectors(spark, source):
    rows = augmentation.approx_nearest_synonyms(spark, source).collect()
    assert_good_neighbours(rows, read_table_rows(source, "word_vectors"))


@pytest.mark.parametrize(
    "count, copies",
    [(3000, 0), (3000, 1000), (700, 700), (300, 0), (9, 0), (2, 0), (1, 0)],
)
def test_approximate_search_on_unclustered_and_duplicate_vectors(spark, count, copies):
    vectors = random_vectors(count, copies)
    rows = approximate_nearest_words(
        create_df(spark, TABLES["word_vectors"], vectors)
    ).collect()
    assert_good_neighbours(rows, vectors)


@pytest.mark.parametrize("clustered, most", [(True, 0.1), (False, 0.35)])
def test_approximate_search_compares_small_fraction_of_pairs(
    spark, small, caplog, clustered, most
):
    caplog.set_level(logging.INFO, "shelftag")
    vectors = (
        read_table_rows(small, "word_vectors") if clustered else random_vectors(10_000)
    )
    assert_good_neighbours(
        approximate_nearest_words(
            create_df(spark, TABLES["word_vectors"], vectors)
        ).collect(),
        vectors,
    )
    (fraction,) = (
        record.args[-1] for record in caplog.records if "share of pairs" in record.msg
    )
    assert fraction < most


def test_fraction_of_pairs_compared_decreases_with_vocabulary_size(spark, caplog):
    caplog.set_level(logging.INFO, "shelftag")
    for vocab_size in 2_000, 8_000, 48_000:
        approximate_nearest_words(
            create_df(spark, TABLES["word_vectors"], random_vectors(vocab_size))
        )
    fractions = [
        record.args[-1] for record in caplog.records if "share of pairs" in record.msg
    ]
    assert fractions[2] < 0.85 * fractions[1] and fractions[1] < 0.85 * fractions[0]


def test_cell_tree_respects_size_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("shelftag.operators.vector_cells.MAX_CENTRE_NUMBERS", 32 * 50)
    vectors = random_vectors(6_000)[:-1]
    vectors_df = create_df(spark, TABLES["word_vectors"], vectors)
    tree, other_tree = (
        CellTree.fit(vectors_df.repartition(n_partitions), 4, seed=1)
        for n_partitions in (1, 5)
    )
    assert (tree.cells == other_tree.cells).all() and 40 <= len(tree.cells) <= 50 + len(
        tree.regions
    ) / 2
    assert tree.sizes.sum() == pytest.approx(6_000)

    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector in vectors])
    ranks = np.argsort(np.argsort(-unit_vectors @ tree.regions.T))[
        :, tree.region_of(np.arange(len(tree.cells)))
    ]
    assigned_cells = np.where(ranks == 0, unit_vectors @ tree.cells.T, -np.inf).argmax(
        axis=1
    )
    assert (tree.nearby(unit_vectors, 1, 1)[1] == assigned_cells).all() and np.bincount(
        assigned_cells
    ).min() >= 4
    rows, cells = tree.nearby(unit_vectors, 3, 1_000)
    assert (np.stack([rows, cells]) == np.nonzero(ranks < 3)).all()


def test_approximate_search_recall_is_at_least_96_percent(spark):
    vectors = random_vectors(10_000)
    unit_vectors = {
        word: vector / np.linalg.norm(vector) for word, vector in vectors if any(vector)
    }
    matrix = np.array(list(unit_vectors.values()))
    third_best = {
        word: np.partition(matrix @ unit_vector, -4)[-4]
        for word, unit_vector in unit_vectors.items()
    }
    rows = approximate_nearest_words(
        create_df(spark, TABLES["word_vectors"], vectors)
    ).collect()
    assert sum(
        row.similarity >= third_best[row.word] - 1e-6 for row in rows
    ) >= 0.96 * 3 * len(unit_vectors)


def test_augmentation_searches_only_used_words_or_reads_precomputed_synonyms(
    spark, small, tmp_path, monkeypatch
):
    augmentation.nearest_synonyms(spark, small).write.parquet(f"{tmp_path}/synonyms")
    searches = []

    def nearest_words_spy(vectors, words):
        searches.append({row.word for row in words.collect()})
        return nearest_words(vectors, words)

    monkeypatch.setattr("shelftag.operators.synonyms.nearest_words", nearest_words_spy)
    rows_from_search = augmentation.augment_store_names(spark, small).collect()
    rows_from_table = augmentation.augment_store_names(
        spark, small, synonym_table=f"{tmp_path}/synonyms"
    ).collect()
    assert searches == [
        {word for row in rows_from_search for word in row.source.split()}
    ]
    assert Counter(rows_from_table) == Counter(rows_from_search)


def test_words_with_shared_contexts_become_synonyms(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{i}" for i in range(8)] for topic in "abcd"]
    texts = [(rng.choices(rng.choice(topics), k=4),) for _ in range(800)] + [
        ([],),
        (None,),
        (["z"],),
    ]
    vectors_df = learn_word_vectors(
        create_df(spark, "words array<string>", texts), size=8
    )
    neighbours = nearest_words(vectors_df).collect()
    assert len(neighbours) == 32 * 3
    assert all(row.word[0] == row.synonym[0] for row in neighbours)


def test_trained_vectors_match_warehouse_schema(spark, source):
    vectors_df = augmentation.train_word_vectors(spark, source)
    rows = vectors_df.collect()
    assert vectors_df.schema == TABLES["word_vectors"]
    assert len({row.word for row in rows}) == len(rows)
    assert bool(rows) == bool(read_table_rows(source, "candidate_stores"))
    assert all(len(row.vector) == 32 and np.isfinite(row.vector).all() for row in rows)
