"""Test the language classifier against closed-form kernel ridge regression and on held-out documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftag.llm import jobs
from shelftag.llm.language_id import identify_languages, train_language_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, fold, random_words, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "aeiжзи"}


def make_labelled_rows(seed, rows_per_language, n_words):
    rng = random.Random(seed)
    languages = list(ALPHABETS) * rows_per_language
    return [
        (doc_id, " ".join(random_words(rng, n_words, ALPHABETS[lang])), lang)
        for doc_id, lang in enumerate(languages)
    ]


def kernel(texts, references):
    def extract_ngrams(text):
        padded = b" " + text.encode() + b"   "
        return {
            padded[start : start + size]
            for start in range(len(padded) - 3)
            for size in range(1, 5)
        }

    references = list(map(extract_ngrams, references))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in references]
            for a in map(extract_ngrams, texts)
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(None, None, "xx"), (None, "123", "yy"), (None, "abc", None)]
    return train_language_classifier(
        documents(
            spark, make_labelled_rows(0, 10, 20) * 2 + invalid_rows, LABELLED_SCHEMA
        )
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(classifier):
    (_, train_texts, languages), (_, texts, _) = zip(
        *make_labelled_rows(0, 10, 20)
    ), zip(*make_labelled_rows(1, 10, 6))
    targets = np.array(
        [[label == lang for lang in ALPHABETS] for label in languages], float
    )
    scores = kernel(texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.01 * np.eye(30), targets
    )
    predicted = classifier.predict(pa.array(texts))
    assert classifier.languages == tuple(ALPHABETS)
    assert predicted.field("lang_pred").to_pylist() == [
        classifier.languages[i] for i in scores.argmax(axis=1)
    ]
    assert predicted.field("score").to_numpy() == pytest.approx(
        scores.max(axis=1) / scores.clip(0).sum(axis=1), abs=0.05
    )


def test_matches_nystrom_ridge_regression_with_few_landmarks(spark):
    (_, train_texts, languages), (_, texts, _) = zip(
        *make_labelled_rows(0, 20, 20)
    ), zip(*make_labelled_rows(1, 10, 20))
    train_df = documents(spark, make_labelled_rows(0, 20, 20), LABELLED_SCHEMA)
    hash_ordered_rows = train_df.orderBy(F.pmod(F.xxhash64("text"), 1 << 52)).collect()
    landmarks = [
        text
        for lang in ALPHABETS
        for text in [row.text for row in hash_ordered_rows if row.lang == lang][:3]
    ]
    features = kernel(train_texts, landmarks)
    targets = np.equal.outer(languages, list(ALPHABETS))
    coefficients = np.linalg.solve(
        features.T @ features + 2 * kernel(landmarks, landmarks), features.T @ targets
    )
    scores = (kernel(texts, landmarks) @ coefficients).clip(0)
    predicted = train_language_classifier(train_df, landmarks=9, ridge=2).predict(
        pa.array(texts)
    )
    assert predicted.field("lang_pred").to_pylist() == [
        list(ALPHABETS)[i] for i in scores.argmax(axis=1)
    ]
    assert predicted.field("score").to_numpy() == pytest.approx(
        scores.max(axis=1) / scores.sum(axis=1), abs=0.02
    )


def test_identify_languages_handles_edge_case_rows(spark, classifier):
    long_prefix_text = "e " * 100_000 + make_labelled_rows(2, 1, 200)[1][1]
    docs_df = documents(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_prefix_text]
        ],
    )
    result_df = identify_languages(classifier, docs_df)
    *edge_case_rows, long_prefix_row = result_df.collect()
    assert result_df.columns == docs_df.columns and long_prefix_row.lang_pred == "bb"
    for row in edge_case_rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_long_text_is_processed_in_bounded_memory_without_truncation(classifier):
    prefix, suffix = (text for _, text, _ in make_labelled_rows(2, 1, 200)[:2])
    short_input, long_input = (
        pa.array([f"{prefix} {'e ' * repeats}{suffix}"]) for repeats in (5, 5_000_000)
    )
    tracemalloc.start()
    try:
        assert classifier.predict(long_input) == classifier.predict(short_input)
        assert tracemalloc.get_traced_memory()[1] < 20 * long_input.nbytes
    finally:
        tracemalloc.stop()


def test_training_sample_is_independent_of_ids_and_partitioning(spark):
    train_df = documents(spark, make_labelled_rows(3, 150, 12), LABELLED_SCHEMA)
    repartitioned_df = train_df.repartition(5).withColumn("doc_id", F.lit(7))
    expected, actual = (
        train_language_classifier(df, sample_rows=60, landmarks=12)
        for df in (train_df, repartitioned_df)
    )
    assert np.allclose(expected.weights, actual.weights, atol=1e-4)


def test_empty_training_set_predicts_undetermined(spark):
    empty_classifier = train_language_classifier(documents(spark, [], LABELLED_SCHEMA))
    (row,) = identify_languages(
        empty_classifier, documents(spark, [(1, "abc")])
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(empty_classifier, documents(spark, [])).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, medium):
    true_labels = dict(table(medium, "documents", "doc_id", "lang"))
    rows = jobs.predict_languages(spark, medium).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, fold(doc_id, 3) == 1) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
