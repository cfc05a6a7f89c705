"""Test pairwise ranker training, quantile thresholds and quality prediction on held-out documents.

The noisy texts are synthetic test data.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelftag.llm import jobs
from shelftag.llm.quality import (
    fit_bradley_terry,
    classify_quality,
    preferences_from_labels,
    strength_quantile,
    train_ranker,
    with_strength,
)
from shelftag.llm.text_features import N_FEATURES, text_features
from shelftag.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    random_words,
    table,
    words,
)
from tests.warehouses import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_noisy_text(rng, noise_rate):
    return " ".join(
        word.upper() + "###" if rng.random() < noise_rate else word
        for word in random_words(rng, 150)
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    differences[
        rng.random(50_000) > 1 / (1 + np.exp(-differences @ true_weights))
    ] *= -1
    assert fit_bradley_terry(differences, 1e-6) == pytest.approx(true_weights, abs=0.05)


def test_bradley_terry_converges_on_separable_pairs():
    differences = np.random.default_rng(0).random((200, 5)) * [1, 10, 100, 0.1, 0]
    weights = fit_bradley_terry(differences, 1e-3)
    assert (differences.T / (1 + np.exp(differences @ weights))).mean(
        axis=1
    ) == pytest.approx(1e-3 * weights, abs=1e-6)


def test_batch_features_match_per_text_features():
    texts = ["go go GO on go on", *EDGE_CASE_TEXTS]
    features, n_words = text_features(Texts.of(pa.array(texts)))
    assert features.shape == (len(texts), N_FEATURES) and n_words.tolist() == [
        len(words(text)) for text in texts
    ]
    assert (
        features
        == [
            text_features(Texts.of(pa.array([text], pa.string())))[0][0]
            for text in texts
        ]
    ).all()
    assert features[0, ord("o")] ** 2 == pytest.approx(5 / 17)
    assert features[0, -9:-2] == pytest.approx(
        [4 / 6, 3 / 6, 2 / 5, 1 / 5, 0, 0, 2 / 6]
    )


def test_each_valid_label_gets_bounded_number_of_opposite_class_pairs(spark):
    labels = [(doc_id, int(doc_id >= 20)) for doc_id in range(220)]
    invalid_labels = [(None, 1), (500, None), (501, 2), (502, 0), (502, 1)]
    pairs = preferences_from_labels(
        documents(spark, labels + labels[:50] + invalid_labels, LABELS_SCHEMA), rivals=3
    ).collect()
    pair_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    assert (
        all(worse_id < 20 <= better_id for better_id, worse_id in pairs)
        and len(pairs) <= 3 * 220
    )
    assert (
        set(pair_counts) == set(range(220))
        and min(pair_counts.values()) >= 3
        and max(pair_counts.values()) <= 33
    )


def test_ranker_generalizes_from_explicit_preferences_to_unseen_texts(spark):
    rng = random.Random(0)
    rows = [(doc_id, make_noisy_text(rng, doc_id % 10 / 10)) for doc_id in range(300)]
    preferences = [
        sorted(rng.sample(range(200), 2), key=lambda doc_id: doc_id % 10)
        for _ in range(2_000)
    ]
    pairs_df = create_df(
        spark,
        "better_id int, worse_id int",
        [*map(tuple, preferences), (None, 1), (1, 999)],
    )
    ranker = train_ranker(documents(spark, rows + rows[:5]), pairs_df, max_pairs=1_000)
    ranked = (
        with_strength(ranker, documents(spark, rows[200:]))
        .select("doc_id", "strength")
        .collect()
    )
    assert (
        np.corrcoef(
            [doc_id % 10 for doc_id, _ in ranked], [strength for _, strength in ranked]
        )[0, 1]
        < -0.95
    )


@pytest.mark.parametrize(
    "share, n_below", [(0, 0), (0.1, 30), (0.45, 100), (0.6, 200), (0.9, 270), (1, 300)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, n_below):
    strengths = [*np.linspace(-50, -1, 100), *[0.25] * 100, *np.linspace(1, 2, 100)]
    threshold = strength_quantile(
        create_df(spark, "strength double", [(float(value),) for value in strengths]),
        share,
    )
    assert sum(strength < threshold for strength in strengths) == n_below


def test_classifies_edge_case_rows_with_biased_label_sample(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, make_noisy_text(rng, 0.6 if doc_id < 40 else 0))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(20, 60)] + [
        (None, 1),
        (7, None),
        (9_999, 0),
    ]
    rows += [
        (None, rows[100][1]),
        (1_000, " ".join(random_words(rng, 100_000))),
        *[rows[101]] * 150,
    ]
    rows += [(2_000, None), (2_000, ""), (None, " \n")]
    predictions, repartitioned_predictions = (
        classify_quality(
            documents(spark, data).repartition(n_partitions),
            documents(spark, labels, LABELS_SCHEMA),
        ).collect()
        for data, n_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert Counter(predictions) == Counter(repartitioned_predictions) and len(
        predictions
    ) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert len({row for row in predictions if row.doc_id == 101}) == 1
    rejected_ids = {row.doc_id for row in predictions if not row.predicted}
    assert {2_000, None} <= rejected_ids and len(
        rejected_ids ^ {*range(40), 2_000, None}
    ) <= 3


def test_keep_share_sets_fraction_of_accepted_documents(spark):
    rng = random.Random(2)
    docs_df = documents(
        spark, [(doc_id, make_noisy_text(rng, doc_id / 100)) for doc_id in range(100)]
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 50)) for doc_id in range(0, 100, 3)],
    )
    accepted_ids = [
        row.doc_id
        for row in classify_quality(docs_df, labels_df, keep_share=0.2).collect()
        if row.predicted
    ]
    assert len(accepted_ids) == 20 and max(accepted_ids) < 35


@pytest.mark.parametrize("labels, verdict", [([], 1), ([(3, 1)], 1), ([(3, 0)], 0)])
def test_empty_or_single_class_labels_give_constant_prediction(spark, labels, verdict):
    predictions = classify_quality(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))),
        create_df(spark, LABELS_SCHEMA, labels),
    ).collect()
    assert [row.predicted for row in predictions] == [verdict] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            documents(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
        ).collect()
        == []
    )


def test_job_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = table(medium, "labels", "doc_id", "quality")
    predictions = {
        row.doc_id: row for row in jobs.predict_quality(spark, medium).collect()
    }
    assert all(
        row.held_out == (fold(doc_id, 3) == 1) for doc_id, row in predictions.items()
    )
    for label in 0, 1:
        held_out = [
            predictions[doc_id]
            for doc_id, quality in labels
            if quality == label and predictions[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9

    flipped_labels = [
        (doc_id, quality ^ (fold(doc_id, 3) == 1)) for doc_id, quality in labels
    ]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, table(medium, "documents", "doc_id", "text")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.doc_id: row for row in jobs.predict_quality(spark, str(tmp_path)).collect()
    } == predictions
