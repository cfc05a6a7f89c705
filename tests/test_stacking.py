"""Tests for stacker convergence, exact holdout sizes and accuracy relative to the base models."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelftag.labels import KEYS
from shelftag.models import network
from shelftag.models.stacker import Stacker, fit_to_convergence
from shelftag.operators.voting import BASE_MODELS
from shelftag.plans import stacking
from shelftag.plans.shared_sql import PIVOTED_SCORES
from shelftag.plans.stacking_sql import STACK_FEATURES
from tests.comparison import query_duckdb, assert_same_rows
from tests.warehouses import create_df, read_table_rows

EXAMPLES_SCHEMA = "label_no int, input_0 double, input_1 double, truth int"


def query_stack_features(source):
    return {
        (row_id, label): example
        for row_id, label, _, *example in query_duckdb(source, STACK_FEATURES)[1]
    }


def test_gradient_is_near_zero_at_fitted_coefficients(spark, source):
    examples_by_label = defaultdict(list)
    for (_, label), example in query_stack_features(source).items():
        examples_by_label[label].append([1, *example])
    fits = stacking.fit_stacker_to_convergence(spark, source).collect()
    assert {fit.label for fit in fits} == {
        key for key, rows in examples_by_label.items() if np.ptp(rows, axis=0)[-1]
    }
    for label, n_rows, n_positive, *coefficients, log_loss in fits:
        features = np.array(examples_by_label[label])[:, :-1]
        y_true = np.array(examples_by_label[label])[:, -1]
        assert (n_rows, n_positive) == (len(y_true), y_true.sum())
        assert log_loss == pytest.approx(
            network.cross_entropy(features @ coefficients, y_true).mean()
        )
        assert (
            np.abs((network.sigmoid(features @ coefficients) - y_true) @ features).max()
            / n_rows
            < 1e-5
        )


def test_converges_on_separable_constant_and_collinear_features(spark):
    separable = [
        (0, x, 0.3, int(x > 0.5)) for x in (0.0, 0.2, 0.4999, 0.5001, 0.9, 1.0)
    ]
    constant = [(1, 0.5, 0.0, y) for y in (0, 0, 0, 1)]
    collinear = [(2, x, x, y) for x, y in [(0, 0), (0, 1), (1, 1), (1, 1)]]
    one_class = [(3, 0.1, 0.2, 1)]
    fits_df = fit_to_convergence(
        create_df(spark, EXAMPLES_SCHEMA, separable + constant + collinear + one_class),
        ["a", "b"],
    )
    optimal_losses = {
        "plant": 0,
        "juice": math.log(4) - 0.75 * math.log(3),
        "protein": math.log(2) / 2,
    }
    assert {fit.label: fit.log_loss for fit in fits_df.collect()} == pytest.approx(
        optimal_losses, abs=1e-6
    )
    assert all(np.isfinite(fit[3:]).all() for fit in fits_df.collect())


def test_holdout_sizes_are_exact_and_scores_match_saved_model(spark, source, tmp_path):
    examples = query_stack_features(source)
    output_dir = str(tmp_path / "stacker")
    rows = stacking.train_stacker(spark, source, output_dir).collect()
    stacker = Stacker.load(spark, output_dir)
    assert sorted(row[:2] for row in rows) == sorted(examples)
    holdout_counts = Counter(row.label for row in rows if row.split == "holdout")
    assert holdout_counts == {
        label: math.ceil(n / 5)
        for label, n in Counter(row.label for row in rows).items()
    }
    for row in rows:
        *features, y_true = examples[row[:2]]
        assert row.score == pytest.approx(
            network.sigmoid(stacker.coefficients[row.label] @ [1, *features])
        )
        assert (row.truth, row.pred) == (y_true, int(row.score > 0.5))


def test_holdout_accuracy_matches_or_exceeds_best_base_model(spark, medium):
    examples = query_stack_features(medium)
    holdout = (
        stacking.train_stacker(spark, medium).filter("split = 'holdout'").collect()
    )
    base_accuracies = np.mean(
        [[(p > 0.5) == row.truth for p in examples[row[:2]][:3]] for row in holdout],
        axis=0,
    )
    assert np.mean([row.pred == row.truth for row in holdout]) >= base_accuracies.max()


def test_training_is_independent_of_row_order(spark, small, small_reordered):
    original, reordered = (
        stacking.train_stacker(spark, source).collect()
        for source in (small, small_reordered)
    )
    assert_same_rows(original, reordered)


def test_predictions_cover_ids_common_to_all_models(spark, source, tmp_path):
    rows = stacking.predict_with_stacker(spark, source, str(tmp_path)).collect()
    stacker = Stacker.load(spark, f"{tmp_path}/stacker")
    sql = f"SELECT id, label, {', '.join(BASE_MODELS)} FROM {PIVOTED_SCORES} WHERE n_models = 3"
    features = {
        (store_id, label): scores
        for store_id, label, *scores in query_duckdb(source, sql)[1]
    }
    assert sorted(row.id for row in rows) == sorted(
        {store_id for store_id, _ in features}
    )
    for row in rows:
        fully_scored_labels = [key for key in KEYS if None not in features[row.id, key]]
        assert row.n_scored == len(fully_scored_labels)
        for key in KEYS:
            expected_score = None
            if key in fully_scored_labels and key in stacker.coefficients:
                expected_score = network.sigmoid(
                    stacker.coefficients[key] @ [1, *features[row.id, key]]
                )
            assert row[f"score_{key}"] == pytest.approx(expected_score)
            assert row[f"pred_{key}"] == int((expected_score or 0) > 0.5)
    assert_same_rows(
        stacking.predict_with_stacker(
            spark, source, saved=f"{tmp_path}/stacker"
        ).collect(),
        rows,
    )


def test_reviewed_store_accuracy_is_within_tolerance_of_best_base_model(spark, medium):
    examples = query_stack_features(medium)
    ids = dict(row[:2] for row in read_table_rows(medium, "reviewed_stores"))
    tags = {
        row.id: row for row in stacking.predict_with_stacker(spark, medium).collect()
    }
    accuracy = np.mean(
        [
            tags[ids[row_id]][f"pred_{label}"] == row[3]
            for (row_id, label), row in examples.items()
        ]
    )
    base_accuracies = np.mean(
        [[(p > 0.5) == row[3] for p in row[:3]] for row in examples.values()], axis=0
    )
    assert len(examples) >= 5_000 and accuracy >= base_accuracies.max() - 0.005
