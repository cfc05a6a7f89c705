"""Tests for continued mini-batch training: per-lane Adam updates, determinism across clusters and accuracy gains."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from shelftag.arrow import lists_to_matrix
from shelftag.labels import SCORES
from shelftag.models import network
from shelftag.models.small_batches import TrainingSchedule, MiniBatchTrainer, _Adam
from shelftag.models.store import load_classifier
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.sheet import with_truth_mask
from shelftag.plans.scoring import evaluate_saved_model
from shelftag.plans.training import continue_training_saved_model
from shelftag.sources.warehouse import read_table
from tests.comparison import assert_same_rows
from tests.test_training import (
    accuracy,
    filter_rows,
    majority_accuracy,
    with_flags_flipped,
)
from tests.warehouses import read_reviewed_labels


def load_examples(spark, source):
    reviewed_df = with_truth_mask(
        filter_complete_text(read_table(spark, source, "reviewed_stores"))
    )
    return reviewed_df.selectExpr(
        "*", "row_id AS key", "CAST(row_id % 7 = 0 AS int) AS part"
    )


def reference_adam(model, state, batches, weights, prior_steps):
    """Apply one Adam step per batch to copies of the tensors and their first and second moment estimates."""
    tensors, m, v = map(dict, state)
    for step, batch in enumerate(batches, prior_steps + 1):
        encodings = model.encoder.encode(tensors, batch["features"].combine_chunks())
        for name, total in network.gradients(
            tensors, encodings, lists_to_matrix(batch["truth"]), weights
        )[0].items():
            gradient = total / (len(batch) * len(weights))
            m[name] = 0.9 * m[name] + 0.1 * gradient
            v[name] = 0.999 * v[name] + 0.001 * gradient**2
            update = (
                m[name]
                / (1 - 0.9**step)
                / (np.sqrt(v[name] / (1 - 0.999**step)) + 1e-8)
            )
            tensors[name] = tensors[name] - 0.0002 * update
    return tensors, m, v


@pytest.mark.parametrize("n_lanes", [1, 12])
def test_training_matches_reference_adam_averaged_across_lanes(spark, small, n_lanes):
    model = load_classifier(spark, small)
    df = load_examples(spark, small).filter("part = 0").orderBy("key").limit(200)
    trainer = MiniBatchTrainer(
        df, model, TrainingSchedule(epochs=2, lane_rows=204 // n_lanes)
    )
    state, epoch_batches = (model.tensors, *[dict.fromkeys(model.tensors, 0)] * 2), []
    for epoch in range(2):
        batched = trainer.batches(epoch).toArrow()
        batch_ids, weights = np.array(batched["batch"].fill_null(-1)), lists_to_matrix(
            batched["truth"]
        ).mean(axis=0)
        assert Counter(batch_ids) == {-1: 8} | dict.fromkeys(range(12), 16)
        batches, prior_steps = [
            batched.filter(batch_ids == batch_id) for batch_id in range(12)
        ], epoch * 12 // n_lanes
        lanes = [
            reference_adam(model, state, batches[lane::n_lanes], weights, prior_steps)
            for lane in range(n_lanes)
        ]
        state = [
            {name: np.mean([x[name] for x in field], axis=0) for name in model.tensors}
            for field in zip(*lanes)
        ]
        epoch_batches.append(
            {frozenset(batch["position"].to_pylist()) for batch in batches}
        )
    *_, last_epoch = trainer.epochs()
    actual = last_epoch.classifier.tensors
    expected = network.update_norm_statistics(
        state[0], actual["norm_mean"][0], actual["norm_var"][0]
    )
    assert all(
        np.allclose(actual[name], expected[name], rtol=0, atol=1e-9)
        for name in expected
    )
    assert (
        trainer.n_updates == 24
        and last_epoch.train.n_rows == 200
        and epoch_batches[0] != epoch_batches[1]
    )


def test_adam_update_does_not_allocate_arrays():
    adam = _Adam.at({"projection": np.ones((128, 224))}, 0.25)
    gradient = np.full(128 * 224, 3.0)
    tracemalloc.start()
    adam.update(gradient)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < gradient.nbytes / 2 and np.allclose(adam.state[0], 0.75)


def test_epoch_shuffles_token_ids_instead_of_tokens(spark, odd):
    batched = (
        MiniBatchTrainer(
            load_examples(spark, odd), load_classifier(spark, odd), TrainingSchedule()
        )
        .batches(0)
        .toArrow()
    )
    assert 0 < batched["features"].combine_chunks().nbytes < 40 * len(batched)


def test_training_is_independent_of_partition_count_and_test_labels(
    spark, small, tmp_path, configure
):
    baseline = continue_training_saved_model(
        spark, small, epochs=2, lane_rows=64
    ).collect()
    configure("spark.sql.shuffle.partitions", 19)
    flipped = with_flags_flipped(
        small, tmp_path, {row.row_id for row in filter_rows(baseline, split="test")}
    )
    assert sorted(
        continue_training_saved_model(spark, flipped, epochs=2, lane_rows=64).collect()
    ) == sorted(baseline)


def test_finetuned_model_beats_baseline_and_can_replace_saved_model(
    spark, large, tmp_path
):
    rows = continue_training_saved_model(spark, large, str(tmp_path)).collect()
    labels = read_reviewed_labels(large)
    train_rows = filter_rows(rows, split="train")
    test_rows = filter_rows(rows, split="test")
    assert {row.n_updates for row in rows} == {20 * (len(train_rows) // 16)} and len(
        rows
    ) == len(labels)
    assert (
        accuracy(test_rows, labels)
        > majority_accuracy(train_rows, test_rows, labels) + 0.08
    )
    original = load_classifier(spark, large)
    finetuned = load_classifier(spark, f"{tmp_path}/model")
    assert (
        finetuned.encoder.vocabulary.to_pylist()
        == original.encoder.vocabulary.to_pylist()
    )
    assert not any(
        np.allclose(finetuned.tensors[name], tensor)
        for name, tensor in original.tensors.items()
    )
    metrics = evaluate_saved_model(spark, large, model=f"{tmp_path}/model").first()
    assert metrics.cell_accuracy == pytest.approx(accuracy(rows, labels))


@pytest.mark.parametrize("warehouse", ["odd", "empty"])
def test_falls_back_to_saved_classifier_without_full_batch(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    result_df = continue_training_saved_model(spark, source, epochs=1, batch_size=5_000)
    rows = result_df.collect()
    assert sorted(row.row_id for row in rows) == sorted(
        read_reviewed_labels(source)
    ) and not any(row.n_updates for row in rows)
    assert_same_rows(
        rows,
        load_classifier(spark, source).with_scores(result_df.drop(*SCORES)).collect(),
    )


@pytest.mark.parametrize(
    "settings",
    [{"epochs": 0}, {"batch_size": 0}, {"lane_rows": 8}, {"learning_rate": -1}],
)
def test_invalid_training_schedule_raises(settings):
    with pytest.raises(ValueError, match="Training takes"):
        TrainingSchedule(**settings)
