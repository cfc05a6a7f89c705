"""Test the classifier's numerical routines without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from shelftag.arrow import (
    scatter_add_rows,
    matrix_to_lists,
    unpack_lists,
    sum_rows_by_index,
    pack_lists,
)
from shelftag.labels import N_LABELS
from shelftag.models import network
from shelftag.models.classifier import Classifier, apply_in_blocks
from shelftag.models.encoders import NgramBag
from shelftag.models.pretrained import PretrainedEncoder
from shelftag.models.tally import MetricAccumulator

BAGS = pa.array(
    [[[1, 1, 4], [2]], [[0], [5, 1]], [[3, 3], [3]]], pa.list_(pa.list_(pa.int32()))
)
VECTORS = matrix_to_lists(np.linspace(-1, 1, 15).reshape(3, 5))


def random_classifier(encoder):
    rng = np.random.default_rng(0)
    shapes = {
        **encoder.tensor_shapes(),
        **network.tensor_shapes(encoder.width, encoder.needs_projection, N_LABELS),
    }
    tensors = {name: rng.normal(size=shape) / 3 for name, shape in shapes.items()}
    return Classifier(encoder, {**tensors, "norm_var": np.abs(tensors["norm_var"])})


def test_distances_are_not_squared():
    tensors = {"prototypes": np.array([[3.0, 4.0], [0.0, 1.0]])}
    assert network.distances(tensors, np.zeros((1, 2))).tolist() == [[5.0, 1.0]]


def test_sigmoid_and_loss_are_stable_for_extreme_logits():
    logits = np.array([-1e4, 0, np.log(3), 1e4])
    assert network.sigmoid(logits) == pytest.approx([0, 0.5, 0.75, 1])
    assert network.cross_entropy(logits, np.ones(4, bool)) == pytest.approx(
        [1e4, np.log(2), np.log(4 / 3), 0]
    )


@pytest.mark.parametrize(
    "encoder, features",
    [
        (NgramBag(buckets=6, width=4), BAGS),
        (PretrainedEncoder(None, np.zeros((4, 5)), np.zeros(4)), VECTORS),
        (PretrainedEncoder(None, np.zeros((4, 5)), np.zeros(4), "tanh"), VECTORS),
    ],
    ids=["n-gram bag", "pretrained", "pretrained with tanh"],
)
def test_gradients_match_finite_differences(encoder, features):
    rng = np.random.default_rng(1)
    tensors = random_classifier(encoder).tensors
    labels = rng.random((3, N_LABELS)) < 0.5
    weights = rng.random(N_LABELS)

    def loss(name, delta):
        perturbed = Classifier(encoder, {**tensors, name: tensors[name] + delta})
        logits = network.logits(perturbed.tensors, perturbed.distances(features))
        return (network.cross_entropy(logits, labels) * weights).sum()

    encodings = encoder.encode(tensors, features)
    gradients, encoding_gradients = network.gradients(
        tensors, encodings, labels, weights
    )
    for name, (rows, gradient) in encoder.gradients(
        features, encodings, encoding_gradients
    ).items():
        gradients[name] = np.zeros_like(tensors[name])
        gradients[name][rows] = gradient
    assert set(tensors) - set(gradients) == {"norm_mean", "norm_var"}
    for name, gradient in gradients.items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


@pytest.mark.parametrize("width", [1, 12, 224])
def test_training_distances_and_logits_match_inference(width):
    tensors = random_classifier(NgramBag(6, width)).tensors
    encodings = np.random.default_rng(0).normal(size=(7, width))
    distances = network.distances(tensors, network.points(tensors, encodings))
    assert np.allclose(
        network.fast_forward(tensors, encodings),
        (distances, network.logits(tensors, distances)),
    )


def test_packed_list_slices_round_trip():
    lists = pa.array([[9], [1, 65_535], [], [3, 4, 5]])[1:]
    for span in slice(None), slice(1, 2), slice(2, None):
        assert (
            unpack_lists(pack_lists(lists, np.uint16)[span], np.uint16).to_pylist()
            == lists[span].to_pylist()
        )


@pytest.mark.parametrize("width", [1, 4, 5])
def test_indexed_sum_and_scatter_add_match_count_matrix_products(width):
    index_lists = [[1, 1, 4], [2], [0, 3] * 200, [5, 1, 0]]
    rng = np.random.default_rng(0)
    counts = np.array([np.bincount(indices, minlength=6) for indices in index_lists])
    table = rng.random((6, width))
    values = rng.random((4, width))
    totals = np.ones((6, width))
    assert np.allclose(sum_rows_by_index(table, pa.array(index_lists)), counts @ table)
    scatter_add_rows(totals, np.concatenate(index_lists), values, counts.sum(axis=1))
    assert np.allclose(totals, 1 + counts.T @ values)


def test_updating_norm_statistics_preserves_scores():
    original = random_classifier(NgramBag(6, 4))
    tensors = network.update_norm_statistics(
        original.tensors, np.arange(9.0), np.linspace(0, 2, 9)
    )
    assert Classifier(original.encoder, tensors).scores(BAGS) == pytest.approx(
        original.scores(BAGS), abs=1e-12
    )


def test_scores_are_independent_of_batching():
    classifier = random_classifier(NgramBag(6, 12))
    expected = apply_in_blocks(classifier.scores, BAGS)
    for size in (1, 7, 385, 1000):
        indices = np.random.default_rng(size).integers(3, size=size)
        assert (
            apply_in_blocks(classifier.scores, BAGS.take(indices)) == expected[indices]
        ).all()


def test_metrics_match_worked_example():
    labels = np.array([[1, 0], [1, 1], [0, 0], [1, 0]], bool)
    scores = np.array([[0.9, 0.2], [0.5, 0.7], [0.1, 0.6], [0.8, 0.9]])
    metrics = MetricAccumulator(
        MetricAccumulator.count(
            scores, np.log(scores / (1 - scores)), labels, np.ones(4, bool)
        )
    )
    loss = -(np.log(np.where(labels, scores, 1 - scores)) * [0.75, 0.25]).mean()
    assert metrics.measures(np.array([0.75, 0.25])) == pytest.approx(
        (4, loss, 0.625, 5 / 6, 0.75, 0.725)
    )
    assert np.allclose(
        metrics.distance_moments(), (scores.mean(axis=0), scores.var(axis=0))
    )
