"""Partial sums accumulated by tasks during training, and the evaluation metrics derived from their totals."""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

from shelftag.models.network import cross_entropy


class EvaluationMetrics(NamedTuple):
    """Loss and multi-label classification metrics for a set of rows. The metrics are ``None`` if there are no rows."""

    n_rows: int
    loss: float | None = None
    cell_accuracy: float | None = None
    weighted_precision: float | None = None
    weighted_recall: float | None = None
    weighted_f1: float | None = None

    def __str__(self) -> str:
        formatted = [
            f"{name} {value:.4f}"
            for name, value in zip(self._fields[1:], self[1:])
            if self.n_rows
        ]
        return ", ".join([f"{self.n_rows} rows", *formatted])


def quality(
    n_rows: np.ndarray, tp: np.ndarray, n_predicted: np.ndarray, n_actual: np.ndarray
) -> list[float]:
    """Compute cell accuracy and support-weighted precision, recall and F1.

    The arguments are per-label counts of rows, true positives, predicted positives and actual positives.
    """
    support_weights = n_actual / max(n_actual.sum(), 1)
    label_metrics = (
        tp / n_predicted.clip(min=1),
        tp / n_actual.clip(min=1),
        2 * tp / (n_predicted + n_actual).clip(min=1),
    )
    accuracy = 1 - (n_predicted + n_actual - 2 * tp).sum() / n_rows.sum()
    return [
        float(accuracy),
        *(min(float(support_weights @ metric), 1.0) for metric in label_metrics),
    ]


@dataclass(frozen=True, eq=False)
class MetricAccumulator:
    """Seven sums per label. Sums from different tasks are merged by element-wise addition."""

    SUMS: ClassVar = 7

    sums: np.ndarray

    @staticmethod
    def count(
        distances: np.ndarray,
        logits: np.ndarray,
        truth: np.ndarray,
        row_mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the sums over the rows of a batch selected by ``row_mask``."""
        distances, logits, truth = (
            matrix.T.compress(row_mask, axis=1) for matrix in (distances, logits, truth)
        )
        predicted = logits > 0
        terms = (
            np.ones_like(predicted),
            cross_entropy(logits, truth),
            predicted & truth,
            predicted,
            truth,
        )
        return np.array(
            [term.sum(axis=1) for term in (*terms, distances, distances**2)], float
        )

    def measures(self, label_weights: np.ndarray) -> EvaluationMetrics:
        """Compute the weighted loss, cell accuracy, and support-weighted precision, recall and F1."""
        n_rows, loss, tp, n_predicted, n_actual = self.sums[:5]
        if not n_rows.any():
            return EvaluationMetrics(0)
        return EvaluationMetrics(
            int(n_rows[0]),
            float(label_weights @ loss / n_rows.sum()),
            *quality(n_rows, tp, n_predicted, n_actual),
        )

    def distance_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and population variance of each label's distance."""
        mean, mean_square = self.sums[5:] / self.sums[0].clip(min=1)
        return mean, (mean_square - mean**2).clip(min=0)
