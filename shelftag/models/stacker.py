"""Stacking ensemble: one logistic regression per label on the base models' scores.

All nine regressions are fitted together by Newton's method. One aggregation per step computes each
label's loss, gradient and Hessian, which is a few dozen values regardless of the table size.
"""

import itertools
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelftag.functions.flags import unpack_flags
from shelftag.functions.scores import sigmoid
from shelftag.functions.wide import array_of, alias_all, number_array, stack_labels
from shelftag.labels import KEYS, N_LABELS, SCORES
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import skewed_join
from shelftag.operators.metrics import with_binary_metrics
from shelftag.operators.sheet import with_truth_mask
from shelftag.operators.voting import align_scores, scores_of
from shelftag.scratch import checkpoint
from shelftag.sources import files

log = logging.getLogger(__name__)

EPOCHS = 10
HOLDOUT_SEED = 23
MAX_STEPS = 200
# A fit has converged when a further step is expected to lower the mean loss by less than this.
TOLERANCE = 1e-9

_STACKER_SCHEMA = (
    "label string, models array<string>, intercept double, weights array<double>"
)


def filter_fully_scored(model_scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the aligned scores of the ids that were scored by every model."""
    return align_scores(model_scores, models).filter(F.col("n_models") == len(models))


def get_input_columns(models: Sequence[str]) -> list[str]:
    """Return the names of the feature columns that hold the base models' scores."""
    return [f"input_{index}" for index in range(len(models))]


def build_stacking_examples(
    aligned_df: DataFrame,
    sheet: DataFrame,
    models: Sequence[str],
    *,
    store: bool = False,
) -> DataFrame:
    """Build one example per sheet row and label scored by all models, with the inputs and ``truth``.

    Fitting scans the examples once per step. Set ``store`` to checkpoint the join result, one row per sheet row.
    """
    inputs = {
        name: scores_of(index) for index, name in enumerate(get_input_columns(models))
    }
    unpivot_expr = stack_labels(
        label_no=[*map(str, range(N_LABELS))], **inputs, truth=unpack_flags("mask")
    )
    truth_df = with_truth_mask(sheet).selectExpr("row_id", "id", "truth AS mask")
    all_inputs_present = " AND ".join(f"{name} IS NOT NULL" for name in inputs)
    joined_df = skewed_join(
        truth_df, aligned_df.select("id", *itertools.chain(*inputs.values())), "id"
    )
    return (
        (checkpoint(joined_df) if store else joined_df)
        .selectExpr("row_id", "id", unpivot_expr)
        .filter(all_inputs_present)
    )


@dataclass(frozen=True, eq=False)
class Stacker:
    """Coefficients for each fitted label: the intercept, followed by one weight for each of ``models``."""

    models: Sequence[str]
    coefficients: Mapping[str, np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Stacker":
        """Load a stacker written by :meth:`save`."""
        rows = spark.read.schema(_STACKER_SCHEMA).parquet(path).take(N_LABELS)
        coefficients = {
            row.label: np.array([row.intercept, *row.weights])
            for row in rows
            if row.weights
        }
        return cls(rows[0].models, coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with one row per label. Unfitted labels have a null intercept and weights."""
        label_coefs = [self.coefficients.get(key) for key in KEYS]
        columns = {
            "label": KEYS,
            "models": [list(self.models)] * N_LABELS,
            "intercept": [None if coefs is None else coefs[0] for coefs in label_coefs],
            "weights": [None if coefs is None else coefs[1:] for coefs in label_coefs],
        }
        files.overwrite_writer(
            spark.createDataFrame(pa.table(columns), _STACKER_SCHEMA).coalesce(1), path
        ).parquet(path)

    def with_logit(self, examples: DataFrame) -> DataFrame:
        """Add a ``logit`` column, which is null for labels that were not fitted."""
        nan_coefs = np.full(len(self.models) + 1, np.nan)
        coefs_by_feature = np.array(
            [self.coefficients.get(key, nan_coefs) for key in KEYS]
        ).T
        features = ["1", *get_input_columns(self.models)]
        terms = (
            f"{number_array(coefs)}[label_no] * {x}"
            for coefs, x in zip(coefs_by_feature, features)
        )
        return examples.selectExpr("*", f"nanvl({' + '.join(terms)}, NULL) AS logit")

    def with_scores(self, aligned_df: DataFrame) -> DataFrame:
        """Add the nine stacked scores and ``n_scored``, the number of labels scored by all models."""
        per_label_inputs = list(zip(*map(scores_of, range(len(self.models)))))
        n_scored = " + ".join(
            f"nvl2({' + '.join(inputs)}, 1, 0)" for inputs in per_label_inputs
        )
        scores = map(self._score, KEYS, per_label_inputs)
        return aligned_df.selectExpr(
            "*", f"{n_scored} AS n_scored", *alias_all(scores, SCORES)
        )

    def _score(self, key: str, inputs: Sequence[str]) -> str:
        if key not in self.coefficients:
            return "CAST(NULL AS double)"
        terms = (
            f"{coef}D * {x}" for coef, x in zip(self.coefficients[key], ["1", *inputs])
        )
        return sigmoid(" + ".join(terms))


def fit_with_holdout(
    examples: DataFrame, models: Sequence[str], epochs: int = EPOCHS
) -> Stacker:
    """Fit on the 'train' ``split`` with one Newton step per epoch, and keep each label's best epoch.

    The best epoch has the highest accuracy on the 'holdout' split. Ties go to the earliest epoch.
    """
    best: dict[str, tuple[float, np.ndarray]] = {}
    steps = _iter_newton_steps(examples, models, epochs)
    fits = next(steps)
    for epoch in range(epochs):
        # Once every label has converged, the remaining epochs reuse the last fits and their metrics.
        fits = next(steps, fits)
        for key, fit in fits.items():
            for split, row in fit.statistics.items():
                metrics = {
                    name: row[name]
                    for name in ("loss", "accuracy", "precision", "recall", "f1")
                }
                log.info("Label %s, epoch %d, %s: %s", key, epoch, split, metrics)
            accuracy = fit.statistics.get("holdout", fit.statistics["train"]).accuracy
            if key not in best or accuracy > best[key][0]:
                best[key] = accuracy, fit.coefficients
    steps.close()
    return Stacker(
        models, {key: coefficients for key, (_, coefficients) in best.items()}
    )


def fit_to_convergence(examples: DataFrame, models: Sequence[str]) -> DataFrame:
    """Fit on all examples without regularisation, and return the coefficients of each label that has both classes."""
    *_, fits = _iter_newton_steps(
        examples.withColumn("split", F.lit("train")), models, MAX_STEPS
    )
    weight_columns = [f"w_{model}" for model in models]
    base_fields = [
        ("label", pa.string()),
        ("n_rows", pa.int64()),
        ("n_positive", pa.int64()),
    ]
    schema = pa.schema(
        base_fields
        + [(name, pa.float64()) for name in ("intercept", *weight_columns, "log_loss")]
    )
    rows = []
    for key, fit in fits.items():
        train_stats = fit.statistics["train"]
        if not fit.has_converged:
            log.warning("Label %s has not converged after %d steps", key, MAX_STEPS)
        if 0 < train_stats.tp + train_stats.fn < train_stats.n_rows:
            values = (
                key,
                train_stats.n_rows,
                train_stats.tp + train_stats.fn,
                *fit.coefficients,
                train_stats.loss,
            )
            rows.append(dict(zip(schema.names, values)))
    return examples.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


@dataclass(frozen=True, eq=False)
class _Fit:
    """Optimiser state for one label: the accepted coefficients, their statistics per split and the next trial step."""

    coefficients: np.ndarray
    statistics: Mapping[str, Row]
    step: np.ndarray

    @classmethod
    def at(cls, coefficients: np.ndarray, statistics: Mapping[str, Row]) -> "_Fit":
        """Create the state at these coefficients, with a full Newton step as the next trial."""
        train_stats = statistics["train"]
        hessian = np.reshape(train_stats.curvature, (len(coefficients), -1))
        # Least squares with diagonal scaling handles the singular Hessian from constant or duplicate inputs.
        scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        scaled_hessian = hessian / np.outer(scales, scales)
        step = (
            np.linalg.lstsq(scaled_hessian, train_stats.gradient / scales, rcond=1e-13)[
                0
            ]
            / scales
        )
        return cls(coefficients, statistics, -step)

    @property
    def has_converged(self) -> bool:
        """Whether the expected loss reduction of the next step is below :data:`TOLERANCE`."""
        return -self.step @ self.statistics["train"].gradient < TOLERANCE

    def after_trying(self, statistics: Mapping[str, Row]) -> "_Fit":
        """Accept the trial step if it did not increase the loss; otherwise backtrack by halving it."""
        if statistics["train"].loss <= self.statistics["train"].loss:
            return _Fit.at(self.coefficients + self.step, statistics)
        return _Fit(self.coefficients, self.statistics, self.step / 2)


def _iter_newton_steps(
    examples: DataFrame, models: Sequence[str], max_steps: int
) -> Iterator[dict[str, _Fit]]:
    """Yield the fits of the labels that have training rows, first at initialisation and then after each step."""
    zeros = np.zeros(len(models) + 1)
    stats = _compute_fit_statistics(
        examples, Stacker(models, dict.fromkeys(KEYS, zeros))
    )
    fits = {key: _Fit.at(zeros, stats[key]) for key in KEYS if "train" in stats[key]}
    yield fits
    for _ in range(max_steps):
        if all(fit.has_converged for fit in fits.values()):
            return
        trial_coefs = {key: fit.coefficients + fit.step for key, fit in fits.items()}
        stats = _compute_fit_statistics(examples, Stacker(models, trial_coefs))
        fits = {key: fit.after_trying(stats[key]) for key, fit in fits.items()}
        yield fits


def _compute_fit_statistics(
    examples: DataFrame, stacker: Stacker
) -> dict[str, dict[str, Row]]:
    """Compute the mean loss, its gradient and Hessian, and the classification metrics by label and split."""
    features = ["1", *get_input_columns(stacker.models)]
    products = (" * ".join(sorted([a, b])) for a in features for b in features)
    stats_df = aggregate(
        stacker.with_logit(examples).selectExpr("*", f"{sigmoid('logit')} AS p"),
        ["label_no", "split"],
        "count(*) AS n_rows",
        "avg(log1p(exp(-abs(logit))) + greatest(logit, 0) - truth * logit) AS loss",
        f"{array_of(f'avg((p - truth) * {x})' for x in features)} AS gradient",
        f"{array_of(f'avg(p * (1 - p) * {product})' for product in products)} AS curvature",
        "count_if(logit > 0 AND truth = 1) AS tp",
        "count_if(logit > 0 AND truth = 0) AS fp",
        "count_if(logit <= 0 AND truth = 1) AS fn",
        "count_if(logit <= 0 AND truth = 0) AS tn",
    )
    stats: dict[str, dict[str, Row]] = {key: {} for key in KEYS}
    for row in with_binary_metrics(stats_df).collect():
        stats[KEYS[row.label_no]][row.split] = row
    return stats
