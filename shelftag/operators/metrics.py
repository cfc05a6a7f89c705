"""Evaluation metrics for predictions against the review sheet.

*Outcomes* are rows with the bitmasks ``predicted`` and ``truth`` and a weight ``n``. A single aggregation
reduces them to per-label counts, from which the metrics are derived.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelftag.functions.flags import unpack_flags
from shelftag.functions.scores import clip_probability, number_or_null, to_mask
from shelftag.functions.wide import array_of, elements, alias_all, stack_labels
from shelftag.labels import N_LABELS, SCORES
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import skewed_join
from shelftag.operators.ordering import Ordering
from shelftag.operators.sheet import (
    compute_label_weights,
    count_truth_masks_by_id,
    with_truth_mask,
)
from shelftag.scratch import checkpoint

METRIC_COLUMNS = (
    "cell_accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)


def scored_outcomes(scored: DataFrame) -> DataFrame:
    """Convert rows with nine scores and ``truth`` to outcomes."""
    return scored.selectExpr("*", f"{to_mask(SCORES)} AS predicted", "1L AS n")


def model_outcomes(model_scores: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return each ``model``'s outcomes against the sheet. Ids missing from the sheet have a null weight."""
    return _model_predictions(model_scores).join(
        count_truth_masks_by_id(sheet), "id", "left"
    )


def confusion_by_label(
    outcomes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts ``tp``, ``fp``, ``fn`` and ``tn`` per group and label."""
    stack_expr = stack_labels(
        tp=elements("tp"), said=elements("said"), actual=elements("actual")
    )
    return (
        _label_counts(outcomes, group_cols)
        .selectExpr(*group_cols, "n_rows", stack_expr)
        .selectExpr(
            *group_cols,
            "label",
            "tp",
            "said - tp AS fp",
            "actual - tp AS fn",
            "n_rows - said - actual + tp AS tn",
        )
    )


def with_binary_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Division by zero yields null."""
    return confusion.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def compute_multilabel_metrics(
    outcomes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, cell accuracy, and support-weighted precision, recall and F1 per group.

    A per-label 0/0 is treated as 0. All four metrics are null when there are no rows.
    """

    def sum_over_labels(term: str) -> str:
        return f"aggregate(labels, 0D, (total, one) -> total + ({term}))"

    def weighted_average(numerator: str, denominator: str) -> str:
        total = sum_over_labels(
            f"{numerator} / greatest({denominator}, 1) * one.actual"
        )
        return f"if(n_rows > 0, {total} / greatest({sum_over_labels('one.actual')}, 1), NULL)"

    metric_exprs = (
        f"try_divide({sum_over_labels('n_rows - one.said - one.actual + 2 * one.tp')}, {N_LABELS} * n_rows)",
        weighted_average("one.tp", "one.said"),
        weighted_average("one.tp", "one.actual"),
        weighted_average("2 * one.tp", "one.said + one.actual"),
    )
    counts = _label_counts(outcomes, group_cols).selectExpr(
        "*", "arrays_zip(tp, said, actual) AS labels"
    )
    return counts.selectExpr(
        *group_cols, "n_rows", *alias_all(metric_exprs, METRIC_COLUMNS)
    )


def compute_batch_mean_metrics(
    model_scores: DataFrame, sheet: DataFrame, batch_size: int
) -> DataFrame:
    """Compute each model's unweighted mean of the multi-label metrics over batches in sheet order."""
    truth_df = with_truth_mask(sheet).select("row_id", "id", "truth")
    outcomes = checkpoint(
        skewed_join(truth_df, _model_predictions(model_scores), "id").drop("id")
    )
    batches = (
        Ordering.ascending(outcomes, "row_id", group="model")
        .with_position()
        .selectExpr("*", f"position DIV {int(batch_size)} AS batch", "1L AS n")
    )
    return aggregate(
        compute_multilabel_metrics(batches, ["model", "batch"]),
        ["model"],
        "count(*) AS n_batches",
        *[f"avg({metric}) AS {metric}" for metric in METRIC_COLUMNS],
    )


def compute_log_losses(model_scores: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute each model's mean cross-entropy over its scored cells, unweighted and weighted by label share."""
    max_scores = alias_all(
        (clip_probability(f"max({number_or_null(score)})") for score in SCORES), SCORES
    )
    cells = aggregate(model_scores, ["model", "id"], *max_scores).join(
        count_truth_masks_by_id(sheet), "id"
    )
    cells = cells.selectExpr(
        "model", "n", stack_labels(p=SCORES, y=unpack_flags("truth"))
    )
    loss_by_label = aggregate(
        cells.filter("p IS NOT NULL"),
        ["model", "label"],
        "sum(n) AS n",
        "sum(-n * ln(if(y = 1, p, 1 - p))) AS loss",
    )
    return aggregate(
        loss_by_label.join(compute_label_weights(sheet), "label"),
        ["model"],
        "sum(n) AS n_cells",
        "sum(loss) / sum(n) AS log_loss",
        "sum(weight * loss) / sum(n) AS weighted_loss",
    )


def _model_predictions(model_scores: DataFrame) -> DataFrame:
    """OR the prediction bitmasks per model and id, which is equivalent to thresholding the maximum score."""
    return aggregate(
        model_scores, ["model", "id"], f"bit_or({to_mask(SCORES)}) AS predicted"
    )


def _label_counts(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def count_per_label(mask: str) -> str:
        return array_of(f"coalesce(sum(n * {flag}), 0)" for flag in unpack_flags(mask))

    return aggregate(
        outcomes,
        group_cols,
        "coalesce(sum(n), 0) AS n_rows",
        f"{count_per_label('predicted & truth')} AS tp",
        f"{count_per_label('predicted')} AS said",
        f"{count_per_label('truth')} AS actual",
    )
