"""Jobs that evaluate the base models' scores against the manually reviewed labels."""

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.scores import THRESHOLD
from shelftag.labels import PREDS
from shelftag.operators import metrics
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.sampling import BATCH_SIZE
from shelftag.operators.voting import with_tags
from shelftag.sources.warehouse import read_table, read_tables


def threshold_scores(
    spark: SparkSession, source: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Threshold each row of base model probabilities into binary predictions."""
    predictions = with_tags(read_table(spark, source, "model_scores"), threshold)
    return predictions.selectExpr(
        "id", "model", "name", "storetype", *PREDS, f"{' + '.join(PREDS)} AS n_labels"
    )


def binary_metrics_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per base model and label."""
    outcomes = metrics.model_outcomes(*_read_scores_and_sheet(spark, source))
    return metrics.with_binary_metrics(metrics.confusion_by_label(outcomes, ["model"]))


def multilabel_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute element-wise accuracy and support-weighted precision, recall and F1 per base model."""
    outcomes = metrics.model_outcomes(*_read_scores_and_sheet(spark, source))
    return metrics.compute_multilabel_metrics(
        outcomes.filter("n IS NOT NULL"), ["model"]
    )


def batch_mean_metrics(
    spark: SparkSession, source: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute unweighted means of per-batch multilabel metrics, for comparison with training logs."""
    return metrics.compute_batch_mean_metrics(
        *_read_scores_and_sheet(spark, source), batch_size
    )


def weighted_log_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compute each base model's cross-entropy, both unweighted and with the training label weights."""
    model_scores, reviewed_stores = _read_scores_and_sheet(spark, source)
    return metrics.compute_log_losses(
        model_scores, filter_complete_text(reviewed_stores)
    )


def _read_scores_and_sheet(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "model_scores", "reviewed_stores")
