"""Shared job steps that log row counts and evaluation metrics."""

import logging

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelftag.functions.scores import THRESHOLD
from shelftag.functions.text import all_non_empty
from shelftag.models.tally import EvaluationMetrics, quality
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.grouping import aggregate
from shelftag.operators.metrics import compute_multilabel_metrics, scored_outcomes
from shelftag.scratch import new_scratch_path
from shelftag.sources.files import export_parquet

log = logging.getLogger(__name__)

_TEXT_COUNT_EXPRS = (
    "count(*) AS n_rows",
    f"count_if({all_non_empty('name', 'storetype')}) AS n_kept",
)
_TEXT_COUNT_LOG_FORMAT = "%s: %d rows, of which %d have a name and a type"


def drop_blank_text(df: DataFrame, log_prefix: str) -> DataFrame:
    """Drop rows with a blank name or store type, and log the row counts before and after."""
    log.info(
        _TEXT_COUNT_LOG_FORMAT,
        log_prefix,
        *aggregate(df, [], *_TEXT_COUNT_EXPRS).first(),
    )
    return filter_complete_text(df)


def materialise_complete_text(df: DataFrame, log_prefix: str) -> DataFrame:
    """Drop rows with a blank name or store type, materialise the result and log the row counts.

    Use instead of :func:`drop_blank_text` when the input is expensive to read: the counts are
    observed during the write, so it is scanned only once.
    """
    row_counts = Observation()
    filtered = filter_complete_text(
        df.observe(row_counts, *map(F.expr, _TEXT_COUNT_EXPRS))
    )
    materialised = export_parquet(
        filtered, new_scratch_path(df.sparkSession, "rows-with-text")
    )
    log.info(
        _TEXT_COUNT_LOG_FORMAT,
        log_prefix,
        row_counts.get["n_rows"],
        row_counts.get["n_kept"],
    )
    return materialised


def log_metrics(scored: DataFrame, log_prefix: str) -> None:
    """Log accuracy, precision, recall and F1 for a DataFrame with scores and a ``truth`` column."""
    log.info(
        "%s: %s",
        log_prefix,
        compute_multilabel_metrics(scored_outcomes(scored)).first().asDict(),
    )


def log_array_metrics(scored: DataFrame, log_prefix: str) -> None:
    """Log accuracy, precision, recall and F1 from ``scores`` and ``truth`` arrays over any label set."""
    exploded = scored.selectExpr(
        "posexplode(arrays_zip(scores, truth)) AS (label_no, cell)"
    )
    predicted = f"cell.scores > {THRESHOLD}"
    actual = "cell.truth = 1"
    conditions = ("true", f"{predicted} AND {actual}", predicted, actual)
    counts = (
        aggregate(exploded, ["label_no"], *(f"count_if({cond})" for cond in conditions))
        .drop("label_no")
        .collect()
    )
    log.info(
        "%s: %s",
        log_prefix,
        dict(
            zip(
                EvaluationMetrics._fields[2:],
                quality(*np.transpose(counts)) if counts else (),
            )
        ),
    )
