"""Ensemble voting over the scores of several base models, keyed by store id.

A model's score for an id and label is its maximum numeric score. A missing score is never treated
as 0: it makes the sum null and the vote 0. Models are aligned with one aggregation instead of joins,
so any number of models needs a single shuffle and duplicate ids are combined map-side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.scores import THRESHOLD, number_or_null, to_flags
from shelftag.functions.wide import alias_all
from shelftag.labels import PREDS, SCORES, label_columns
from shelftag.operators.grouping import aggregate
from shelftag.schemas import IDENTITY_COLUMNS

VOTING_MODELS = ("proto", "sim")
BASE_MODELS = ("proto", "sim", "textcnn")


def conform_scores(df: DataFrame, model: str) -> DataFrame:
    """Select the score file columns and append a ``model`` column with the model name."""
    return df.select(*IDENTITY_COLUMNS, *SCORES, F.lit(model).alias("model"))


def with_tags(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a 0/1 flag for each of the nine scores."""
    return scored_df.selectExpr("*", *alias_all(to_flags(SCORES, threshold), PREDS))


def scores_of(model_no: int) -> tuple[str, ...]:
    """Return the score column names that :func:`align_scores` produces for a zero-based model index."""
    return label_columns(f"model{model_no}")


def score_sum_exprs(n_models: int) -> list[str]:
    """Build one SQL expression per label that sums the first ``n_models`` aligned scores from left to right."""
    return [" + ".join(scores) for scores in zip(*map(scores_of, range(n_models)))]


def align_scores(
    model_scores: DataFrame, models: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Pivot the scores to one row per id present in any of the models. Also supports streaming DataFrames.

    Each row has ``n_rows``, ``n_models``, each model's nine scores and the ``extra_aggs`` aggregates,
    which may reference ``model_no``.
    """
    if not models or len(set(models)) < len(models):
        raise ValueError(f"Name each model once, and at least one: {list(models)}")
    model_no = F.array_position(F.lit(list(models)), F.col("model")) - 1
    indexed_df = model_scores.filter(F.col("model").isin(list(models))).withColumn(
        "model_no", model_no
    )
    model_indices = range(len(models))
    max_score_exprs = [
        f"max(if(model_no = {index}, {number_or_null(score)}, NULL)) AS {name}"
        for index in model_indices
        for score, name in zip(SCORES, scores_of(index))
    ]
    n_models = " + ".join(
        f"max(if(model_no = {index}, 1, 0))" for index in model_indices
    )
    return aggregate(
        indexed_df,
        ["id"],
        "count(*) AS n_rows",
        f"{n_models} AS n_models",
        *max_score_exprs,
        *extra_aggs,
    )


def vote(
    model_scores: DataFrame, models: Sequence[str], cutoff: float | None = None
) -> DataFrame:
    """Return ``id``, ``n_rows``, ``n_models`` and nine flags, set to 1 where the summed scores exceed the cutoff.

    The cutoff defaults to half the number of models, which requires a mean score above 0.5.
    """
    aligned = align_scores(model_scores, models)
    return aligned.selectExpr(
        "id", "n_rows", "n_models", *_vote_flag_exprs(models, cutoff)
    )


def vote_tags(
    model_scores: DataFrame, models: Sequence[str], cutoff: float | None = None
) -> DataFrame:
    """Return the vote in the twelve-column schema of the tag table.

    Name and type are the minimum (name, storetype) pair from the first model that has the id, with nulls as ''.
    """
    text_struct = "struct(model_no, coalesce(name, '') AS name, coalesce(storetype, '') AS storetype)"
    aligned = align_scores(model_scores, models, f"min({text_struct}) AS text")
    return aligned.selectExpr(
        "id", "text.name", "text.storetype", *_vote_flag_exprs(models, cutoff)
    )


def _vote_flag_exprs(models: Sequence[str], cutoff: float | None) -> list[str]:
    cutoff = len(models) / 2 if cutoff is None else cutoff
    return alias_all(to_flags(score_sum_exprs(len(models)), cutoff), PREDS)
