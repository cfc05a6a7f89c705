"""Ensemble voting jobs over the base models, with pre- and post-vote audits."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.functions.wide import alias_all
from shelftag.labels import label_columns
from shelftag.operators import vote_audits, voting
from shelftag.operators.candidates import multi_source_stores, filter_complete_text
from shelftag.operators.products import build_store_masks
from shelftag.operators.voting import BASE_MODELS, VOTING_MODELS
from shelftag.scratch import new_scratch_path
from shelftag.sources.csv_files import write_partitioned_csv
from shelftag.sources.score_files import (
    ScoreColumns,
    ScoreFiles,
    read_scores,
    nullify_missing_values,
)
from shelftag.sources.tag_files import export_tags
from shelftag.sources.warehouse import read_table, read_tables


def load_score_files(
    spark: SparkSession,
    score_files: ScoreFiles,
    *,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Load the base models' score CSVs, each with its own column names, into one DataFrame.

    ``score_columns`` lists a model's nine score columns, optionally preceded by its id, name and type columns.
    The voting, profiling and stacking jobs take the same two options. Empty strings and NaN are converted to null.
    """
    return nullify_missing_values(read_scores(spark, None, score_files, score_columns))


def vote_two_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    models: Sequence[str] = VOTING_MODELS,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Combine two base models' scores into one file of 0/1 drink tags per store.

    A model's scores are read from its CSV in ``score_files``, falling back to ``model_scores``.
    ``score_columns`` lists a model's nine score columns in label order. The scores are written
    with standard column names to ``output/conformed/model=<name>``, and the vote to ``output/vote``.
    """
    output = output or new_scratch_path(spark, "vote")

    def read_conformed_scores(model: str) -> DataFrame:
        model_files = {
            name: path for name, path in (score_files or {}).items() if name == model
        }
        scores_df = read_scores(spark, source, model_files, score_columns).filter(
            F.col("model") == model
        )
        return voting.conform_scores(scores_df, model)

    model_scores_df = functools.reduce(
        DataFrame.union, map(read_conformed_scores, models)
    )
    write_partitioned_csv(model_scores_df, f"{output}/conformed", "model", models)
    return export_tags(voting.vote_tags(model_scores_df, models), f"{output}/vote")


def vote_three_models(
    spark: SparkSession,
    source: str,
    *,
    models: Sequence[str] = BASE_MODELS,
    cutoff: float | None = None,
) -> DataFrame:
    """Vote over any number of base models, by default all three with a cutoff of half the model count."""
    return voting.vote(_read_model_scores(spark, source), models, cutoff).drop("n_rows")


def sum_aligned_scores(
    spark: SparkSession, source: str, *, models: Sequence[str] = VOTING_MODELS
) -> DataFrame:
    """Align the models' scores by store id and sum them, for ranking or applying a custom cutoff."""
    sum_exprs = alias_all(voting.score_sum_exprs(len(models)), label_columns("sum"))
    return voting.align_scores(_read_model_scores(spark, source), models).selectExpr(
        "id", "n_models", *sum_exprs
    )


def score_file_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Check that each model scored every expected store exactly once, since a missing id gets no tags."""
    expected_df = filter_complete_text(
        multi_source_stores(read_table(spark, source, "candidate_stores"))
    )
    return vote_audits.score_coverage(_read_model_scores(spark, source), expected_df)


def compare_vote_with_models(
    spark: SparkSession, source: str, *, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Compare voting with the individual models, per label, on the same reviewed stores."""
    reviewed_df = read_table(spark, source, "reviewed_stores")
    return vote_audits.compare_predictors(
        _read_model_scores(spark, source), reviewed_df, models
    )


def model_disagreement_by_storetype(
    spark: SparkSession, source: str, *, models: Sequence[str] = VOTING_MODELS
) -> DataFrame:
    """Find the store types and labels on which the two voting models disagree."""
    return vote_audits.disagreement_by_store_type(
        _read_model_scores(spark, source), *models
    )


def vote_recall_on_known_labels(
    spark: SparkSession, source: str, *, models: Sequence[str] = VOTING_MODELS
) -> DataFrame:
    """Compute the recall of the voted tags against the labels known from each store's product list."""
    known_labels_df = build_store_masks(
        *read_tables(spark, source, "store_skus", "sku_labels")
    )
    return vote_audits.recall_on_known_labels(
        voting.vote(_read_model_scores(spark, source), models), known_labels_df
    )


def tag_rates_by_city(
    spark: SparkSession, source: str, *, models: Sequence[str] = VOTING_MODELS
) -> DataFrame:
    """Count the stores that the vote tags with each drink label, by province and city."""
    votes_df = voting.vote(_read_model_scores(spark, source), models)
    return vote_audits.tag_rates_by_location(
        votes_df, read_table(spark, source, "candidate_stores")
    )


def _read_model_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "model_scores")
