"""Stacking jobs, which learn a weight for each base model instead of using an equal-weight vote.

If ``score_files`` is given, each job reads those files instead of ``model_scores``; see ``load_score_files``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.scores import sigmoid, to_flags
from shelftag.labels import PREDS, SCORES
from shelftag.models import stacker
from shelftag.models.stacker import EPOCHS, HOLDOUT_SEED, Stacker
from shelftag.operators.sampling import split_holdout
from shelftag.operators.voting import BASE_MODELS, with_tags
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sources.csv_files import export_csv
from shelftag.sources.score_files import ScoreColumns, ScoreFiles, read_scores
from shelftag.sources.warehouse import read_table


def stack_features(
    spark: SparkSession,
    source: str,
    *,
    models: Sequence[str] = BASE_MODELS,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Build the meta-model's training table, with one score column per base model and the ground truth."""
    input_columns = stacker.get_input_columns(models)
    base_scores_df = stacker.filter_fully_scored(
        read_scores(spark, source, score_files, score_columns), models
    )
    examples_df = stacker.build_stacking_examples(
        base_scores_df, _read_reviewed_stores(spark, source), models
    )
    examples_df = examples_df.select("row_id", "label", "id", *input_columns, "truth")
    return examples_df.withColumnsRenamed(dict(zip(input_columns, models)))


def train_stacker(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    models: Sequence[str] = BASE_MODELS,
    epochs: int = EPOCHS,
    seed: int = HOLDOUT_SEED,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Train one meta-model per label, evaluate it on a holdout set and save all nine to ``output``."""
    output = output or new_scratch_path(spark, "stacker")
    base_scores_df = stacker.filter_fully_scored(
        read_scores(spark, source, score_files, score_columns), models
    )
    examples_df = _fit_and_save(
        base_scores_df,
        _read_reviewed_stores(spark, source),
        models,
        output,
        epochs,
        seed,
    )
    scored_df = Stacker.load(spark, output).with_logit(examples_df)
    scored_df = scored_df.selectExpr(
        "row_id", "label", "id", "truth", "split", f"{sigmoid('logit')} AS score"
    )
    return scored_df.selectExpr("*", f"{to_flags(['score'])[0]} AS pred")


def fit_stacker_to_convergence(
    spark: SparkSession,
    source: str,
    *,
    models: Sequence[str] = BASE_MODELS,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Fit each label's meta-model to convergence on all reviewed stores and return its weights."""
    base_scores_df = stacker.filter_fully_scored(
        read_scores(spark, source, score_files, score_columns), models
    )
    examples_df = stacker.build_stacking_examples(
        base_scores_df, _read_reviewed_stores(spark, source), models, store=True
    )
    return stacker.fit_to_convergence(examples_df, models)


def predict_with_stacker(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    models: Sequence[str] = BASE_MODELS,
    saved: str | None = None,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Tag every store scored by all base models, using the meta-models instead of voting.

    ``saved`` is an output path of :func:`train_stacker`. If omitted, the meta-models are fitted first and
    saved to ``output/stacker``. Predictions are written to ``output/predictions``.
    """
    output = output or new_scratch_path(spark, "stacked-tags")
    model_scores_df = read_scores(spark, source, score_files, score_columns)
    if saved:
        meta_models = Stacker.load(spark, saved)
        base_scores_df = stacker.filter_fully_scored(
            model_scores_df, meta_models.models
        )
    else:
        base_scores_df = checkpoint(
            stacker.filter_fully_scored(model_scores_df, models)
        )
        _fit_and_save(
            base_scores_df,
            _read_reviewed_stores(spark, source),
            models,
            f"{output}/stacker",
            EPOCHS,
            HOLDOUT_SEED,
        )
        meta_models = Stacker.load(spark, f"{output}/stacker")
    tagged_df = with_tags(meta_models.with_scores(base_scores_df))
    return export_csv(
        tagged_df.select("id", "n_scored", *SCORES, *PREDS), f"{output}/predictions"
    )


def _read_reviewed_stores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "reviewed_stores")


def _fit_and_save(
    base_scores_df: DataFrame,
    reviewed_df: DataFrame,
    models: Sequence[str],
    path: str,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Fit the meta-models, save them to ``path`` and return the examples with their ``split`` column."""
    examples_df = stacker.build_stacking_examples(
        base_scores_df, reviewed_df, models, store=True
    )
    examples_df = split_holdout(examples_df, "row_id", seed, group="label_no")
    stacker.fit_with_holdout(examples_df, models, epochs).save(
        reviewed_df.sparkSession, path
    )
    return examples_df
