"""Jobs that profile the base models' score files before they are used in ensemble voting.

Every job reads ``score_files``, if provided, instead of the ``model_scores`` table; see ``load_score_files``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftag.operators import profiling
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sources.csv_files import write_partitioned_csv
from shelftag.sources.score_files import ScoreColumns, ScoreFiles, read_scores
from shelftag.sources.warehouse import read_table

HYPERMARKET = "大卖场"


def profile_score_columns(
    spark: SparkSession,
    source: str | None = None,
    output: str | None = None,
    *,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Compute exact statistics for each model's nine score columns and write them partitioned by model."""
    profile = checkpoint(
        profiling.score_profile(read_scores(spark, source, score_files, score_columns))
    )
    write_partitioned_csv(
        profile, output or new_scratch_path(spark, "profiles"), "model"
    )
    return profile


def approx_profile_scores(
    spark: SparkSession,
    source: str | None = None,
    *,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Profile very large score files in one pass, with approximate distinct counts and quartiles."""
    return profiling.sketched_score_profile(
        read_scores(spark, source, score_files, score_columns)
    )


def profile_score_histograms(
    spark: SparkSession,
    source: str | None = None,
    *,
    bins: int = 50,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Compute a score histogram for each model and label."""
    return profiling.score_histograms(
        read_scores(spark, source, score_files, score_columns), bins
    )


def profile_score_correlations(
    spark: SparkSession,
    source: str | None = None,
    *,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Compute pairwise correlations between each model's nine score columns."""
    return profiling.score_correlations(
        read_scores(spark, source, score_files, score_columns)
    )


def profile_text_columns(
    spark: SparkSession,
    source: str | None = None,
    *,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Profile the id, name and store type columns of each model's score file."""
    return profiling.text_profile(
        read_scores(spark, source, score_files, score_columns)
    )


def profile_top_values(
    spark: SparkSession,
    source: str | None = None,
    *,
    limit: int = 10,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Return the most frequent ids, names and store types in each model's score file."""
    return profiling.top_values(
        read_scores(spark, source, score_files, score_columns), limit
    )


def inspect_store_type(
    spark: SparkSession,
    source: str,
    *,
    pattern: str = HYPERMARKET,
    column: str = "storetype",
    limit: int = 10,
    score_files: ScoreFiles | None = None,
    score_columns: ScoreColumns | None = None,
) -> DataFrame:
    """Return the stores matching a pattern in each model's scores and the review sheet, for comparison."""
    tables = read_scores(spark, source, score_files, score_columns), read_table(
        spark, source, "reviewed_stores"
    )
    return profiling.find_matching_entries(*tables, column, pattern, limit)
