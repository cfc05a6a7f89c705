"""Read base model scores from the warehouse or from CSV files with model-specific column names.

``score_files`` maps a model to its file or directory. ``score_columns`` maps a model to its nine score column names
in label order, optionally preceded by its id, name and store type column names. Both behave the same in all jobs.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelftag.labels import SCORES
from shelftag.schemas import IDENTITY_COLUMNS, SCORE_FILE, TABLES
from shelftag.sources.csv_files import read_csv_in_blocks
from shelftag.sources.warehouse import read_table

ScoreFiles = Mapping[str, str]
ScoreColumns = Mapping[str, Sequence[str]]


def read_scores(
    spark: SparkSession,
    source: str | None,
    score_files: ScoreFiles | None,
    score_columns: ScoreColumns | None,
) -> DataFrame:
    """Read ``score_files`` into the ``model_scores`` schema, or read that table from ``source`` if none are given.

    Each file is read with one task per block. A missing file or column raises an error.
    """
    if not score_files and not source:
        raise ValueError("Name a source or score files")
    if not score_files:
        return read_table(spark, source, "model_scores")
    columns = score_columns or {}
    dfs = (
        _read_score_file(spark, model, path, columns.get(model, SCORES))
        for model, path in score_files.items()
    )
    return functools.reduce(DataFrame.union, dfs)


def nullify_missing_values(scores: DataFrame) -> DataFrame:
    """Replace empty strings in the identity columns and NaN scores with null."""
    identity_exprs = {name: F.expr(f"nullif({name}, '')") for name in IDENTITY_COLUMNS}
    return scores.withColumns(
        identity_exprs | {name: F.expr(f"nanvl({name}, NULL)") for name in SCORES}
    )


def _read_score_file(
    spark: SparkSession, model: str, path: str, columns: Sequence[str]
) -> DataFrame:
    names = [*IDENTITY_COLUMNS, *columns] if len(columns) == len(SCORES) else columns
    if len(names) != len(SCORE_FILE):
        raise ValueError(
            f"Name nine or twelve columns for the model {model}, not {len(columns)}"
        )
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, SCORE_FILE)]
    )
    df = read_csv_in_blocks(spark, path, schema).toDF(*SCORE_FILE.names)
    return df.withColumn("model", F.lit(model)).select(TABLES["model_scores"].names)
