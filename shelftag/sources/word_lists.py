"""Read word lists stored as UTF-8 text files with one term per line."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.sources.csv_files import as_path_list


def read_word_lists(
    spark: SparkSession, paths_by_kind: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read each raw line as a ``term``, labelled with its file's ``kind``. A missing file raises an error."""
    dfs = [
        spark.read.text(as_path_list(paths))
        .toDF("term")
        .withColumn("kind", F.lit(kind))
        for kind, paths in paths_by_kind.items()
    ]
    return functools.reduce(DataFrame.union, dfs)
