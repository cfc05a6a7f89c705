"""Helpers for reading corpus tables and staging intermediate tables in the shared scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.scratch import new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.warehouse import CATALOG_PREFIX

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from a directory or ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{source}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def repartition_small_table(documents: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, unless it already has at least one input file per core."""
    has_few_files = (
        len(documents.inputFiles())
        < documents.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(documents) if has_few_files else documents


def fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def stage(df: DataFrame, prefix: str, **options: int) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size. It
    survives executor loss, so Spark can clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, True):
        df.write.options(
            **{"compression": "zstd", "parquet.block.size": 16 << 20}, **options
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a session config value. Affects all jobs that run while the context is active."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
