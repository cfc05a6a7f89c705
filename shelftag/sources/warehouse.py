"""Read warehouse tables by name.

A *source* is either ``catalog:<database>``, a database in the session's catalog such as a Hive
metastore, or a directory containing one ``<table>.parquet`` per table.
"""

import functools
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from shelftag.schemas import TABLES

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing column raises an error."""
    schema = TABLES[name]
    if source.startswith(CATALOG_PREFIX):
        table = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
        return table.select(
            [table[field.name].cast(field.dataType) for field in schema]
        )
    path = f"{source}/{name}.parquet"
    _require_columns(spark, path, name)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, source, name) for name in names]


def run_sql(spark: SparkSession, source: str, sql: str) -> DataFrame:
    """Run a Spark SQL query that references warehouse tables in braces, as in ``FROM {stores}``."""
    table_names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    return spark.sql(
        sql, **{name: read_table(spark, source, name) for name in table_names}
    )


@functools.lru_cache(maxsize=256)
def _require_columns(spark: SparkSession, path: str, name: str) -> None:
    """Check a Parquet footer for missing columns once per table, since an explicit schema would read them as null."""
    missing = set(TABLES[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
