"""Read and write sorted shards, the storage layout of the tag table on a serving cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelftag.functions.draws import SEED, random_int
from shelftag.sources import files


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    sort_by: str,
    row_key: Sequence[str],
    seed: int = SEED,
) -> None:
    """Overwrite ``path`` with the rows distributed pseudo-randomly across shards, each sorted by ``sort_by``.

    Shard assignment depends only on the unique ``row_key``, so a frequent id does not cause skew. Each
    shard is written by multiple tasks, one contiguous range per task.
    """
    sort_columns = ("shard", sort_by, *row_key)
    shard = F.expr(random_int(n_shards, seed, "shard", *row_key)).cast("int")
    sorted_df = (
        df.withColumn("shard", shard)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    files.overwrite_writer(sorted_df, path).partitionBy("shard").option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows with their ``shard`` and their 1-based ``position`` within it."""
    sharded_schema = StructType([*schema, StructField("shard", IntegerType())])
    df = spark.read.schema(sharded_schema).parquet(path)
    df = df.selectExpr(
        "*",
        "CAST(regexp_extract(_metadata.file_name, 'part-([0-9]+)', 1) AS int) AS part",
        "_metadata.row_index AS row_index",
    )
    shard_window = Window.partitionBy("shard").orderBy("part")
    start = F.sum("count").over(shard_window) - F.col("count") + 1
    part_offsets = df.groupBy("shard", "part").count().withColumn("start", start)
    return df.join(part_offsets, ["shard", "part"]).selectExpr(
        *sharded_schema.names, "start + row_index AS position"
    )
