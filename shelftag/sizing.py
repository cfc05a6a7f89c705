"""Size checks for choosing between a small-table fast path and the general plan."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Below this many stored bytes per core, a scan tends to have fewer tasks than there are cores.
BYTES_PER_CORE = 4 << 20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds ``max_rows``. Never truncates."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large and streaming inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= num_cores * BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)
