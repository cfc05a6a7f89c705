"""Helpers to read an inbox, run a streaming query and upsert its results into a keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from shelftag.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000
# Spark ignores files much older than the newest one it has seen. Raise the limit so late files are never skipped.
_MAX_FILE_AGE = "36500d"


def create_inbox_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a stream reader that processes each file in a directory exactly once."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def run_stream(writer: DataStreamWriter, output: str, every: str | None) -> None:
    """Run the query until all available files are processed or, if ``every`` is set, until it is stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregated_df: DataFrame, key: str, output: str, every: str | None
) -> DataFrame:
    """Upsert the changed aggregates after each micro-batch and return the stored table.

    Rows are versioned by batch id, so replaying a batch after a restart is idempotent.
    """
    schema = StructType([*aggregated_df.schema, StructField("batch_no", LongType())])
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output}/table", schema, key, ["batch_no"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")))

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        every,
    )
    return table.read().drop("batch_no")
