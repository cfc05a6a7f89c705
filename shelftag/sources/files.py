"""Helpers for directories, small files and Parquet outputs on any Hadoop file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Write option that creates a _SUCCESS marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Expected entries in an output directory: part files, partitions, Spark's commit files and nested outputs' markers.
_OUTPUT_NAME_PATTERN = re.compile(
    r"\.?part-\d{5}|\w+=|\.?_(?:SUCCESS|temporary|started|committed)|\.spark-staging|\..+\.shelftag"
)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def ensure_dir(spark: SparkSession, location: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def claim_output(spark: SparkSession, location: str) -> None:
    """Mark a location as a shelftag output, or raise if it is unsafe to overwrite, so a typo cannot destroy data.

    A non-empty location must already be claimed and contain only files written by Spark. The marker is a
    hidden file next to the directory, so it survives an interrupted write.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    path = file_system.makeQualified(path)
    marker_path = f"{path.getParent().toString()}/.{path.getName()}.shelftag"
    is_claimed = exists(spark, marker_path)
    unexpected = [
        name
        for name in list_names(spark, location)
        if not (is_claimed and _OUTPUT_NAME_PATTERN.match(name))
    ]
    if unexpected:
        raise FileExistsError(
            f"{location} holds {unexpected[0]}, which shelftag did not write, and is left as it is"
        )
    if not is_claimed:
        write_bytes_atomically(spark, marker_path, b"")


def overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Claim ``location`` and return a writer that overwrites its entire contents with ``df``."""
    claim_output(df.sparkSession, location)
    return df.write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )


def export_parquet(df: DataFrame, location: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so the optimizer has accurate size statistics."""
    overwrite_writer(df, location).options(**options).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not publish {location}")
