"""Read and write UTF-8 CSV files with headers, round-tripping strings losslessly.

Quotes are escaped by doubling, backslashes are literal, and leading and trailing spaces are preserved.
Null is written as an empty field and '' as a pair of quotes. Arrays are serialized as JSON.
"""

import csv
import functools
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from shelftag.functions.wide import array_of, number_array
from shelftag.sizing import get_max_partition_bytes, estimate_size_bytes
from shelftag.sources import files
from shelftag.sources.csv_records import (
    LINE_SCAN_OPTIONS,
    Dialect,
    read_records,
    with_file_metadata,
)

log = logging.getLogger(__name__)

# Most readers cannot split a file with multiline fields, so every export is written in bounded shards.
ROWS_PER_FILE = 1_000_000

QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is set to something else. These are Unicode noncharacters.
_NULL_SENTINEL = chr(0xFFFF) + chr(0xFFFE)


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    quote_all: bool = False,
) -> int:
    """Overwrite the directory at ``path`` with CSV shards of ``df`` and return the row count.

    With ``quote_all`` every field is quoted, which makes null indistinguishable from ''.
    """
    observation = Observation()
    _write(
        df.observe(observation, F.expr("count(*) AS n_rows")),
        path,
        rows_per_file,
        quoteAll=quote_all,
    )
    log.info("Wrote %d rows to %s", observation.get["n_rows"], path)
    return observation.get["n_rows"]


def export_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``df`` as CSV and read it back to avoid recomputing it."""
    write_csv(df, path, rows_per_file)
    return read_export(df.sparkSession, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` with the given schema. Raises if the export is incomplete."""
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished export")
    return _cast_to_schema(
        _csv_reader(spark).schema(_string_schema(schema.names)).csv(path), schema
    )


def write_partitioned_csv(
    df: DataFrame, path: str, partition_col: str, expected_values: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with CSV output partitioned by ``partition_col``, in a single pass.

    Each partition is a ``<partition_col>=<value>`` directory. An expected value with no rows gets a header-only file.
    """
    observation = Observation()
    counts = F.array(
        *[F.count_if(F.col(partition_col) == value) for value in expected_values]
    )
    observed_df = df.observe(
        observation, counts.alias("counts"), F.expr("count(*) AS n_rows")
    )
    _write(observed_df, path, partition_by=[partition_col])
    row_counts = dict(zip(expected_values, observation.get["counts"]))
    log.info(
        "Wrote %d rows by %s to %s %s",
        observation.get["n_rows"],
        partition_col,
        path,
        row_counts or "",
    )
    for partition_dir in (
        f"{path}/{partition_col}={value}" for value in expected_values
    ):
        if not files.exists(df.sparkSession, partition_dir):
            _write(df.drop(partition_col).limit(0), partition_dir)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read the schema's columns by name from CSV files or directories of shards.

    Paths may differ in column order and have extra columns, but shards in one directory must share a header.
    A missing column raises an error. A value that cannot be cast to its type becomes null. A path with a file
    that is too large for one task is read by :func:`read_csv_in_blocks`, which returns the same rows.
    """

    def read_path(path: str) -> DataFrame:
        return (read_csv_in_blocks if _has_large_file(spark, path) else _read_by_name)(
            spark, path, schema
        )

    return functools.reduce(DataFrame.union, map(read_path, as_path_list(paths)))


def read_csv_in_blocks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns by name with one task per file block, even if there are multiline fields.

    Missing columns and malformed quoting raise eagerly. A record whose field count differs from its header's
    raises lazily, when the record is read.
    """
    dialect = Dialect(skips_spaces=False)
    records_df, headers = read_records(
        with_file_metadata(spark.read.options(**LINE_SCAN_OPTIONS).text(path)), dialect
    )
    column_indices, field_counts = resolve_column_indices(
        headers or {"": path}, schema.names, dialect
    )
    error_expr = "raise_error(concat(file_path, ' has another number of fields than its header in line ', line_no))"
    field_count_check = f"if(size(fields) = {number_array(field_counts, 'int')}[header_no], true, {error_expr})"

    def parse_field(index: int) -> Column:
        field = F.expr(f"get(fields, places[{index}])")
        trimmed = F.rtrim(field)
        unquoted = F.replace(
            F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & trimmed.endswith('"'), unquoted).when(
            field != "", field
        )

    # Wrap the split in a generator so it is evaluated once per record, not once per referenced field.
    fields = F.explode_outer(F.array(dialect.fields(F.col("record"))))
    split_df = records_df.select(
        "file_path",
        "line_no",
        "header_no",
        column_indices.alias("places"),
        fields.alias("fields"),
    )
    columns = [
        parse_field(index).alias(name) for index, name in enumerate(schema.names)
    ]
    return _cast_to_schema(split_df.filter(field_count_check).select(columns), schema)


def resolve_column_indices(
    headers: Mapping[str, str], names: Sequence[str], dialect: Dialect
) -> tuple[Column, list[int]]:
    """Return a Column with the 0-based indices of ``names`` in each record's header, and each header's field count."""
    index_arrays, field_counts = [], []
    for header, file_path in headers.items():
        header_columns = next(
            csv.reader([header], skipinitialspace=dialect.skips_spaces), []
        )
        if missing := [name for name in names if name not in header_columns]:
            raise ValueError(f"{file_path} lacks the columns {missing}")
        index_arrays.append(number_array(map(header_columns.index, names), "int"))
        field_counts.append(len(header_columns))
    return (
        F.expr(f"CAST({array_of(index_arrays)} AS array<array<int>>)[header_no]"),
        field_counts,
    )


def count_rows_per_shard(spark: SparkSession, path: str) -> DataFrame:
    """Return ``shard`` and ``n_rows`` for each file in a CSV directory, omitting files with no rows."""
    shards_df = (
        _csv_reader(spark).csv(path).select(F.col("_metadata.file_name").alias("shard"))
    )
    return shards_df.groupBy("shard").agg(F.count("*").alias("n_rows"))


def as_path_list(paths: str | Sequence[str]) -> list[str]:
    """Normalize a path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _write(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    partition_by: Sequence[str] = (),
    **options: bool,
) -> None:
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = df.withColumns({name: F.to_json(name) for name in array_columns})
    writer = files.overwrite_writer(serialized_df, path).options(
        **_CSV_OPTIONS, **options, maxRecordsPerFile=rows_per_file
    )
    writer.partitionBy(*partition_by).csv(path)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    files_df = spark.read.format("binaryFile").load(path)
    max_bytes = get_max_partition_bytes(spark)
    return (
        estimate_size_bytes(files_df) > max_bytes
        and not files_df.select("length").filter(F.col("length") > max_bytes).isEmpty()
    )


def _read_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = _csv_reader(spark)
    header = reader.csv(path).columns
    if any(name.endswith("\r") for name in header):
        header = reader.option("lineSep", "\r\n").csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    # Spark generates a name for an unnamed column, such as a row index, which then fails header validation.
    unnamed_indices = [
        index for index, name in enumerate(header) if name == f"_c{index}"
    ]
    if unnamed_indices:
        raw_header = (
            reader.option("header", False)
            .schema(_string_schema(header))
            .csv(path)
            .first()
        )
        for index in unnamed_indices:
            header[index] = (
                _NULL_SENTINEL if raw_header[index] is None else raw_header[index]
            )
    return _cast_to_schema(
        reader.option("header", True).schema(_string_schema(header)).csv(path), schema
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*[_cast_expr(field) for field in schema])


def _cast_expr(field: StructField) -> str:
    column = f"`{field.name.replace('`', '``')}`"
    type_name = field.dataType.simpleString()
    if isinstance(field.dataType, ArrayType):
        return f"from_json({column}, '{type_name}') AS {column}"
    if isinstance(field.dataType, IntegralType):
        # Spreadsheets write integers as 1.0 when the column has missing values.
        fallback_cast = (
            rf"try_cast(regexp_replace({column}, r'\.0*\z', '') AS {type_name})"
        )
        return (
            f"coalesce(try_cast({column} AS {type_name}), {fallback_cast}) AS {column}"
        )
    return f"try_cast({column} AS {type_name}) AS {column}"
