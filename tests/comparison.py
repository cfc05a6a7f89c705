"""Helpers to compare a job's result with its reference SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelftag.schemas import TABLES

TOLERANCE = 1e-9


def query_duckdb(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the tables in a warehouse directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(source) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that the result has the same columns and rows as the query, ignoring row order."""
    columns, expected = query_duckdb(source, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} is not {tuple(expected_row)}"


def _sort_key(row) -> tuple[str, str]:
    cells = [
        cell
        for value in row
        for cell in (value if isinstance(value, list) else [value])
    ]
    non_floats = [cell for cell in cells if not isinstance(cell, float)]
    return repr(non_floats), repr(
        [round(cell, 6) for cell in cells if isinstance(cell, float)]
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(got) is type(wanted) and got == wanted
