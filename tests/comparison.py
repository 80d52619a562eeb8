"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import csv
import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tenantlens.sources import schemas
from tenantlens.sources.outputs import OutputFolder


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return _sorted_rows(df.toArrow())


def query_sorted_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same format as ``collect_sorted_rows``."""
    with connect(data_dir) as connection:
        return _sorted_rows(connection.sql(sql).to_arrow_table())


def read_exported_rows(out: OutputFolder, name: str) -> list[dict]:
    """Read the rows of a CSV or JSON export in file order, without using Spark."""
    rows = []
    for part in sorted(Path(out.location(name)).glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            if name.endswith(".json"):
                rows += map(json.loads, file)
            else:
                separator = ";" if ";" in file.readline() else ","
                file.seek(0)
                rows += csv.DictReader(file, delimiter=separator)
    return rows


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names and rows match the DuckDB query, within floating-point tolerance."""
    with connect(data_dir) as connection:
        table = connection.sql(sql).to_arrow_table()
    assert df.columns == table.column_names
    assert_same_rows(collect_sorted_rows(df), _sorted_rows(table))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert all(len(row) == len(df.columns) for row in expected), df.columns
    assert_same_rows(collect_sorted_rows(df), sorted(expected, key=_row_sort_key))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows match, reporting the first mismatch."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sorted_rows(table) -> list[tuple]:
    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> list[tuple]:
    """Build a sort key of exact values, then rounded floats, to tolerate floating-point error."""
    normalized = [
        value.normalize() if isinstance(value, Decimal) else value for value in row
    ]
    exact = [
        (value is not None, value)
        for value in normalized
        if not isinstance(value, float | list)
    ]
    return [
        repr(exact),
        [float(f"{value:.6g}") for value in row if isinstance(value, float)],
    ]


def _strip_timezone(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
