"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from wardcast.sources.inputs import SCHEMAS


def connect(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {table} as select * from '{files}'")
    return connection


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a 1e-9 tolerance for floats."""

    def sort_rows(rows):
        def sort_key(row):
            non_float_key = repr(
                [value for value in row if not isinstance(value, float)]
            )
            return non_float_key, [value for value in row if isinstance(value, float)]

        return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: pa.Table, connection, query: str):
    expected = connection.sql(query)
    assert result.column_names == list(expected.columns), (
        result.column_names,
        expected.columns,
    )
    assert_same_rows(table_to_rows(result), expected.fetchall())
