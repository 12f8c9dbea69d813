"""Compare job output with expected rows or with the job's SQL definition run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderloom.sql_definitions import definition

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(query: str, folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Run a query in DuckDB against the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection.execute(query)


def query_definition(name: str, folder: str | Path) -> list[dict]:
    """Run the named SQL definition and return its rows as dictionaries."""
    result = run_sql(definition(name), folder)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that the schema and rows match the result of ``query``."""
    result = run_sql(query, folder)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
    expected_schema = [(column[0], str(column[1])) for column in result.description]
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows_equal(actual, result.fetchall())


def assert_matches_definition(actual: DataFrame, name: str, folder: str | Path) -> None:
    """Assert that the schema and rows match the result of the named SQL definition."""
    assert_matches_sql(actual, definition(name), folder)


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
