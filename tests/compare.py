"""Helpers to compare Spark results with DuckDB results, other DataFrames and Python rows."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def sample_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def rows_of(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to tuples in a deterministic order."""
    normalized = map(
        _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(normalized, key=lambda row: (_row_sort_key(row), repr(row)))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    expected_dtypes = [
        (column.name, column.dataType.simpleString()) for column in schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected.to_pylist())
    return expected.num_rows
