"""Helpers for comparing a DataFrame with the result of a DuckDB query over a dataset."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripledger.queries import expected
from tripledger.schema import FEEDS
from tripledger.sources.dataset import ARCHIVE_TABLE, table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in (*(feed.raw_table for feed in FEEDS), ARCHIVE_TABLE):
        path = Path(table_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` and return its rows. The query may use the shared CTEs and SQL snippets."""
    with connect(data_dir) as connection:
        return connection.sql(expected.with_shared_ctes(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match. Only doubles are compared with tolerance."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        expected_dtypes = list(
            zip(
                result.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        expected_rows = result.fetchall()
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(map(tuple, actual_df.collect()), key=non_float_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=non_float_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
