"""Helpers for comparing job output with independently computed expected rows."""

import math
import re
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_table_scans(table: str, plan: str) -> list[str]:
    """Return the query plan sections that scan the given input or stored table."""
    return [
        section
        for section in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}(/load=|\.parquet)", section)
    ]


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles are compared with a tolerance."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else map(tuple, result),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of running `sql` in DuckDB."""
    connection = connect_duckdb(data_dir)
    columns = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(duckdb_type, duckdb_type.lower()))
        for name, duckdb_type, *_ in columns
    ]
    assert_rows_equal(df, connection.execute(sql).fetchall())


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by the non-float values, using floats only to break ties."""
    exact_values = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(exact_values), repr(row)
