"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_rows(rows: list[tuple], float_mask: list[bool]) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error can't change the row order."""
    exact_indices = [index for index, is_float in enumerate(float_mask) if not is_float]
    float_indices = [index for index, is_float in enumerate(float_mask) if is_float]

    def sort_key(row: tuple) -> tuple:
        rounded_floats = [
            -math.inf if row[index] is None else float(f"{row[index]:.9g}")
            for index in float_indices
        ]
        return [repr(row[index]) for index in exact_indices], rounded_floats

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    actual = _sort_rows(collect_rows(df), float_mask)
    expected = _sort_rows(expected, float_mask)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    result = connection.sql(query)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype in zip(result.columns, result.types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, result.fetchall())


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
