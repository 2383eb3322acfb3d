"""Test helpers for comparing results against DuckDB and inspecting query plans and output files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "FLOAT[]": "array<float>",
    "INTEGER[]": "array<int>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        dtypes = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower().replace(" ", ""))
            for dtype in result.types
        )
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, float_tolerance: float = 1e-6
) -> None:
    """Assert that column names, types, order and rows match the DuckDB result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows, float_tolerance)


def assert_same_rows(
    actual_df: DataFrame, expected_rows: list[tuple], float_tolerance: float = 1e-6
) -> None:
    """Assert that the rows match in any order.

    Doubles use a tight tolerance that allows for summation order; floats use `float_tolerance`.
    """
    dtypes = [dtype for _, dtype in actual_df.dtypes]
    sort_indices = sorted(
        range(len(dtypes)), key=lambda i: "float" in dtypes[i] or "double" in dtypes[i]
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in sort_indices]

    actual_rows = actual_df.collect()
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        for i, dtype in enumerate(dtypes):
            tolerance = float_tolerance if "float" in dtype else 1e-9
            assert _is_close(
                row[i], expected_row[i], tolerance
            ), f"{actual_df.columns[i]} should be {expected_row[i]!r} in {row}"


def plan_of(table: DataFrame) -> str:
    """Return the `explain("formatted")` plan without redirecting stdout, which is not thread-safe."""
    return table.sparkSession._jvm.PythonSQLUtils.explainString(
        table._jdf.queryExecution(), "formatted"
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return both_floats and math.isclose(
        actual, expected, rel_tol=1e-12, abs_tol=tolerance
    )
