"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "i94_records",
    "label_lines",
    "revised_label_lines",
    "city_demographics",
    "airport_codes",
    "demographic_file_lines",
    "airport_file_lines",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so the optimizer would wrongly assume there are no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, expected_rows)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates. NaN equals NaN; floats have a 1e-9 tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def data_files(folder: str | Path) -> set[Path]:
    """Return the Parquet files under ``folder``. Each write uses new names, so an unchanged path was not rewritten."""
    return set(Path(folder).rglob("part-*.parquet"))


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
