"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples. Instants are timezone-aware regardless of the system time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_part_files(directory: Path) -> list[dict]:
    """Read rows from Parquet or CSV part files in file order, without using Spark."""
    rows = []
    for part_file in sorted(directory.glob("part-*")):
        if part_file.suffix == ".parquet":
            rows += pq.read_table(part_file).to_pylist()
        else:
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
    return rows


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], in_order: bool = False
) -> None:
    """Assert that a DataFrame has exactly the expected rows, within floating-point tolerance."""
    _assert_rows_equal(as_tuples(actual), [tuple(row) for row in expected], in_order)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, in_order: bool = False
) -> None:
    """Assert that a DataFrame matches the column names, types and rows of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_rows_equal(as_tuples(actual), as_tuples(expected), in_order)


def _assert_rows_equal(
    actual: list[tuple], expected: list[tuple], in_order: bool
) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        rows_match = len(left) == len(right) and all(map(_is_close, left, right))
        assert rows_match, f"{left} instead of {right}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall clock"
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        "" if isinstance(value, float) else repr(value is None) + str(value)
        for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
