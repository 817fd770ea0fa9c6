"""Helpers for comparing Spark and DuckDB results on the same input tables."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

from flybyte.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, tolerance: float = 1e-12
) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir), tolerance)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by `tolerance`."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return str(data_type).partition("[")[0].removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted(
            table.columns, key=lambda column: pa.types.is_floating(column.type)
        )
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [repr(value) for value in row])


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, Sequence):
        pairs = zip(actual, expected, strict=True)
        return all(_is_close(left, right, tolerance) for left, right in pairs)
    return actual == expected
