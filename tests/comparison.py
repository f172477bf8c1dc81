"""Compare query results with DuckDB results or with expected rows computed in plain Python."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from milkshed.sources.schemas import SCHEMAS


def run_duckdb_query(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def records(result) -> list[dict]:
    """Convert a Spark DataFrame or an Arrow table to a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_tuples(result) -> list[tuple]:
    if isinstance(result, list):
        return [tuple(row) for row in result]
    return [tuple(row.values()) for row in records(result)]


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Floats must agree within ``tolerance``, either absolute or relative.
    """
    if isinstance(expected, pa.Table):
        actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
        assert _get_column_types(actual) == _get_column_types(expected), (
            _get_column_types(actual),
            _get_column_types(expected),
        )
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple):
    """Sort by exact values first, so rounding errors cannot reorder rows with distinct keys."""
    exact_values = [
        repr(None if isinstance(value, float | list) else value) for value in row
    ]
    return exact_values, [
        float(f"{value:.6g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
