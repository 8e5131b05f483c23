"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run `sql` with in-process DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list, tolerance=1e-9
) -> None:
    """Assert that schemas and rows match, including duplicates. If `expected` is a list of tuples, compare rows only."""
    actual = _to_arrow(actual)
    if not isinstance(expected, list):
        expected = _to_arrow(expected)
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        expected = _to_tuples(expected)
    actual_rows = sorted(_to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + math.pi:.7f}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
