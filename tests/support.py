"""Helpers for comparing results regardless of row order and querying Parquet tables with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"found {row}, expected {expected_row} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the tables in ``data_dir``."""
    columns, expected = run_sql(sql, data_dir)
    assert sorted(df.columns) == sorted(columns)
    assert_rows(df.select(*columns), expected)


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _order(row: tuple) -> tuple:
    """Return a sort key with non-numeric values first, so that floating-point error does not reorder rows."""
    numeric_values = [value for value in row if isinstance(value, (int, float))]
    text_key = [
        "#" if isinstance(value, (int, float)) else repr(value) for value in row
    ]
    return text_key, [round(value, 7) for value in numeric_values]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
