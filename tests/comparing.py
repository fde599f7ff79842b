"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _exact_match_key(value):
    """Return a key for exact comparison, with finite floats replaced by a placeholder."""
    if isinstance(value, (list, tuple)):
        return tuple(map(_exact_match_key, value))
    return (
        "number" if isinstance(value, float) and math.isfinite(value) else repr(value)
    )


def _extract_finite_floats(value) -> list[float]:
    if isinstance(value, (list, tuple)):
        return [number for item in value for number in _extract_finite_floats(item)]
    return [value] if isinstance(value, float) and math.isfinite(value) else []


def _sort_key(row):
    return repr(_exact_match_key(row)), [
        float(f"{number:.8g}") for number in _extract_finite_floats(row)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        rows_match = _exact_match_key(row) == _exact_match_key(expected_row) and all(
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            for a, b in zip(
                _extract_finite_floats(row), _extract_finite_floats(expected_row)
            )
        )
        assert rows_match, f"{row} is not {expected_row}"


def rows_of(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(rows_of(result.toArrow()), rows_of(expected))
