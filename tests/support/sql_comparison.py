"""Helpers to run DuckDB SQL against a data directory and compare tables ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def sort_key(row: dict) -> list[tuple]:
        rounded = [
            None if row[name] is None else float(f"{row[name]:.7g}")
            for name in float_columns
        ]
        return [
            (value is None, value)
            for value in (*[row[name] for name in exact_columns], *rounded)
        ]

    for row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
        strict=True,
    ):
        diff = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not diff, f"(got, wanted) {diff} in {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=_TOLERANCE, abs_tol=_TOLERANCE)
    return actual == expected
