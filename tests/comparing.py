"""Helpers for comparing results, ignoring row order and floating-point rounding differences."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanscope.plans import sql
from loanscope.schema import TABLE_TYPES


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(_normalize_value(row[name])) for name in sort_cols],
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def read_report(output_dir: Path, name: str, separator: str = ",") -> list[dict]:
    """Read the latest version of a CSV report and return its rows in file order."""
    rows = []
    for path in sorted(max((output_dir / name).iterdir()).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=separator)
    return rows


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
