"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillbook.plans import sql
from tillbook.sources.schemas import RAW_TABLES


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for the named query or step in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def _lists_to_tuples(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of Python values, with timestamps normalised to UTC, sorted nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        [_lists_to_tuples(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    )
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_row_strings(result: DataFrame, *columns: str) -> list[str]:
    """Collect sorted rows as space-separated strings, which makes the scale of decimals visible."""
    return [" ".join(map(str, row)) for row in collect_sorted_rows(result, *columns)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows are equal, ignoring row order and allowing a small float tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    has_floats = any(pa.types.is_floating(field.type) for field in actual.schema)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        if has_floats:
            expected_row = tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
