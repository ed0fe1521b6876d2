"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offerscope.sources.schemas import TABLE_SCHEMAS
from offerscope.sources.tables import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in deterministic order, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(result) == _column_types(
        expected
    ), f"{_column_types(result)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(sorted_rows(result), sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} != {expected.num_rows} rows"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[tuple]:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, 0 if value is None else value) for value in rounded]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
