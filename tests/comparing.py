"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelgauge.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value):
        return value.timestamp() if isinstance(value, datetime) else value

    floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[i] is not None, normalize_value(row[i])) for i in floats_last
        ],
    )


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual_table = actual.drop(*ignore).toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    expected_table = expected_table.drop_columns(
        [name for name in ignore if name in expected_table.column_names]
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual_table.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual_table), _sort_rows(expected_table)
    ):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} is not {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as tuples, sorted with nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
