"""Helpers for comparing results against DuckDB queries and expected rows."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from heftbook.sources.schemas import FEEDS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run an in-process DuckDB query against the tables in an archive directory."""
    with duckdb.connect() as connection:
        for name in (*FEEDS, "feed_lines"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a result to sorted tuples, formatting timestamps as strings."""
    records = [record.values() for record in to_arrow_table(result).to_pylist()]
    return in_order(
        tuple(str(value) if isinstance(value, datetime) else value for value in row)
        for row in records
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats use a tolerance because summation order can vary."""
    assert to_sorted_tuples(actual) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in in_order(expected)
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual_table = _sort_table(to_arrow_table(actual))
    expected_table = _sort_table(to_arrow_table(expected))
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"the values of {name} differ"
