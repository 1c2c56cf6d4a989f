"""Comparing results with each other and with DuckDB, whatever their row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table of a data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Require equal columns and rows, allowing for rounding in floating-point values."""
    found = _to_sorted_table(found)
    expected = _to_sorted_table(expected)
    assert found.column_names == expected.column_names, (
        found.column_names,
        expected.column_names,
    )
    assert found.num_rows == expected.num_rows, (found.num_rows, expected.num_rows)
    for name in found.column_names:
        _assert_values_equal(found[name], expected[name], name)


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    flat = (field for field in table.schema if not pa.types.is_nested(field.type))
    exact_first = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in exact_first])


def _assert_values_equal(
    found: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    if pa.types.is_list(found.type):
        _assert_values_equal(
            *map(pc.list_value_length, (found, expected)), f"length of {name}"
        )
        _assert_values_equal(*map(pc.list_flatten, (found, expected)), name)
        return
    assert found.type == expected.type, (name, found.type, expected.type)
    np.testing.assert_array_equal(
        found.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_floating(found.type):
        np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-11, err_msg=name)
    else:
        np.testing.assert_array_equal(found.drop_null(), expected.drop_null(), name)
