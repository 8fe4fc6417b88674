"""Helpers for comparing a job's output with its reference SQL query or with another result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainring.sources.tables import SCHEMAS, table_path
from chainring.sql import build_query


def run_named_query(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's named SQL queries against the tables in ``data_dir``."""
    return run_query(build_query(query_name), data_dir)


def run_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(query))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Tolerance is 1e-9 for doubles, 1e-6 for floats."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        _assert_values_equal(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows as dicts indexed by ``key``, which must be unique. Timestamps are returned in UTC."""
    records = df.toArrow().to_pylist()
    indexed = {
        tuple(record[name] for name in key) if len(key) > 1 else record[key[0]]: record
        for record in records
    }
    assert len(indexed) == len(records), f"{key} is not unique"
    return indexed


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in order_by or [name]])[name]
        .to_pylist()
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_values_equal(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_values_equal(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field, actual_values, expected_values in zip(
            actual.type, actual.flatten(), expected.flatten(), strict=True
        ):
            _assert_values_equal(actual_values, expected_values, f"{name}.{field.name}")
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(
            expected.cast(pa.int64())
        ), f"{name}: times differ"
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} instead of {expected.type}"
        actual_values, expected_values = (
            array.drop_null().to_numpy(zero_copy_only=False)
            for array in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            tolerance = 1e-9 if pa.types.is_float64(actual.type) else 1e-6
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
