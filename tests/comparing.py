"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and comparing floats to nine digits."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [_get_field_signature(field) for field in actual.schema] == [
        _get_field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        _assert_same_values(
            name, actual_col.combine_chunks(), expected_col.combine_chunks()
        )


def _get_field_signature(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    actual, expected = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)
