"""Assertions that compare results ignoring row order. Values must match exactly, except for floating-point rounding."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.plain_sql import statement

TABLES = ("csv_lines", "json_lines", "ticks", "trades", "quotes", "job_status")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that ``actual`` matches the result of the reference SQL query ``query_name``."""
    assert_same_rows(actual, run_sql(statement(query_name), data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            first_mismatch = np.flatnonzero(
                ~_is_close(actual[column], expected[column])
            )[:1]
            assert (
                len(first_mismatch) == 0
            ), f"{column}: {actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _is_close(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        return np.array(
            [
                left == right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ]
        )
    both_null = actual.is_null().to_numpy() & expected.is_null().to_numpy()
    return both_null | np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
    )
