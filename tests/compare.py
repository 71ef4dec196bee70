"""Helpers for comparing a job's output with its reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalstate.sources.dataset import TABLES


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a query against the dataset's tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual_table = _to_sorted_table(actual)
    expected_table = _to_sorted_table(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name in expected_table.schema.names:
        if pa.types.is_floating(expected_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(
                expected_table[name]
            ), _describe_first_difference(actual_table, expected_table, name)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"got {row}, expected {expected_row}"
        for row, expected_row in pairs
        if row[column] != expected_row[column]
    )
