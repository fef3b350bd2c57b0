"""Test helpers for comparing results regardless of row order and running SQL definitions in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meadowgrid.definitions import with_shared_views
from meadowgrid.sources.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a self-contained SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement that may reference the shared views and return its sorted rows."""
    return collect_sorted_rows(run_sql(with_shared_views(statement), data_dir))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_column, expected_column in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if not actual_column.equals(expected_column):
            for row_index, values in enumerate(
                zip(actual_column.to_pylist(), expected_column.to_pylist())
            ):
                assert _values_match(*values), (
                    name,
                    actual.slice(row_index, 1).to_pylist(),
                    values,
                )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
