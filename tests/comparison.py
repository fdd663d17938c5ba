"""Helpers for comparing job output with reference SQL run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.statements import load_statements

STATEMENTS = load_statements()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def run_statement(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements by name and return its rows as dicts."""
    return run_sql(data_dir, STATEMENTS[name]).to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert the rows are equal as multisets, tolerating float error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that a DataFrame and an Arrow table have the same columns, types and rows."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table):
    return zip(*[column.to_pylist() for column in table.columns])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
