"""Helpers for comparing tables regardless of row order."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from ledgerloom.plain_sql import load_sql


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
            )
        return connection.sql(query).to_arrow_table()


def select(data_dir, query):
    """Return the rows of a query that may reference ``facts``, ``purchases``, ``snapshots`` and other shared CTEs."""
    return run_sql(data_dir, f"WITH {load_sql('landed')} {query}").to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_same_tables(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def _column_types(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row):
    def value_key(value):
        if value is None:
            return (0, 0)
        return (1, value.timestamp() if isinstance(value, datetime) else value)

    return [value_key(value) for value in row if not isinstance(value, dict)]
