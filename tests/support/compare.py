"""Helpers for comparing Spark results with expected rows."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from pageweave.sources.dataset import SCHEMAS


def _plain(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_tuples(table):
    return list(zip(*[map(_plain, column.to_pylist()) for column in table.columns]))


def rows(df):
    """Collect a DataFrame into a Counter of row tuples, ignoring order but counting duplicates."""
    return Counter(_to_tuples(df.toArrow()))


def assert_rows(df, expected):
    """Assert that a DataFrame's rows equal the expected tuples, ignoring order."""
    assert rows(df) == Counter(tuple(map(_plain, row)) for row in expected)


def collect_by_key(df):
    """Collect a DataFrame into a dict from its first column, which must be unique, to the rest."""
    records = _to_tuples(df.toArrow())
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in records}
    assert len(mapping) == len(records)
    return mapping


def _run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, folder):
    """Run a DuckDB query against a dataset folder and return its rows."""
    return _to_tuples(_run_sql(sql, folder))


def assert_close_rows(df, expected):
    """Like `assert_rows`, but value types must match and floats are compared with a tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(_to_tuples(df.toArrow()), key=non_float_key)
    expected_rows = sorted(
        (tuple(map(_plain, row)) for row in expected), key=non_float_key
    )
    assert list(map(non_float_key, actual_rows)) == list(
        map(non_float_key, expected_rows)
    )
    assert actual_rows == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]


def assert_matches_sql(df, sql, folder):
    """Assert that a DataFrame's columns and rows match a DuckDB query; return the row count."""
    expected = _run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_close_rows(df, _to_tuples(expected))
    return expected.num_rows


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
