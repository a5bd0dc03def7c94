"""Helpers for building small test inputs and comparing results regardless of row order."""

from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb

from tierline.context import RunContext

CLOCK = datetime(2025, 1, 1)


def at(hours):
    """Return the timestamp ``hours`` after midnight on 2024-03-10, when many time zones start daylight saving."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def context(run_id="run_1", instant=CLOCK):
    return RunContext(run_id, user="tester", instant=instant, clock=lambda: instant)


def collect_row_counts(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return bag((df.select(*columns) if columns else df).collect())


def bag(rows):
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(df, expected_rows):
    actual = collect_row_counts(df)
    expected = bag(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "(unexpected, missing)"


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@cache
def tables_in(data_dir):
    """Return a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_duckdb(data_dir, query):
    """Run a DuckDB query and return the rows as dictionaries."""
    result = tables_in(data_dir).sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df, data_dir, query):
    expected = tables_in(data_dir).sql(query)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())
