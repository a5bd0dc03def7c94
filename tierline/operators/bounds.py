"""Filters based on a column's minimum and maximum values.

The bounds are collected first and applied as literals. Spark merges two subqueries over the same
table into one, which prevents it from using them to skip files and row groups.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor
from pyspark.sql.types import IntegralType

from tierline.functions.columns import column
from tierline.functions.times import typed_literal

_NUM_RANGE_BUCKETS = 64


def get_earliest_snapshot(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the rows with the minimum value of ``snapshot_col``."""
    return df.filter(column(snapshot_col) == _min_max_literals(df, snapshot_col)[0])


def get_latest_snapshot(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the rows with the maximum value of ``snapshot_col``."""
    return df.filter(column(snapshot_col) == _min_max_literals(df, snapshot_col)[1])


def filter_by_key_range(df: DataFrame, other_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows that could match ``other_df`` on ``key_col``: those within its key range or with a null key.

    Sparse integer keys are bucketed into ranges so that large gaps are skipped too. A single old
    outlier then adds only its own bucket's range to the scan.
    """
    key = column(key_col)
    data_type = other_df.schema[key_col].dataType
    min_key, max_key, key_count = other_df.agg(
        F.min(key), F.max(key), count(key)
    ).first()
    key_ranges = [(min_key, max_key)]
    if (
        isinstance(data_type, IntegralType)
        and key_count
        and max_key - min_key > 4 * key_count
    ):
        bucket = floor(
            (key.cast("double") - min_key)
            / ((max_key - min_key + 1) / _NUM_RANGE_BUCKETS)
        )
        key_ranges = [
            bounds
            for _, *bounds in other_df.groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        ]
    predicates = (
        key.between(typed_literal(low, data_type), typed_literal(high, data_type))
        for low, high in key_ranges
    )
    return df.filter(reduce(or_, predicates) | key.isNull())


def _min_max_literals(df: DataFrame, col_name: str) -> list[Column]:
    bounds_df = df.agg(F.min(column(col_name)), F.max(column(col_name)))
    return [
        typed_literal(value, bounds_df.schema[0].dataType)
        for value in bounds_df.first()
    ]
