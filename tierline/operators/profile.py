"""Profile source data with fixed-size sketches to avoid shuffling column values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tierline.functions.columns import column, to_comparable

# 2^14 HyperLogLog registers give a standard error below 1%, and exact counts at low cardinality.
_SKETCH_BITS = 14


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_no``, ``column_name``, ``row_count`` and ``null_count`` for each column, in a single pass."""
    return _aggregate_per_column(df, lambda value, data_type: [])


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``null_counts`` plus a ``distinct_estimate`` of each column's non-null values."""

    def estimate_distinct(value: Column, data_type: DataType) -> list[Column]:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hashed = when(value.isNotNull(), xxhash64(to_comparable(value, data_type)))
        return [
            hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "distinct_estimate"
            )
        ]

    return _aggregate_per_column(df, estimate_distinct)


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each column's values, including null, that occur in at least ``min_fraction`` of the rows.

    A frequent-items sketch produces a bounded candidate set with no false negatives. A second
    pass counts the candidates exactly and groups all other values into one bucket.
    """
    string_df = df.select(
        *[
            column(name).cast("string").alias(f"c{i}")
            for i, name in enumerate(column_names)
        ]
    )
    candidates = string_df.freqItems(
        string_df.columns, support=min_fraction / 2
    ).first()
    value_structs = []
    for name, alias, frequent_items in zip(column_names, string_df.columns, candidates):
        value = col(alias)
        is_candidate = value.isNull() | value.isin(
            [item for item in frequent_items if item is not None]
        )
        candidate_value = when(is_candidate, value).alias("key_value")
        value_structs.append(
            struct(
                lit(name).alias("column_name"),
                candidate_value,
                is_candidate.alias("_candidate"),
            )
        )
    counts = (
        string_df.select(inline(array(*value_structs)))
        .groupBy("column_name", "key_value", "_candidate")
        .count()
    )
    return (
        counts.withColumn(
            "total_rows", expr("sum(count) OVER (PARTITION BY column_name)")
        )
        .filter(col("_candidate") & (col("count") >= col("total_rows") * min_fraction))
        .select(
            "column_name",
            "key_value",
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _aggregate_per_column(
    df: DataFrame, extra_aggregates: Callable[[Column, DataType], list[Column]]
) -> DataFrame:
    """Return one summary row per column, selecting by position because a query result may have duplicate names."""
    positional_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    summaries = [
        struct(
            lit(position + 1).alias("column_no"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(f"c{position}")).alias("null_count"),
            *extra_aggregates(col(f"c{position}"), field.dataType),
        )
        for position, field in enumerate(df.schema)
    ]
    return positional_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
