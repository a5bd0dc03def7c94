"""A salted join that prevents skewed keys from causing straggler tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierline.functions.columns import column, columns

LEAST_ROWS_PER_SALT = 200_000
MAX_SKEWED_KEYS = 10_000


def salted_join(
    left: DataFrame, right: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames of at most ``max_rows`` rows each. For a left join, keys must be unique in ``right``.

    Rows with a skewed key are split into salt buckets on the skewed side and replicated on the other. The target
    bucket size is at least ``max_rows / MAX_SKEWED_KEYS``, which bounds the number of skewed keys to broadcast.
    """
    rows_per_salt = max(LEAST_ROWS_PER_SALT, max_rows / MAX_SKEWED_KEYS)
    if max_rows <= rows_per_salt:
        return left.join(right, key, how)
    all_keys = left.select(column(key), lit(True).alias("_is_left")).union(
        right.select(column(key), lit(False))
    )
    counts = {"_left": count_if("_is_left"), "_right": count_if(~col("_is_left"))}
    salt_counts = all_keys.groupBy(column(key)).agg(
        *[ceil(count / rows_per_salt).alias(name) for name, count in counts.items()]
    )
    skewed_keys = broadcast(salt_counts.filter(greatest(*counts) > 1))

    def add_salt_columns(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_salts, num_other_salts = (
            greatest(name, lit(1)) for name in (salt_col, other_salt_col)
        )
        salted_df = df.join(skewed_keys, key, "left").withColumn(
            salt_col, pmod(xxhash64(*columns(df.columns)), num_salts)
        )
        return salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), num_other_salts - 1))
        )

    return (
        add_salt_columns(left, "_left", "_right")
        .join(add_salt_columns(right, "_right", "_left"), [key, *counts], how)
        .drop(*counts)
    )
