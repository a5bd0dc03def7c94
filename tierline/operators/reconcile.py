"""Reconcile a batch against the active rows of its silver table, by count and by content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, max_by, when

from tierline.context import FAILED, SUCCESS
from tierline.functions.columns import columns, content, total
from tierline.operators.keys import sort_key
from tierline.operators.layers import active_rows


def count_match_status(expected: Column, actual: Column) -> Column:
    """Return ``SUCCESS`` where both counts are non-null and equal, otherwise ``FAILED``."""
    return when(expected == actual, SUCCESS).otherwise(FAILED)


def reconcile_counts(
    batch: DataFrame, silver: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compare the batch's distinct key count with the active row count, grouped by the key columns ``by``.

    The snapshot check counts all active rows; the incremental check counts only those whose key is in the batch.
    """
    per_key = _union_and_group_by_key(
        batch.select(*columns(keys)), silver, keys, keys
    ).agg(*_presence_aggregates())
    counts = per_key.groupBy(*columns(by)).agg(
        count_if("_in_batch").alias("batch_keys"),
        total("active_rows").alias("active_rows"),
        total(when(col("_in_batch"), col("active_rows"))).alias("matched_rows"),
    )
    return counts.withColumns(
        {
            "snapshot_status": count_match_status(
                col("batch_keys"), col("active_rows")
            ),
            "increment_status": count_match_status(
                col("batch_keys"), col("matched_rows")
            ),
        }
    )


def reconcile_content(
    snapshot: DataFrame,
    silver: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return keys that are missing from either side, have multiple active rows, or have mismatched payloads."""
    payload_struct = content(silver.schema, payload)
    from_batch = col("_from_batch")
    projected = snapshot.select(*columns(dict.fromkeys([*keys, *payload, *order_by])))
    per_key = _union_and_group_by_key(projected, silver, keys, [*keys, *payload]).agg(
        *_presence_aggregates(),
        max_by(payload_struct, when(from_batch, sort_key(order_by))).alias("_sent"),
        F.max(when(~from_batch, payload_struct)).alias("_held"),
    )
    finding = (
        when(col("active_rows") == 0, "MISSING_IN_SILVER")
        .when(~col("_in_batch"), "MISSING_IN_SOURCE")
        .when(col("active_rows") > 1, "DOUBLED")
        .when(col("_sent") != col("_held"), "DIFFERENT")
    )
    return per_key.select(
        *columns(keys), finding.alias("finding"), "active_rows"
    ).dropna(subset="finding")


def _union_and_group_by_key(
    batch: DataFrame,
    silver: DataFrame,
    keys: Sequence[str],
    silver_columns: Sequence[str],
) -> GroupedData:
    """Union the batch with the active silver rows and group by key, which takes a single shuffle."""
    active = active_rows(silver).select(
        *columns(silver_columns), lit(False).alias("_from_batch")
    )
    combined = batch.withColumn("_from_batch", lit(True)).unionByName(
        active, allowMissingColumns=True
    )
    return combined.groupBy(*columns(keys))


def _presence_aggregates() -> list[Column]:
    return [
        bool_or("_from_batch").alias("_in_batch"),
        count_if(~col("_from_batch")).alias("active_rows"),
    ]
