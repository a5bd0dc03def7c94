"""Running aggregates and as-of joins over per-key time series, with skew handling for hot keys.

A window partitioned by key sorts each key's full history in one task, which is the cheapest plan
for all but a few hot keys. Hot keys are detected first and split into time slices at quantile
boundaries. One window runs within each slice, a second runs over the per-slice aggregates, and the
results are combined. For a hot key, a window partition therefore holds one slice, or one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tierline.frames import materialize
from tierline.functions.columns import column, columns, array_bisect_right, quote
from tierline.operators.keys import join_on_keys

# A key is hot if its row count exceeds both HOT_KEY_ROWS and the average rows per shuffle partition. The
# partition count in that average is capped at MAX_HOT_KEYS, which also bounds the number of hot keys.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 10_000
MAX_SLICES = 16_384

AggregateKind = Literal["min", "max", "sum"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over either the preceding or the following rows with the same key."""

    kind: AggregateKind
    value: Column | str
    looks_back: bool

    def aggregate(self, value: Column | str) -> Column:
        return {"min": F.min, "max": F.max, "sum": F.sum}[self.kind](value)

    def over(self, value: Column | str, window: WindowSpec, order_by: str) -> Column:
        """Aggregate over ``window``. Both directions use an expanding frame, which Spark evaluates in linear time."""
        ordered_window = window.orderBy(
            asc(order_by) if self.looks_back else desc(order_by)
        )
        running_agg = self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(running_agg, lit(0)) if self.kind == "sum" else running_agg

    def combine(self, within_slice_col: str, cross_slice_col: str) -> Column:
        """Merge the within-slice aggregate with the cross-slice aggregate, which may be null."""
        if self.kind == "sum":
            return col(within_slice_col) + coalesce(cross_slice_col, lit(0))
        return (least if self.kind == "min" else greatest)(
            within_slice_col, cross_slice_col
        )


def earlier(kind: AggregateKind, value: Column | str) -> RunningAggregate:
    """Define a min, max or sum of ``value`` over the key's strictly preceding rows."""
    return RunningAggregate(kind, value, looks_back=True)


def aggregate_following(kind: AggregateKind, value: Column | str) -> RunningAggregate:
    """Define a min, max or sum of ``value`` over the key's strictly following rows."""
    return RunningAggregate(kind, value, looks_back=False)


@dataclass(frozen=True)
class Timelines:
    """Time series partitioning: the key columns, a hot key predicate, and the slice boundaries for hot keys.

    ``is_hot`` and ``cuts`` are ``None`` if no key is hot. They affect only the query plan, not the result.
    """

    keys: Sequence[str]
    is_hot: Column | None = None
    cuts: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], *time_cols: str) -> Timelines:
        """Detect hot keys by row count and, if there are any, compute approximate quantiles of their ``time_cols``."""
        return cls.cut_for(_hot_keys(rows, keys), rows, keys, *time_cols)

    @classmethod
    def cut_for(
        cls,
        hot_key_counts: Mapping[int, int],
        rows: DataFrame,
        keys: Sequence[str],
        *time_cols: str,
    ) -> Timelines:
        """Compute slice boundaries for known hot keys. ``rows`` only needs to contain the rows for those keys."""
        if not hot_key_counts:
            return cls(keys)
        is_hot = _is_hot_key(hot_key_counts, keys)
        num_slices = min(8 * max(hot_key_counts.values()) // HOT_KEY_ROWS, MAX_SLICES)
        probabilities = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
        timestamps = rows.filter(is_hot).select(
            explode(array(*columns(time_cols))).alias("at")
        )
        quantiles = timestamps.selectExpr(
            f"percentile_approx(at, array({probabilities}), {8 * num_slices}) AS cuts"
        )
        # Serialize the boundaries to one string so that thousands of values need only one lit() call.
        [boundaries_csv] = quantiles.selectExpr(
            "array_join(CAST(cuts AS array<string>), ',')"
        ).first()
        boundaries = split(lit(boundaries_csv), ",").cast(
            quantiles.schema["cuts"].dataType.simpleString()
        )
        return cls(keys, is_hot, sort_array(boundaries))

    def slice_number(self, at: str) -> Column:
        """Return the slice index: the number of boundaries at or before ``at`` for a hot key, otherwise 0."""
        return when(
            self.is_hot, array_bisect_right(self.cuts, column(at), MAX_SLICES - 1)
        ).otherwise(0)

    def with_running(
        self, rows: DataFrame, at: str, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate. Over an empty frame, sum is 0 and min and max are null.

        ``rows`` must have one row per key and non-null time ``at``; group by both first.
        """
        if self.is_hot is None:
            return _add_window_aggregates(
                rows, Window.partitionBy(*columns(self.keys)), at, aggregates
            )

        sliced_df = rows.withColumns(
            {"_slice": self.slice_number(at), "_key": struct(*columns(self.keys))}
        )
        # Put the hash first because Spark sorts much faster by a number than by a struct.
        sliced_df = sliced_df.withColumn("_lead", xxhash64("_slice", "_key"))
        slice_keys = ["_lead", "_slice", "_key"]

        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        cross_slice_aggs = [
            agg.over(name, Window.partitionBy("_key"), "_slice").alias(
                f"_carried{name}"
            )
            for name, agg in aggregates.items()
        ]
        cross_slice_df = (
            sliced_df.filter(self.is_hot)
            .groupBy(*slice_keys)
            .agg(*slice_aggs)
            .select(*slice_keys, *cross_slice_aggs)
        )
        joined_df = _add_window_aggregates(
            sliced_df, Window.partitionBy(*slice_keys), at, aggregates
        ).join(cross_slice_df, slice_keys, "left")
        combined_aggs = [
            agg.combine(name, f"_carried{name}").alias(name)
            for name, agg in aggregates.items()
        ]
        return joined_df.select(*columns(rows.columns), *combined_aggs)


def as_of_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, value: str
) -> DataFrame:
    """Add to each fact the ``value`` of its key's latest version at or before the fact's time, or null if none.

    Both inputs have the columns ``keys`` and ``at``. Timestamp ties resolve to the greatest value; a
    null value expires the previous version. Null keys and timestamps never match. Instead of a range
    join, facts and versions are unioned and sorted by time, and the latest version is forward-filled.
    The facts are scanned twice, or three times if a key is hot, so pass only the required columns.
    """
    key_time_cols = columns([*keys, at])
    version_struct = struct(column(at).alias("at"), column(value).alias("value"))
    valid_versions = versions.dropna(subset=key_time_cols).select(
        *key_time_cols, version_struct.alias("_mark")
    )
    combined_df = facts.unionByName(valid_versions, allowMissingColumns=True)
    hot_key_counts = _hot_keys(combined_df, keys)

    def forward_fill(rows: DataFrame) -> DataFrame:
        latest_version = F.max("_mark").over(
            Window.partitionBy(*columns(keys)).orderBy(quote(at))
        )
        return (
            rows.withColumn(value, latest_version["value"])
            .filter("_mark IS NULL")
            .drop("_mark")
        )

    if not hot_key_counts:
        return forward_fill(combined_df)
    hot_rows = materialize(combined_df.filter(_is_hot_key(hot_key_counts, keys))).rows
    timelines = Timelines.cut_for(hot_key_counts, hot_rows, keys, at)
    # A hot key may have any number of facts per timestamp, so resolve each timestamp once and join back.
    hot_timestamps = hot_rows.groupBy(*key_time_cols).agg(F.max("_mark").alias("_mark"))
    resolved_df = timelines.with_running(
        hot_timestamps, at, _previous=earlier("max", "_mark")
    ).select(*key_time_cols, coalesce("_mark", "_previous")["value"].alias(value))
    hot_facts = hot_rows.filter(col("_mark").isNull()).drop("_mark")
    hot_result = join_on_keys(hot_facts, resolved_df, [*keys, at], "left")
    return forward_fill(combined_df.filter(~timelines.is_hot)).unionByName(hot_result)


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its row count."""
    observation = Observation()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.groupBy(xxhash64(*columns(keys)))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    top_keys = (
        key_counts.filter(f"count > {HOT_KEY_ROWS}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return {
        key_hash: count
        for key_hash, count in top_keys
        if count > observation.get["rows"] / min(num_partitions, MAX_HOT_KEYS)
    }


def _is_hot_key(hot_key_counts: Mapping[int, int], keys: Sequence[str]) -> Column:
    return expr(
        f"xxhash64({', '.join(columns(keys))}) IN ({', '.join(map(str, hot_key_counts))})"
    )


def _add_window_aggregates(
    rows: DataFrame,
    window: WindowSpec,
    at: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.over(agg.value, window, quote(at))
            for name, agg in aggregates.items()
        }
    )
