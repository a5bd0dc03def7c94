"""Merging, overlap counting and point-in-time lookups for half-open time intervals ``[start, end)``.

None of these compares a key's intervals pairwise, so the cost stays near-linear regardless of overlap.
Empty intervals are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tierline.frames import materialize
from tierline.functions.columns import column, columns
from tierline.operators.keys import join_on_keys, semi_join_on_keys
from tierline.operators.timeline import Timelines, as_of_join, earlier


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's adjacent or overlapping intervals. ``rows_merged`` counts the input rows in each result."""
    by_start = (
        df.filter(column(start) < column(end))
        .groupBy(*columns([*keys, start]))
        .agg(F.max(column(end)).alias(end), count("*").alias("rows_merged"))
    )
    timelines = Timelines.of(df, keys, start)
    with_max_end = timelines.with_running(
        by_start, start, _reach=earlier("max", column(end))
    )
    is_island_start = col("_reach").isNull() | (col("_reach") < column(start))
    with_island_start = with_max_end.withColumn(
        "_opening", when(is_island_start, column(start))
    )
    return (
        timelines.with_running(
            with_island_start, start, _last_opening=earlier("max", "_opening")
        )
        .groupBy(*columns(keys), coalesce("_opening", "_last_opening").alias(start))
        .agg(F.max(column(end)).alias(end), F.sum("rows_merged").alias("rows_merged"))
    )


def count_overlaps(
    df: DataFrame, keys: Sequence[str], start: str, end: str, output_col: str
) -> DataFrame:
    """Add a column counting the other intervals with the same key that overlap each interval.

    The count is the number that start before the interval ends, minus those that have ended by its start.
    """
    intervals = df.filter(column(start) < column(end))
    endpoints = array(
        struct(
            column(start).alias("_at"), lit(1).alias("_starts"), lit(0).alias("_ends")
        ),
        struct(
            column(end).alias("_at"), lit(0).alias("_starts"), lit(1).alias("_ends")
        ),
    )
    boundary_counts = (
        intervals.select(*columns(keys), inline(endpoints))
        .groupBy(*columns(keys), "_at")
        .agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
    )
    running_counts = Timelines.of(intervals, keys, start, end).with_running(
        boundary_counts,
        "_at",
        _started=earlier("sum", "_starts"),
        _ended=earlier("sum", "_ends"),
    )
    counts_at_end = running_counts.select(
        *columns(keys), col("_at").alias(end), "_started"
    )
    counts_at_start = running_counts.select(
        *columns(keys),
        col("_at").alias(start),
        (col("_ended") + col("_ends")).alias("_over"),
    )
    joined = join_on_keys(intervals, counts_at_end, [*keys, end], "inner")
    joined = join_on_keys(joined, counts_at_start, [*keys, start], "inner")
    return joined.select(
        *columns(df.columns), (col("_started") - col("_over") - 1).alias(output_col)
    )


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Add the ``start`` and ``value`` of the interval that matches each fact's key and contains its timestamp ``at``.

    If several intervals match, prefer the latest start, then the greatest value. Null keys and
    timestamps never match. The intervals are first flattened to the boundaries at which the best
    match changes, which turns the range join into an as-of join.
    """
    interval_struct = struct(
        column(start).alias("start"), column(value).alias("value")
    ).alias("_span")
    valid_intervals = intervals.filter(column(start) < column(end)).dropna(
        subset=list(keys)
    )
    change_points = _best_span_at_boundaries(
        valid_intervals.select(
            *columns(keys), interval_struct, column(end).alias("_end")
        ),
        keys,
    )
    joined = as_of_join(
        facts, change_points.withColumnRenamed("_at", at), keys, at, "_span"
    )
    return joined.withColumns(
        {start: col("_span.start"), value: col("_span.value")}
    ).drop("_span")


def _best_span_at_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top-ranked ``_span`` in effect from each boundary ``_at``, or null if no interval covers it.

    At a start, this is the top-ranked interval starting there. At an end there is usually none. A search
    is only needed where a longer interval is still open, so histories without overlaps skip it.
    """
    null_interval = lit(None).cast(intervals.schema["_span"].dataType)
    endpoints = array(
        struct(col("_span.start").alias("_at"), col("_span"), col("_end")),
        struct(col("_end").alias("_at"), null_interval.alias("_span"), col("_end")),
    )
    events = intervals.select(*columns(keys), inline(endpoints))
    by_boundary = events.groupBy(*columns(keys), "_at").agg(
        F.max("_span").alias("_span"), F.max("_end").alias("_end")
    )
    running_stats = Timelines.of(events, keys, "_at").with_running(
        by_boundary,
        "_at",
        _reach=earlier("max", "_end"),
        _edges_before=earlier("sum", lit(1)),
    )
    needs_lookup = col("_span").isNull() & (col("_reach") > col("_at"))
    boundaries, metrics = materialize(
        running_stats.withColumn("_place", col("_edges_before") + 1),
        gaps=count_if(needs_lookup),
    )
    change_points = boundaries.select(*columns(keys), "_at", "_span")
    if not metrics["gaps"]:
        return change_points
    lookup_points = boundaries.filter(needs_lookup).select(
        *columns(keys), "_at", "_place"
    )
    candidates = semi_join_on_keys(
        intervals, lookup_points.select(*columns(keys)).distinct(), keys
    )
    for time_col, position_col in (("_span.start", "_from"), ("_end", "_until")):
        positions = boundaries.select(
            *columns(keys), "_at", col("_place").alias(position_col)
        )
        candidates = join_on_keys(
            candidates.withColumn("_at", col(time_col)),
            positions,
            [*keys, "_at"],
            "inner",
        )
    return change_points.unionByName(
        materialize(
            _best_covering_span(
                lookup_points, candidates.filter("_until > _from + 1"), keys
            )
        ).rows
    )


def _best_covering_span(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the greatest ``_span`` with ``_from <= _place < _until`` for each point, using a segment tree.

    ``_place`` is a boundary's 1-based position within its key. An interval decomposes into at most two
    aligned blocks of positions per tree level, and a point lies in one block per level. Keeping only
    the top-ranked interval of each block reduces the lookup to an equi-join.
    """

    def explode_levels(size_expr: str) -> Column:
        return expr(f"explode(sequence(0, length(bin({size_expr})) - 1)) AS _level")

    blocks = (
        intervals.select("*", explode_levels("_until - _from"))
        .selectExpr(
            "*",
            "shiftright(_from - 1, _level) + 1 AS _first",
            "shiftright(_until, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        # Skip blocks whose sibling is also inside the interval, since their parent covers both.
        .selectExpr(
            "*",
            "explode(array(IF(_first & 1 = 1, _first, NULL), IF(_last & 1 = 0, _last, NULL))) AS _block",
        )
        .filter("_block IS NOT NULL")
        .groupBy(*columns(keys), "_level", "_block")
        .agg(F.max("_span").alias("_span"))
    )
    probes = points.select("*", explode_levels("_place")).withColumn(
        "_block", expr("shiftright(_place, _level)")
    )
    joined = join_on_keys(probes, blocks, [*keys, "_level", "_block"], "inner")
    return joined.groupBy(*columns(keys), "_at").agg(F.max("_span").alias("_span"))
