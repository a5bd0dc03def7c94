"""Query, validate and repair the SCD Type 2 history of a silver table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tierline.functions.columns import columns, exclude_names, total
from tierline.functions.hashing import fingerprint, business_key_hash
from tierline.functions.times import OPEN_END, instant
from tierline.operators.intervals import interval_join, merge_intervals
from tierline.operators.layers import business_columns, is_active
from tierline.operators.merges import update_where
from tierline.operators.timeline import Timelines, earlier, aggregate_following

START, END = "sv_start_stp", "sv_end_stp"


def as_of(silver: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``, including those later superseded or deleted."""
    return silver.filter(
        (col(START) <= instant(timestamp)) & (col(END) > instant(timestamp))
    )


def changed_keys(silver: DataFrame, keys: Sequence[str], since: datetime) -> DataFrame:
    """Return the distinct keys with a version that was opened or closed after ``since``."""
    return (
        silver.filter(col("sv_update_stp") > instant(since))
        .select(*columns(keys))
        .distinct()
    )


def point_in_time_lookup(
    facts: DataFrame, silver: DataFrame, keys: Sequence[str], at: str, value: str
) -> DataFrame:
    """Add ``sv_start_stp`` and the ``value`` column from the version valid at each fact's timestamp."""
    return interval_join(facts, silver, keys, at=at, start=START, end=END, value=value)


def compact(
    silver: DataFrame, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Merge adjacent or overlapping versions with the same key and payload into one interval."""
    return merge_intervals(silver, [*keys, *payload], START, END)


def roll_back_to(silver: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the table with all loads after ``timestamp`` reverted."""
    closed_later = (col(END) > instant(timestamp)) & (col(END) != instant(OPEN_END))
    reopen_values = {
        END: instant(OPEN_END),
        "sv_update_stp": col("sv_add_stp"),
        "sv_update_user_id": col("sv_add_user_id"),
        "sv_delt_flg": lit("N"),
        "sv_curr_vrsn_flg": lit("Y"),
    }
    return update_where(
        silver.filter(col(START) <= instant(timestamp)), closed_later, reopen_values
    )


def find_invalid_history_keys(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with multiple active rows, empty or overlapping intervals, or inconsistent flags."""
    is_non_empty = col(START) < col(END)
    stats_by_start = silver.groupBy(*columns(keys), START).agg(
        count("*").alias("_rows"),
        count_if(is_active()).alias("_active"),
        count_if(~_flags_match_interval()).alias("_bad"),
        count_if(is_non_empty).alias("_lasting"),
        F.max(when(is_non_empty, col(END))).alias("_end"),
    )
    with_neighbours = Timelines.of(silver, keys, START).with_running(
        stats_by_start,
        START,
        _reach=earlier("max", "_end"),
        _next_start=aggregate_following("min", when(col("_lasting") > 0, col(START))),
    )
    # Intervals that share a start always overlap; otherwise compare with the preceding and following intervals.
    has_overlap = (
        (col("_lasting") > 1)
        | (col("_reach") > col(START))
        | (col("_next_start") < col("_end"))
    )
    stats_by_key = with_neighbours.groupBy(*columns(keys)).agg(
        F.sum("_rows").alias("versions"),
        F.sum("_active").alias("active_rows"),
        F.sum(col("_rows") - col("_lasting")).alias("empty_intervals"),
        total(when(has_overlap, col("_lasting"))).alias("overlapping_rows"),
        F.sum("_bad").alias("bad_flags"),
    )
    return stats_by_key.filter(
        "active_rows > 1 OR empty_intervals + overlapping_rows + bad_flags > 0"
    )


def find_hash_mismatches(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the versions whose stored key hash or row hash differs from the recomputed value."""
    key_hash = business_key_hash(keys)
    row_hash = fingerprint(exclude_names(business_columns(silver), keys))
    hash_checks = silver.select(
        *columns(keys),
        START,
        key_hash.alias("expected_composite_hash"),
        row_hash.alias("expected_row_hash"),
        col("composite_hash").eqNullSafe(key_hash).alias("key_hash_ok"),
        col("row_hash").eqNullSafe(row_hash).alias("row_hash_ok"),
    )
    return hash_checks.filter("NOT (key_hash_ok AND row_hash_ok)")


def _flags_match_interval() -> Column:
    has_closed_flags = col("sv_delt_flg").isin("N", "Y") & (
        col("sv_curr_vrsn_flg") == "N"
    )
    return when(col(END) == instant(OPEN_END), is_active()).otherwise(
        has_closed_flags.eqNullSafe(True)
    )
