"""Operational reports over the ledger."""

from __future__ import annotations

import string
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    trunc,
    when,
)

from tierline.context import FAILED
from tierline.functions.columns import total
from tierline.functions.text import isin_ignore_case, parse_unsigned_bigint
from tierline.functions.times import instant, seconds_between
from tierline.ledger.audit import has_failed, has_succeeded, get_job_names
from tierline.operators.graphs import shortest_path_lengths
from tierline.operators.intervals import count_overlaps
from tierline.operators.keys import join_on_keys
from tierline.operators.timeline import Timelines, aggregate_following

QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def with_numeric_job_id(runs: DataFrame) -> DataFrame:
    """Parse ``job_id``, which runs store as a string, as a bigint. Invalid values become null."""
    return runs.withColumn("job_id", parse_unsigned_bigint(trim("job_id")))


def find_unfinished_mappings(
    runs: DataFrame, loads: DataFrame, mappings: DataFrame
) -> DataFrame:
    """For each scheduled run, return its job's active mappings that no attempt has loaded successfully."""
    scheduled_runs = (
        with_numeric_job_id(runs).select("run_id", "job_id").dropna().distinct()
    )
    active_mappings = mappings.filter("active_flag").select(
        "job_id", col("id").alias("mapping_id"), "target_table"
    )
    attempts = loads.groupBy("run_id", col("mtdt_id").alias("mapping_id")).agg(
        bool_or(has_succeeded()).alias("done"), bool_or(has_failed()).alias("failed")
    )
    expected_loads = scheduled_runs.join(active_mappings, "job_id").join(
        attempts, ["run_id", "mapping_id"], "left"
    )
    reason = when(col("failed"), FAILED).otherwise("NOT_RUN").alias("reason")
    return expected_loads.filter("done IS NOT TRUE").select(
        "run_id", "job_id", "mapping_id", "target_table", reason
    )


def monthly_job_summary(
    runs: DataFrame, loads: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Summarize runs, failures, volume and mean duration by job and month. Duplicate load rows count once."""
    per_run = (
        loads.distinct()
        .groupBy("audit_id")
        .agg(bool_or(has_failed()).alias("load_failed"), *_volume_aggregates())
    )
    summary = (
        with_numeric_job_id(runs)
        .join(per_run, "audit_id", "left")
        .groupBy(
            "job_id", trunc(col("start_ts").cast("date"), "month").alias("run_month")
        )
        .agg(
            count("*").alias("runs"),
            count_if(has_failed() | col("load_failed")).alias("failed_runs"),
            count_if(col("end_ts").isNull()).alias("unfinished_runs"),
            *_volume_aggregates(),
            (
                F.sum(_duration_seconds()).cast("double") / count(_duration_seconds())
            ).alias("mean_seconds"),
        )
    )
    with_job_names = summary.join(get_job_names(jobs), "job_id", "left")
    return with_job_names.select(
        "job_id", "run_month", "job_name", *summary.columns[2:]
    )


def duration_quantiles(runs: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles (0.01% rank error) of each job's run durations."""
    durations = with_numeric_job_id(runs).select(
        "job_id", _duration_seconds().cast("double").alias("seconds")
    )
    quantiles = percentile_approx("seconds", list(QUANTILES.values()), 10_000)
    return (
        durations.dropna(subset="seconds")
        .groupBy("job_id")
        .agg(
            count("*").alias("runs"),
            F.max("seconds").alias("max_seconds"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_concurrent_runs(runs: DataFrame) -> DataFrame:
    """Find finished runs that overlap ``other_runs`` of the same job, violating the single-writer rule."""
    intervals = (
        with_numeric_job_id(runs)
        .select("audit_id", "job_id", "start_ts", "end_ts")
        .dropna(subset="job_id")
    )
    return count_overlaps(
        intervals, ["job_id"], "start_ts", "end_ts", "other_runs"
    ).filter("other_runs > 0")


def freshness(
    mappings: DataFrame,
    loads: DataFrame,
    now: datetime,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Classify each active mapping's target as ``FRESH``, ``STALE`` or ``NEVER`` loaded, as of ``now``."""
    loaded_at = col("load_timestamp")
    last_success = col("last_success")
    load_history = loads.filter(loaded_at <= instant(now)).withColumnRenamed(
        "mtdt_id", "mapping_id"
    )
    latest = load_history.groupBy("mapping_id").agg(
        F.max(loaded_at).alias("last_attempt"),
        F.max(when(has_succeeded(), loaded_at)).alias("last_success"),
    )
    failure_counts = (
        join_on_keys(
            load_history.filter(has_failed()).distinct(),
            latest,
            ["mapping_id"],
            "inner",
        )
        .filter(last_success.isNull() | (loaded_at > last_success))
        .groupBy("mapping_id")
        .agg(count("*").alias("failures_since"))
    )
    freshness_status = (
        when(last_success.isNull(), "NEVER")
        .when(last_success < instant(now - stale_after), "STALE")
        .otherwise("FRESH")
    )
    return (
        mappings.filter("active_flag")
        .select(col("id").alias("mapping_id"), "target_table")
        .join(latest, "mapping_id", "left")
        .join(failure_counts, "mapping_id", "left")
        .fillna({"failures_since": 0})
        .withColumn("freshness", freshness_status)
    )


def outages(loads: DataFrame) -> DataFrame:
    """Group each target's consecutive failed loads into outages, with the recovery time if there is one."""
    loaded_at = col("load_timestamp")
    failures = (
        loads.filter(has_failed())
        .distinct()
        .select("target_object", loaded_at, lit(1).alias("failures"))
    )
    successes = loads.filter(has_succeeded()).select(
        "target_object", loaded_at, loaded_at.alias("succeeded_at")
    )
    per_timestamp = (
        failures.unionByName(successes, allowMissingColumns=True)
        .groupBy("target_object", loaded_at)
        .agg(
            F.sum("failures").alias("failures"),
            F.max("succeeded_at").alias("succeeded_at"),
        )
    )
    return (
        Timelines.of(loads, ["target_object"], "load_timestamp")
        .with_running(
            per_timestamp,
            "load_timestamp",
            next_success=aggregate_following("min", "succeeded_at"),
        )
        .filter(col("failures") > 0)
        .groupBy(
            "target_object",
            coalesce("succeeded_at", "next_success").alias("recovered_at"),
        )
        .agg(
            F.min(loaded_at).alias("first_failed_at"),
            F.max(loaded_at).alias("last_failed_at"),
            F.sum("failures").alias("failed_loads"),
        )
        .select(
            "target_object",
            "first_failed_at",
            "last_failed_at",
            "failed_loads",
            "recovered_at",
        )
    )


def error_signature(message: Column) -> Column:
    """Normalize an error message for grouping: take the first line, lowercase it and replace numbers with ``#``."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    lowercased = translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    return trim(
        regexp_replace(regexp_replace(lowercased, "[0-9]+", "#"), r"[ \t\r]+", " ")
    )


def summarize_recurring_errors(errors: DataFrame) -> DataFrame:
    """Summarize errors by signature: counts, affected jobs and runs, and first and last occurrence."""
    # Pre-aggregate by run so that the two distinct counts do not expand every input row threefold.
    signature = error_signature(col("error_message")).alias("signature")
    per_run = errors.groupBy(signature, "job_id", "job_run_id").agg(
        count("*").alias("errors"),
        count_if(isin_ignore_case("level", "FATAL")).alias("fatal_errors"),
        F.min("error_timestamp").alias("first_seen"),
        F.max(struct("error_timestamp", "error_id")).alias("latest"),
    )
    return per_run.groupBy("signature").agg(
        F.sum("errors").alias("errors"),
        F.sum("fatal_errors").alias("fatal_errors"),
        count_distinct("job_id").alias("jobs"),
        count_distinct("job_run_id").alias("runs"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest")["error_timestamp"].alias("last_seen"),
        F.max("latest")["error_id"].alias("latest_error_id"),
    )


def find_downstream_objects(loads: DataFrame) -> DataFrame:
    """Return each object's direct and transitive downstream tables, with the minimum number of hops."""
    edges = loads.select(
        col("source_object").alias("source"), col("target_object").alias("target")
    )
    return shortest_path_lengths(edges).toDF(
        "upstream_object", "downstream_object", "hops"
    )


def _volume_aggregates() -> list[Column]:
    return [total(name).alias(name) for name in ("records_read", "records_written")]


def _duration_seconds() -> Column:
    """Return a run's duration in seconds, or null if it is unfinished or its end precedes its start."""
    start, end = col("start_ts"), col("end_ts")
    return when(end >= start, seconds_between(start, end))
