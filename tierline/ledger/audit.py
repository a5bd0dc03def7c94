"""Audit rules that determine load and run status, implemented as DataFrame transformations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    try_element_at,
    when,
)

from tierline.context import FAILED, SUCCESS, Layer
from tierline.functions.text import isin_ignore_case, parse_unsigned_bigint
from tierline.functions.times import instant
from tierline.operators.keys import latest_per_key
from tierline.operators.reconcile import count_match_status
from tierline.operators.timeline import as_of_join


def has_failed() -> Column:
    return isin_ignore_case("status", FAILED)


def has_succeeded() -> Column:
    return isin_ignore_case("status", SUCCESS)


def commit_metric(name: str) -> Column:
    """Read a count from a commit's ``operation_metrics``, or 0 if it is missing or not an unsigned integer."""
    return coalesce(
        parse_unsigned_bigint(try_element_at("operation_metrics", lit(name))), lit(0)
    )


def get_job_names(jobs: DataFrame) -> DataFrame:
    """Return one name per job id, taking the minimum if the job table has several."""
    return (
        jobs.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("job_name").alias("job_name"))
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each target's latest commit, regardless of operation, with its reported ``rows_written``."""
    rows_written = commit_metric("numOutputRows").alias("rows_written")
    commit_stats = commits.select(
        "target_object", "commit_id", "commit_ts", "operation_name", rows_written
    )
    return latest_per_key(commit_stats, ["target_object"], ["commit_ts", "commit_id"])


def reconcile_bronze_loads(loads: DataFrame) -> DataFrame:
    """Compare the read and written row counts of each bronze load reported as successful."""
    rows_read = col("records_read")
    rows_written = col("records_written")
    return loads.filter(
        isin_ignore_case("layer", Layer.BRONZE) & has_succeeded()
    ).select(
        "audit_id",
        "target_object",
        "load_timestamp",
        rows_read,
        rows_written,
        (rows_written - rows_read).alias("difference"),
        count_match_status(rows_read, rows_written).alias("verdict"),
    )


def audit_against_commits(loads: DataFrame, commits: DataFrame) -> DataFrame:
    """Recompute each load's ``records_written`` and ``status`` from its target's commit log.

    Each load is matched to the latest commit at or before it (``commit_id``). Failed loads get zero
    rows written. A reported success is kept only if the rows read equal the rows written (bronze)
    or the active rows after the commit (silver). All other statuses are unchanged.
    """
    commit = struct(
        "commit_id",
        commit_metric("numOutputRows").alias("written"),
        commit_metric("numActiveRows").alias("active"),
    )
    commit_log = commits.select(
        "target_object",
        col("commit_ts").alias("load_timestamp"),
        commit.alias("_commit"),
    )
    rows_written, active_rows = (
        coalesce(f"_commit.{name}", lit(0)) for name in ("written", "active")
    )
    rows_read = col("records_read")
    status = (
        when(
            has_succeeded() & isin_ignore_case("layer", Layer.BRONZE),
            count_match_status(rows_read, rows_written),
        )
        .when(
            has_succeeded() & isin_ignore_case("layer", Layer.SILVER),
            count_match_status(rows_read, active_rows),
        )
        .otherwise(col("status"))
    )
    audited_columns = {
        "commit_id": col("_commit.commit_id"),
        "records_written": when(has_failed(), 0).otherwise(rows_written),
        "status": status,
    }
    joined = as_of_join(
        loads, commit_log, ["target_object"], "load_timestamp", "_commit"
    )
    return joined.withColumns(audited_columns).drop("_commit")


def with_failed_objects(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``failed_objects``, the number of failed loads per run, including those later retried successfully."""
    failure_counts = (
        loads.filter(has_failed())
        .groupBy("audit_id")
        .agg(count("*").alias("failed_objects"))
    )
    return runs.join(failure_counts, "audit_id", "left").fillna({"failed_objects": 0})


def with_rolled_up_status(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Mark runs with any failed load as ``FAILED``. Other runs, including those with no loads, keep their status."""
    status = when(col("failed_objects") > 0, FAILED).otherwise(col("status"))
    return with_failed_objects(runs, loads).withColumn("status", status)


def build_load_errors(loads: DataFrame, jobs: DataFrame, now: datetime) -> DataFrame:
    """Build one error row per failed load. Error ids are not assigned here."""
    failed_loads = loads.filter(has_failed()).join(
        get_job_names(jobs), "job_id", "left"
    )
    return failed_loads.select(
        "job_id",
        col("run_id").alias("job_run_id"),
        "job_name",
        concat(lit("Load failed: "), "target_object").alias("error_message"),
        lit("ERROR").alias("level"),
        "layer",
        instant(now).alias("error_timestamp"),
    )
