"""Jobs that maintain and report on the supply warehouse's run ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.frames import materialize
from tierline.ledger import audit, forecasts, reports, watermarks
from tierline.supply.model import read_table
from tierline.supply.workspace import FIXED_RUN_TIME, Workspace

TRAIN_BEFORE = datetime(2024, 10, 1)


def latest_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark for each job and target: the timestamp of its latest successful load."""
    return watermarks.get_success_watermarks(_read_loads(spark, data_dir))


def lookup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each mapping's production watermark by target name, regardless of load status."""
    return watermarks.get_mapping_watermarks(
        _read_mappings(spark, data_dir), _read_loads(spark, data_dir), "prd"
    )


def last_write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows written by each target's latest commit."""
    return audit.get_latest_commits(read_table(spark, data_dir, "commit_history"))


def reconcile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows read with rows written for each bronze load that reported success."""
    return audit.reconcile_bronze_loads(_read_loads(spark, data_dir))


def job_audit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open all runs in a new ledger and close the finished ones, marking any with a failed load as failed."""
    ledger = Workspace(spark).ledger
    runs = _read_runs(spark, data_dir)
    loads = _read_loads(spark, data_dir)
    ledger.open_runs(runs)
    ledger.close_runs(runs, loads)
    return audit.with_failed_objects(ledger.runs(), loads).select(
        "audit_id", "job_id", "run_id", "status", "start_ts", "end_ts", "failed_objects"
    )


def object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every load against its target's commit log, and record the audited rows in a new ledger."""
    commits = read_table(spark, data_dir, "commit_history")
    audited_loads = materialize(
        audit.audit_against_commits(_read_loads(spark, data_dir), commits)
    ).rows
    Workspace(spark).ledger.record_loads(audited_loads)
    return audited_loads.select(
        "audit_id",
        "target_object",
        "load_timestamp",
        "records_read",
        "commit_id",
        col("records_written").alias("audited_written"),
        col("status").alias("audited_status"),
    )


def log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per failed load to the error log and return the updated log."""
    ledger = Workspace(spark).ledger
    jobs = read_table(spark, data_dir, "job_mtdt")
    ledger.error_table.append(read_table(spark, data_dir, "error_log"))
    ledger.record_errors(
        audit.build_load_errors(_read_loads(spark, data_dir), jobs, FIXED_RUN_TIME)
    )
    return ledger.errors()


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mappings each scheduled run must load on restart, with the reason."""
    return reports.find_unfinished_mappings(
        _read_runs(spark, data_dir),
        _read_loads(spark, data_dir),
        _read_mappings(spark, data_dir),
    )


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, row counts and mean duration by job and month."""
    jobs = read_table(spark, data_dir, "job_mtdt")
    return reports.monthly_job_summary(
        _read_runs(spark, data_dir), _read_loads(spark, data_dir), jobs
    )


def target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each target as fresh (loaded in the last week), stale or never loaded."""
    return reports.freshness(
        _read_mappings(spark, data_dir), _read_loads(spark, data_dir), FIXED_RUN_TIME
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's periods of consecutive load failures and their recovery times."""
    return reports.outages(_read_loads(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlap another run of the same job."""
    return reports.find_concurrent_runs(_read_runs(spark, data_dir))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors by signature, with affected job and run counts and first and last occurrence."""
    return reports.summarize_recurring_errors(read_table(spark, data_dir, "error_log"))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table downstream of each object, to show the impact of a bad load."""
    return reports.find_downstream_objects(_read_loads(spark, data_dir))


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate run duration quantiles for each job."""
    return reports.duration_quantiles(_read_runs(spark, data_dir))


def learn_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baseline load volumes on the first three quarters, and flag anomalous loads in the fourth."""
    return forecasts.score_volumes(_read_loads(spark, data_dir), TRAIN_BEFORE)


def learn_load_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate failure rates from the first three quarters, and score the loads in the fourth."""
    return forecasts.score_failure_risk(_read_loads(spark, data_dir), TRAIN_BEFORE)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_run_stats")


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_run_stats")


def _read_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_mtdt")
