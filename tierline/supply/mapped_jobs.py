"""Metadata-driven jobs and validation checks for the mapping table that defines them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierline.context import Layer
from tierline.frames import create_local_df
from tierline.functions.text import isin_ignore_case
from tierline.mapping import collect_mappings, get_job_mappings
from tierline.plans.jobs import JobRunner, outcomes_to_dataframe
from tierline.plans.preflight import mapping_problems, mapping_waves
from tierline.sinks.layouts import Delimited, JsonEvents
from tierline.sources.reader import SourceReader
from tierline.sources.stored_sql import QUERY_PROFILE_SCHEMA, profile_queries
from tierline.supply.model import RAW_SOURCES, read_table
from tierline.supply.workspace import Workspace, run_context

ALL_SOURCES = (*RAW_SOURCES, "sku_silver")
RECEIVER_LAYOUTS = {"file_export": Delimited("|"), "table": JsonEvents(gzipped=True)}
RECEIVER_SOURCES = ("sku_silver", "po_line_updates")

# The supply mappings read only source tables, never each other's targets, so they can run in parallel.
_WORKERS = 8


def run_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``supply_bronze`` and return each mapping's counts and status, plus the job status, from the ledger."""
    workspace = Workspace(spark)
    outcomes = _run_layer_job(workspace, data_dir, Layer.BRONZE, RAW_SOURCES).select(
        "mapping_id", "target_table"
    )
    runs = workspace.ledger.runs().select("audit_id", col("status").alias("job_status"))
    loads = (
        workspace.ledger.loads()
        .withColumnRenamed("mtdt_id", "mapping_id")
        .join(runs, "audit_id")
    )
    return outcomes.join(loads, "mapping_id").select(
        "mapping_id",
        "target_table",
        "records_read",
        "records_written",
        "status",
        "job_status",
    )


def run_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``supply_silver`` and return each mapping's input row count and active row count after the merge."""
    outcomes = _run_layer_job(
        Workspace(spark), data_dir, Layer.SILVER, RAW_SOURCES
    ).fillna({"active_rows": 0})
    return outcomes.select(
        "mapping_id", "target_table", "records_read", "active_rows", "status"
    )


def run_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``supply_gold`` and return the columns and row count written to each gold table."""
    outcomes = _run_layer_job(Workspace(spark), data_dir, Layer.GOLD, ALL_SOURCES)
    return outcomes.select(
        "mapping_id", "target_table", "column_names", "records_written", "status"
    )


def run_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``supply_export`` and return each export's columns and the row counts read back from its files and table."""
    outcomes = _run_layer_job(Workspace(spark), data_dir, Layer.EXPORT, ALL_SOURCES)
    return outcomes.select(
        "mapping_id", "column_names", "file_rows", "table_rows", "status"
    )


def serve_receivers(
    workspace: Workspace, mappings: DataFrame, source_session: SparkSession, run_id: str
) -> DataFrame:
    """Export items and order lines to downstream receivers, using the layout for each mapping's use case.

    A receiver gets a full extract on the first run and incremental changes on subsequent runs.
    """
    is_active_export = col("active_flag") & isin_ignore_case("flow_type", Layer.EXPORT)
    export_mappings = collect_mappings(
        mappings.filter(is_active_export & col("source_table").isin(*RECEIVER_SOURCES))
    )
    reader = SourceReader(source_session, workspace.warehouse)
    export_folder = workspace.folder / "exports"
    runner = JobRunner(
        workspace.environment, reader, export_folder.path, RECEIVER_LAYOUTS, _WORKERS
    )
    outcomes = runner.run_mappings(
        "supply_receivers", export_mappings, Layer.EXPORT, run_context(run_id)
    )
    return outcomes_to_dataframe(workspace.spark, outcomes).select(
        lit(run_id).alias("run_id"),
        "mapping_id",
        "usecase",
        "column_names",
        "file_rows",
        "change_rows",
        "status",
    )


def scan_stored_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each mapping's stored SQL against the sources, reporting columns, row and null counts, or the failure."""
    mappings = collect_mappings(read_table(spark, data_dir, "table_mtdt"))
    source_session = Workspace(spark).source_session(data_dir, ALL_SOURCES)
    queries = {mapping.id: mapping.query for mapping in mappings if mapping.query}
    return create_local_df(
        spark, profile_queries(source_session, queries), QUERY_PROFILE_SCHEMA
    )


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for the active mappings, one row per mapping and problem."""
    return mapping_problems(
        read_table(spark, data_dir, "table_mtdt"),
        read_table(spark, data_dir, "job_mtdt"),
    )


def load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active mapping's execution wave, flagging mappings blocked by a dependency cycle."""
    return mapping_waves(read_table(spark, data_dir, "table_mtdt"))


def _run_layer_job(
    workspace: Workspace, data_dir: str, layer: Layer, source_tables: Sequence[str]
) -> DataFrame:
    spark = workspace.spark
    job_name = f"supply_{layer}"
    jobs = read_table(spark, data_dir, "job_mtdt")
    mappings = get_job_mappings(
        read_table(spark, data_dir, "table_mtdt"), jobs, job_name
    )
    reader = SourceReader(
        workspace.source_session(data_dir, source_tables), workspace.warehouse
    )
    runner = JobRunner(
        workspace.environment,
        reader,
        (workspace.folder / "exports").path,
        workers=_WORKERS,
    )
    return outcomes_to_dataframe(
        spark, runner.run_mappings(job_name, mappings, layer, run_context())
    )
