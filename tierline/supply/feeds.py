"""Jobs defined in the feed sheet: load receipt files from landing folders, and order changes into shared tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.config import Config
from tierline.context import INCREMENTAL, Layer
from tierline.frames import collect_control_rows
from tierline.mapping import TableMapping, collect_mappings
from tierline.plans.jobs import JobRunner, MappingOutcome
from tierline.sinks.tables import sanitize_name
from tierline.sources.reader import SourceReader, Storage
from tierline.supply.model import RECEIPT_SCHEMA
from tierline.supply.workspace import SCHEMA, Workspace, run_context

# Mappings within a feed job never read each other's targets, so they can run in parallel.
_WORKERS = 8


@dataclass(frozen=True)
class Feeds:
    """Active mappings grouped by job, all targeting the bronze schema of a workspace."""

    workspace: Workspace
    jobs: dict[str, list[TableMapping]]

    @classmethod
    def of(cls, workspace: Workspace, feed_sheet: DataFrame, name_prefix: str) -> Feeds:
        """Build feeds from the sheet. It identifies jobs by ``job_name``, so ledger job IDs follow name order."""
        active_df = feed_sheet.filter(
            col("active_flag") & col("job_name").startswith(name_prefix)
        )
        job_names = dict(collect_control_rows(active_df.select("id", "job_name")))
        jobs = {name: [] for name in sorted(job_names.values())}
        target_fields = {
            "target_catalog": workspace.catalog(Layer.BRONZE),
            "target_schema": SCHEMA,
        }
        for mapping in collect_mappings(active_df):
            job_id = list(jobs).index(job_names[mapping.id]) + 1
            jobs[job_names[mapping.id]].append(
                replace(mapping, job_id=job_id, load_type=INCREMENTAL, **target_fields)
            )
        return cls(workspace, jobs)

    def run_file_job(
        self,
        job_name: str,
        run_id: str,
        root: str,
        announced_files: DataFrame | None = None,
    ) -> list[MappingOutcome]:
        """Load the files in each mapping's ``landing_folder`` under ``root``, then clear those folders."""
        mappings = [
            replace(
                mapping, source_file_path=landing_folder(mapping), watermark_column=None
            )
            for mapping in self.jobs[job_name]
        ]
        storage = Storage(
            root,
            schemas={mapping.source_table: RECEIPT_SCHEMA for mapping in mappings},
            refused="refused",
        )
        connections = {mapping.connection_key: storage for mapping in mappings}
        reader = SourceReader(
            self.workspace.spark, self.workspace.warehouse, connections
        )
        runner = JobRunner(
            self.workspace.environment,
            reader,
            workers=_WORKERS,
            announced=announced_files,
        )
        return runner.run_mappings(
            job_name, mappings, Layer.BRONZE, run_context(run_id)
        )

    def run_table_job(
        self,
        source_session: SparkSession,
        connection_key: str,
        job_name: str,
        run_id: str,
        run_time: datetime,
    ) -> list[MappingOutcome]:
        """Run a job's mappings for one connection, each resuming from its watermark in that connection's ledger."""
        mappings = [
            mapping
            for mapping in self.jobs[job_name]
            if mapping.connection_key == connection_key
        ]
        runner = self.config.job_runner(source_session, connection_key)
        return runner.run_mappings(
            job_name, mappings, Layer.BRONZE, run_context(run_id, clock=run_time)
        )

    @property
    def config(self) -> Config:
        """Configuration that gives each connection its own ledger in a separate schema."""

        def build_settings(connection_key: str) -> dict:
            control_tables = {
                role: f"{sanitize_name(connection_key)}.{role}"
                for role in ("run_events", "runs", "loads", "errors")
            }
            return {"type": "tables", "control_tables": control_tables}

        warehouse = self.workspace.warehouse
        return Config(
            self.workspace.environment.name,
            warehouse.root.path,
            database_prefix=warehouse.prefix,
            workers=_WORKERS,
            ledger_watermarks=True,
            connections={
                m.connection_key: build_settings(m.connection_key)
                for job in self.jobs.values()
                for m in job
            },
        )


def landing_folder(mapping: TableMapping) -> str:
    """Return the name of the landing folder for a mapping's files."""
    return f"mapping_{mapping.id}"
