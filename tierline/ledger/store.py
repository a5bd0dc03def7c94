"""Ledger storage. All three tables are append-only, so concurrent jobs can share them."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower

from tierline import schemas
from tierline.context import (
    FAILED,
    SNAPSHOT,
    STARTED,
    SUCCESS,
    Layer,
    LoadResult,
    RunContext,
)
from tierline.frames import collect_control_rows, create_local_df
from tierline.ledger.audit import has_succeeded, with_rolled_up_status
from tierline.ledger.watermarks import get_success_watermarks
from tierline.operators.conform import conform
from tierline.sinks.tables import Table

logger = logging.getLogger(__name__)

# Each run has a start event and, later, an end event. Keep the earliest end event, or the start event if none exists.
_DEDUPLICATE_RUNS_SQL = """
    SELECT run.* FROM (
        SELECT min_by(struct(*), struct(end_ts IS NULL, end_ts, start_ts)) AS run
        FROM {events} GROUP BY audit_id)
"""


class Ledger:
    """Persistent audit log of runs, their loads and errors."""

    def __init__(self, run_events: Table, run_view: Table, loads: Table, errors: Table):
        self.spark = loads.spark
        self.run_events = run_events
        self.run_view = run_view
        self.load_table = loads
        self.error_table = errors

    @property
    def tables(self) -> list[Table]:
        return [self.run_events, self.load_table, self.error_table]

    def create_run_view(self) -> None:
        """Create the ``job_run_stats`` view, which exposes one row per run to SQL users."""
        query = _DEDUPLICATE_RUNS_SQL.format(
            events=self.run_events.create(schemas.RUNS_SCHEMA).identifier
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.run_view.identifier} AS {query}"
        )

    def runs(self) -> DataFrame:
        """Return one row per run with its current state."""
        return self.spark.sql(
            _DEDUPLICATE_RUNS_SQL,
            events=self.run_events.create(schemas.RUNS_SCHEMA).read(),
        )

    def loads(self) -> DataFrame:
        return self.load_table.create(schemas.LOADS_SCHEMA).read()

    def errors(self) -> DataFrame:
        return self.error_table.create(schemas.ERRORS_SCHEMA).read()

    def loaded_mappings(self, run_id: str) -> set[int]:
        """Return the ids of the mappings loaded successfully by any attempt with this run id."""
        successful_loads = self.loads().filter(
            (col("run_id") == run_id) & has_succeeded()
        )
        return {
            row.mtdt_id
            for row in collect_control_rows(
                successful_loads.select("mtdt_id").dropna().distinct()
            )
        }

    def watermarks(self, job_id: int | None) -> dict[str, datetime]:
        """Return the job's last successful load time for each target, keyed by lowercase target name."""
        job_loads = self.loads().filter(col("job_id").eqNullSafe(job_id))
        target_watermarks = get_success_watermarks(
            job_loads.withColumn("target_object", lower("target_object"))
        )
        return {
            row.target_object: row.watermark
            for row in collect_control_rows(target_watermarks)
        }

    def open_runs(self, runs: DataFrame) -> None:
        """Record a batch of runs as ``STARTED``, generating a UUID for any missing ``audit_id``."""
        audit_id = (
            coalesce("audit_id", F.uuid()) if "audit_id" in runs.columns else F.uuid()
        )
        start_events = runs.withColumns(
            {"audit_id": audit_id, "status": lit(STARTED), "end_ts": lit(None)}
        )
        self.run_events.append(conform(start_events, schemas.RUNS_SCHEMA))

    def close_runs(self, runs: DataFrame, loads: DataFrame | None = None) -> None:
        """Record ``end_ts`` and ``status`` for a batch of runs, marking those with a failed load as ``FAILED``.

        ``loads`` defaults to the ledger's load table. Runs that are already closed are skipped.
        """
        ended_runs = runs.filter(col("end_ts").isNotNull())
        closed_runs = (
            self.run_events.create(schemas.RUNS_SCHEMA)
            .read()
            .filter(col("end_ts").isNotNull())
        )
        runs_to_close = ended_runs.join(
            closed_runs.select("audit_id"), "audit_id", "left_anti"
        )
        end_events = with_rolled_up_status(
            runs_to_close, self.loads() if loads is None else loads
        )
        self.run_events.append(conform(end_events, schemas.RUNS_SCHEMA))

    def record_loads(self, loads: DataFrame) -> None:
        self.load_table.append(conform(loads, schemas.LOADS_SCHEMA))

    def record_errors(self, errors: DataFrame) -> None:
        """Append errors with generated ids, conformed to the error table's types and column order."""
        errors_with_ids = errors.withColumn("error_id", concat(lit("err_"), F.uuid()))
        self.error_table.append(
            conform(
                errors_with_ids, self.error_table.create(schemas.ERRORS_SCHEMA).schema
            )
        )

    @contextmanager
    def run(
        self,
        context: RunContext,
        layer: Layer | str,
        job_name: str | None = None,
        job_id: int | None = None,
    ) -> Iterator[Run]:
        """Open a run for the ``with`` block. It closes as ``FAILED`` if a load fails or the block raises.

        A run that is killed or interrupted stays ``STARTED``.
        """
        run = Run(self, context, Layer(layer), job_name, job_id)
        run.open()
        try:
            yield run
        except Exception:
            run.close(FAILED)
            raise
        run.close()


@dataclass(frozen=True)
class Load:
    """Load metadata recorded in the ledger alongside the row counts. ``layer`` defaults to the run's layer."""

    source: str | None
    target: str
    load_type: str = SNAPSHOT
    layer: Layer | None = None
    mapping_id: int | None = None


@dataclass
class Run:
    """A single job run that records its loads and errors in the ledger."""

    ledger: Ledger
    context: RunContext
    layer: Layer
    job_name: str | None = None
    job_id: int | None = None
    audit_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    has_failed_load: bool = field(default=False, init=False)
    started_at: datetime | None = field(default=None, init=False)

    def open(self) -> None:
        self.started_at = self.context.clock()
        self._record_event(STARTED, None)

    def close(self, status: str = SUCCESS) -> None:
        self._record_event(
            FAILED if self.has_failed_load else status, self.context.clock()
        )

    def audit(
        self, load: Load, load_fn: Callable[[], LoadResult], once: str | None = None
    ) -> LoadResult:
        """Execute a load and record its result. Exceptions are recorded and re-raised.

        ``once`` is an idempotency key for loads that may be replayed: only the first success per key is recorded.
        """
        try:
            result = load_fn()
        except Exception as error:
            self.record_failure(load, error)
            raise
        return self.record(load, result, once)

    def record(
        self, load: Load, result: LoadResult, once: str | None = None
    ) -> LoadResult:
        """Record a completed load, and log an error if it failed reconciliation."""
        self._record_load(load, result, once if result.succeeded else None)
        if not result.succeeded:
            self.log_error(f"Load of {load.target} did not reconcile: {result}")
        return result

    def record_failure(self, load: Load, error: Exception) -> LoadResult:
        """Record a load that raised an exception as ``FAILED`` with zero row counts, and log the error."""
        logger.debug("Load of %s raised", load.target, exc_info=error)
        result = LoadResult(0, 0, FAILED)
        self._record_load(load, result)
        self.log_error(f"Load of {load.target} failed: {error}")
        return result

    def log_error(self, message: str, level: str = "ERROR") -> None:
        logger.warning("%s: %s", level, message)
        self.log_errors(
            create_local_df(
                self.ledger.spark, [{"error_message": message}], "error_message string"
            ),
            level,
        )

    def log_errors(self, messages: DataFrame, level: str = "ERROR") -> None:
        """Append every ``error_message`` in a DataFrame of any size to the error log."""
        run_metadata = {
            "job_id": self.job_id,
            "job_run_id": self.context.run_id,
            "job_name": self.job_name,
            "level": level,
            "layer": self.layer.value,
            "error_timestamp": self.context.clock().isoformat(),
        }
        self.ledger.record_errors(
            messages.withColumns({name: lit(v) for name, v in run_metadata.items()})
        )

    def _record_event(self, status: str, ended_at: datetime | None) -> None:
        event = {
            "audit_id": self.audit_id,
            "job_id": None if self.job_id is None else str(self.job_id),
            "layer": self.layer.value,
            "run_id": self.context.run_id,
            "status": status,
            "start_ts": self.started_at,
            "end_ts": ended_at,
            "triggered_by": self.context.triggered_by,
            "execution_env": self.context.environment,
        }
        self.ledger.run_events.create(schemas.RUNS_SCHEMA).append_entry(event)

    def _record_load(
        self, load: Load, result: LoadResult, once: str | None = None
    ) -> None:
        if not result.succeeded:
            self.has_failed_load = True
        logger.info("%s -> %s: %s", load.source, load.target, result)
        entry = {
            "audit_id": self.audit_id,
            "job_id": self.job_id,
            "mtdt_id": load.mapping_id,
            "layer": (load.layer or self.layer).value,
            "run_id": self.context.run_id,
            "source_object": load.source,
            "target_object": load.target,
            "load_type": load.load_type,
            "records_read": result.records_read,
            "records_written": result.records_written,
            "load_timestamp": self.context.clock(),
            "status": result.status,
        }
        self.ledger.load_table.create(schemas.LOADS_SCHEMA).append_entry(entry, once)
