"""Job execution: run and audit each active mapping of a job, isolating failures between mappings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierline.concurrency import parallel_map
from tierline.context import (
    INCREMENTAL,
    SNAPSHOT,
    SUCCESS,
    Layer,
    LoadResult,
    RunContext,
)
from tierline.frames import create_local_df
from tierline.functions.times import INITIAL_WATERMARK
from tierline.ledger.store import Load, Run
from tierline.mapping import TableMapping, get_job_mappings, number_duplicate_mappings
from tierline.operators.conform import exclude_columns
from tierline.operators.layers import select_gold_rows, is_versioned, infer_layer
from tierline.plans.deliveries import deliver
from tierline.plans.environment import Environment
from tierline.plans.intake import Ingestion
from tierline.plans.keyed import ROWS_PER_RANGE, KeyedTable
from tierline.plans.silver import SilverTable, edition_of
from tierline.sinks.exports import FileFormat, export_files
from tierline.sinks.layouts import Layout
from tierline.sinks.tables import PartitionedTable
from tierline.sources.reader import SourceReader, Storage

EXPORT_FILE_TYPES = ("csv", "json", "parquet", "orc")

_OUTCOME_SCHEMA = """
    mapping_id bigint, target_table string, usecase string, status string, records_read bigint,
    records_written bigint, active_rows bigint, file_rows bigint, change_rows bigint, table_rows bigint,
    column_names string, watermark timestamp_ntz
"""


@dataclass(frozen=True)
class MappingOutcome:
    """The result of running one mapping. Extra row counts and the ledger watermark are set where applicable."""

    mapping: TableMapping
    result: LoadResult
    column_names: Sequence[str] | None = None
    file_rows: int | None = None
    change_rows: int | None = None
    table_rows: int | None = None
    watermark: datetime | None = None


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Sequence[MappingOutcome]
) -> DataFrame:
    """Return a DataFrame with one row per mapping outcome."""
    rows = [
        vars(outcome.mapping)
        | vars(outcome.result)
        | vars(outcome)
        | {
            "mapping_id": outcome.mapping.id,
            "column_names": outcome.column_names and ",".join(outcome.column_names),
        }
        for outcome in outcomes
    ]
    return create_local_df(spark, rows, _OUTCOME_SCHEMA)


@dataclass(frozen=True)
class JobRunner:
    """Runs the jobs of an environment.

    ``export_root``
        the base folder for the mappings' relative export paths.
    ``layouts``
        the file layout required by each downstream consumer, keyed by lowercase ``usecase``. Other
        use cases are exported in their mapping's file type, without a custom layout.
    ``workers``
        the number of targets loaded concurrently. Increase it only if no mapping in a job reads
        another's output. Mappings that share a target always run sequentially, in id order.
    ``rows_per_range``
        the approximate number of rows per key range, the unit of rewrite for silver and gold tables.
    ``ledger_watermarks``
        whether an incremental bronze load starts at the time of the job's last successful load of the
        target (inclusive). By default it starts after the maximum value loaded from its own source,
        which also captures rows that changed during that load.
    ``announced``
        the ``file_path`` of every file currently expected in a drop folder, used to log missing files.
    """

    environment: Environment
    reader: SourceReader
    export_root: str | None = None
    layouts: Mapping[str, Layout] = field(default_factory=dict)
    workers: int = 1
    rows_per_range: int = ROWS_PER_RANGE
    ledger_watermarks: bool = False
    announced: DataFrame | None = None

    def run_job(
        self,
        job_name: str,
        layer: Layer | str,
        context: RunContext,
        *,
        resume: bool = False,
    ) -> list[MappingOutcome]:
        """Run the named job from the environment's mapping and job tables.

        With ``resume``, skip mappings already loaded by an earlier attempt with the same run id.
        """
        environment = self.environment
        mappings = get_job_mappings(
            environment.mappings.read(), environment.jobs.read(), job_name
        )
        if not mappings:
            raise ValueError(f"There is no job named {job_name!r} with active mappings")
        loaded_ids = (
            environment.ledger.loaded_mappings(context.run_id) if resume else ()
        )
        return self.run_mappings(job_name, mappings, layer, context, skip=loaded_ids)

    def run_mappings(
        self,
        job_name: str,
        mappings: Sequence[TableMapping],
        layer: Layer | str,
        context: RunContext,
        skip: Collection[int] = (),
    ) -> list[MappingOutcome]:
        """Execute the mappings as a single run, excluding the ids in ``skip``. The run fails if any mapping fails."""
        job_id = mappings[0].job_id if mappings else None
        ledger = self.environment.ledger
        mappings, by_target = [
            mapping
            for mapping in number_duplicate_mappings(mappings)
            if mapping.id not in skip
        ], defaultdict(list)
        for mapping in mappings:
            by_target[mapping.target_name.lower()].append(mapping)
        queues = list(by_target.values()) if self.workers > 1 else [mappings]
        # Read watermarks before the first write, so no mapping uses one advanced by another mapping in this run.
        watermarks = {}
        if self.ledger_watermarks:
            watermarks = dict.fromkeys(
                by_target, INITIAL_WATERMARK
            ) | ledger.watermarks(job_id)

        with ledger.run(context, layer, job_name, job_id) as run:

            def process_queue(queue: Sequence[TableMapping]) -> list[MappingOutcome]:
                return [
                    self._attempt(
                        mapping, run, watermarks.get(mapping.target_name.lower())
                    )
                    for mapping in queue
                ]

            queue_outcomes = parallel_map(
                self.reader.spark, process_queue, queues, self.workers
            )
        return sorted(
            (outcome for outcomes in queue_outcomes for outcome in outcomes),
            key=lambda outcome: outcome.mapping.id,
        )

    def roll_back(
        self, mapping: TableMapping, as_of: datetime, context: RunContext
    ) -> LoadResult:
        """Roll back a silver mapping's target to its state at ``as_of``, in a separate run.

        Subsequent runs replay the later bronze loads and fully reload the downstream gold tables.
        """
        with self.environment.ledger.run(context, Layer.SILVER, "rollback") as run:
            load = Load(mapping.target_name, mapping.target_name, "ROLLBACK")
            return run.audit(load, lambda: self._silver(mapping).roll_back(as_of))

    def _attempt(
        self, mapping: TableMapping, run: Run, watermark: datetime | None
    ) -> MappingOutcome:
        run_step = {
            Layer.BRONZE: partial(self._load_bronze, mapping, run, watermark),
            Layer.SILVER: partial(self._load_silver, mapping, run.context),
            Layer.GOLD: partial(self._load_gold, mapping, run.context),
            Layer.EXPORT: partial(self._export, mapping, run.context),
        }[run.layer]
        load_type = INCREMENTAL if mapping.is_incremental else SNAPSHOT
        load = Load(
            mapping.source_name, mapping.target_name, load_type, mapping_id=mapping.id
        )
        try:
            outcome = run_step()
        except Exception as error:
            return MappingOutcome(
                mapping, run.record_failure(load, error), watermark=watermark
            )
        run.record(load, outcome.result)
        return replace(outcome, watermark=watermark)

    def _target(self, mapping: TableMapping, layer: Layer) -> PartitionedTable:
        """Return the mapping's target table. Raise ``ValueError`` if it belongs to another layer."""
        table = self.environment.warehouse.partitioned_table(*mapping.target)
        if (
            table.exists()
            and (
                actual_layer := (
                    infer_layer(table.schema.names) if table.is_view() else Layer.EXPORT
                )
            )
            != layer
        ):
            raise ValueError(
                f"{table.name} belongs to the {actual_layer} layer, so a {layer} load may not write it"
            )
        return table

    def _silver(self, mapping: TableMapping) -> SilverTable:
        order_by = (
            [mapping.watermark_column]
            if (mapping.watermark_column or "").strip()
            else []
        )
        table = self._target(mapping, Layer.SILVER)
        return SilverTable(
            table, mapping.keys, order_by, rows_per_range=self.rows_per_range
        )

    def _load_bronze(
        self, mapping: TableMapping, run: Run, watermark: datetime | None
    ) -> MappingOutcome:
        self._target(mapping, Layer.BRONZE)
        ingestion = Ingestion(
            mapping,
            self.environment.warehouse,
            self.reader,
            run,
            watermark,
            self.announced,
        )
        return MappingOutcome(mapping, ingestion.load())

    def _load_silver(
        self, mapping: TableMapping, context: RunContext
    ) -> MappingOutcome:
        silver = self._silver(mapping)
        merge_by_scd_type = {"1": silver.upsert, "2": silver.merge_versions}
        if mapping.scd not in merge_by_scd_type:
            raise ValueError(
                f"Unknown history type {mapping.scd!r}; choose from {list(merge_by_scd_type)}"
            )
        merge = partial(
            merge_by_scd_type[mapping.scd], full_snapshot=not mapping.is_incremental
        )
        source_df = self.reader.read_table(mapping)
        if (
            (mapping.is_incremental or mapping.is_series)
            and not mapping.query
            and "bz_add_stp" in source_df.columns
        ):
            return MappingOutcome(
                mapping, silver.catch_up(source_df, merge, context, mapping.feed)
            )
        return MappingOutcome(mapping, merge(source_df, context))

    def _load_gold(self, mapping: TableMapping, context: RunContext) -> MappingOutcome:
        gold = self._target(mapping, Layer.GOLD)
        edition = " ".join(map(edition_of, self.reader.tables_read_by(mapping))).strip()
        source_df = self.reader.read_table(mapping)
        if (
            mapping.is_incremental
            and is_versioned(source_df)
            and "sv_update_stp" in source_df.columns
            and mapping.keys
        ):
            keyed_table = KeyedTable(gold, mapping.keys, self.rows_per_range)
            result = self.environment.gold_control.load(
                keyed_table, source_df, context, mapping.exclusions, edition
            )
        else:
            result = gold.replace(select_gold_rows(source_df, mapping.exclusions))
        return MappingOutcome(
            mapping, result, gold.schema.names if result.succeeded else None
        )

    def _export(self, mapping: TableMapping, context: RunContext) -> MappingOutcome:
        warehouse = self.environment.warehouse
        export_df = exclude_columns(self.reader.read_table(mapping), mapping.exclusions)
        layout = self.layouts.get((mapping.usecase or "").lower())
        file_format = (
            None
            if layout or mapping.export_file_type is None
            else _file_format(mapping)
        )
        results, counts = [], {}

        if mapping.export_table_name is not None:
            table = warehouse.table(
                mapping.export_catalog, mapping.export_schema, mapping.export_table_name
            )
            if table.is_view():
                raise ValueError(
                    f"{table.name} belongs to a layer, so an export may not write it"
                )
            results.append(table.replace(export_df))
            if not results[-1].succeeded:
                return MappingOutcome(mapping, results[-1])
            # Export files from the published table so the source is evaluated only once.
            export_df, counts["table_rows"] = table.read(), results[-1].records_written
        if layout:
            delivered_table = warehouse.partitioned_table(
                *mapping.target[:2], f"{mapping.target[2]}_delivered"
            )
            delivery = deliver(
                export_df,
                self._export_path(mapping),
                layout,
                delivered_table,
                mapping.keys,
            )
            results.append(delivery.result)
            counts["file_rows"] = delivery.full.records_written
            counts["change_rows"] = (
                delivery.changes.records_written if delivery.changes else None
            )
        elif file_format:
            results.append(
                export_files(export_df, self._export_path(mapping), file_format)
            )
            counts["file_rows"] = results[-1].records_written

        result = results[-1] if results else LoadResult(0, 0, SUCCESS)
        return (
            MappingOutcome(mapping, result, export_df.columns, **counts)
            if result.succeeded
            else MappingOutcome(mapping, result)
        )

    def _export_path(self, mapping: TableMapping) -> str:
        if self.export_root is None:
            raise ValueError("Exporting files needs an export root")
        return Storage(self.export_root).path(
            mapping.export_file_path, mapping.export_file_name or mapping.target[2]
        )


def _file_format(mapping: TableMapping) -> FileFormat:
    file_type = mapping.export_file_type.lower()
    if file_type not in EXPORT_FILE_TYPES:
        raise ValueError(
            f"Unknown export file type {mapping.export_file_type!r}; choose from {EXPORT_FILE_TYPES}"
        )
    zipped = file_type == "csv" and mapping.zip_details is not None
    return FileFormat(file_type, mapping.trg_delimiter or ",", zipped)
