"""Streaming loads into bronze and silver tables.

Rows may be duplicated or arrive arbitrarily late. An event-time watermark would drop late rows, and
without one the state would grow unbounded, so the target tables serve as the state instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.context import INCREMENTAL, LoadResult, RunContext
from tierline.functions.columns import column, columns
from tierline.ledger.store import Load, Run
from tierline.operators.bounds import filter_by_key_range
from tierline.plans.bronze import BronzeTable
from tierline.plans.files import FileLoad
from tierline.plans.silver import SilverTable
from tierline.plans.source_time import SourceTimeHistory
from tierline.sinks.tables import PartitionedTable
from tierline.sources.blocks import blocks_from_bytes
from tierline.sources.records import parse_csv_records
from tierline.streaming.runner import StreamingConfig


@dataclass(frozen=True)
class StreamLoader:
    """Starts streaming loads from one ``source``. Each micro-batch writes one ledger row in ``run``."""

    source: str
    streaming: StreamingConfig
    run: Run

    def files_to_bronze(
        self, files_df: DataFrame, target: FileLoad, *, zipped: bool = False
    ) -> StreamingQuery:
        """Load CSV files from the ``file_bytes`` column into bronze, also writing the quarantine table and file log."""
        landed_df = files_df.select(
            "file_path", "source_system", "src_delimiter", "file_bytes"
        )
        records_df = parse_csv_records(
            blocks_from_bytes(landed_df, zipped=zipped), target.schema
        )
        append_tables = target.bronze.table, target.quarantine, target.log
        return self._start(
            records_df,
            target.bronze.table,
            partial(target.store, run=self.run),
            append_tables,
        )

    def changes_to_bronze(
        self, changes_df: DataFrame, bronze: BronzeTable, change_id_col: str
    ) -> StreamingQuery:
        """Append changes to bronze, deduplicating on ``change_id_col`` no matter how late a duplicate arrives."""

        def append_new_changes(
            batch_df: DataFrame, batch_name: str, context: RunContext
        ) -> LoadResult:
            new_df = batch_df.dropDuplicates([change_id_col])
            if earlier_partitions := [
                partition
                for partition in bronze.table.parts()
                if partition != batch_name
            ]:
                existing_df = filter_by_key_range(
                    bronze.table.read(earlier_partitions), batch_df, change_id_col
                )
                new_df = new_df.join(
                    existing_df.select(column(change_id_col)),
                    change_id_col,
                    "left_anti",
                )
            return bronze.append(
                new_df.select(*columns(batch_df.columns)), context, batch_name
            )

        return self._start(changes_df, bronze.table, append_new_changes, [bronze.table])

    def upsert(self, changes_df: DataFrame, silver: SilverTable) -> StreamingQuery:
        """Upsert changes into silver, keeping the highest-ranked change for each key."""
        return self._start(
            changes_df,
            silver.table,
            lambda batch_df, batch_name, context: silver.upsert(batch_df, context),
        )

    def keep_history(
        self, changes_df: DataFrame, history: SourceTimeHistory
    ) -> StreamingQuery:
        """Maintain the full version history of each key, ordered by source time."""
        return self._start(
            changes_df,
            history.versions.table,
            history.merge,
            [history.updates, history.quarantine],
        )

    def _start(
        self,
        stream_df: DataFrame,
        target: PartitionedTable,
        load_fn: Callable[[DataFrame, str, RunContext], LoadResult],
        append_tables: Sequence[PartitionedTable] = (),
    ) -> StreamingQuery:
        """Start a query that loads and audits each micro-batch.

        The ``append_tables`` get one partition per micro-batch. Earlier batches are never replayed,
        so their partitions are compacted.
        """

        def process_batch(batch_df: DataFrame, batch_name: str) -> LoadResult:
            stream_prefix = batch_name.rstrip("0123456789")
            for table in append_tables:
                table.fold(
                    [
                        partition
                        for partition in table.parts()
                        if partition.startswith(stream_prefix)
                        and partition != batch_name
                    ]
                )
            context = self.run.context.at(self.run.context.clock())
            load_info = Load(self.source, target.name, INCREMENTAL)
            return self.run.audit(
                load_info,
                lambda: load_fn(batch_df, batch_name, context),
                once=batch_name,
            )

        return self.streaming.start(stream_df, process_batch)
