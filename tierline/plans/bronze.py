"""Bronze loads: retain every source row and add hash and load audit columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.types import NumericType, StructType, TimestampType

from tierline.context import INCREMENTAL, SUCCESS, LoadResult, RunContext
from tierline.frames import create_local_df
from tierline.functions.columns import column, exclude_names, resolve_column_names
from tierline.functions.times import INITIAL_WATERMARK, instant, typed_literal
from tierline.ledger.store import Load, Run
from tierline.ledger.watermarks import StoredWatermark, get_target_watermark
from tierline.operators.changes import distinct_snapshot_times
from tierline.operators.conform import align, exclude_columns
from tierline.operators.layers import AUDIT_COLUMNS, add_bronze_audit_columns
from tierline.sinks.tables import PartitionedTable, Table
from tierline.sources.database import Database

LOAD_INFO_SCHEMA = "target_table string, load_timestamp timestamp_ntz"

_COMPACTED = "compacted"


@dataclass(frozen=True)
class BronzeTable:
    """A bronze table, its optional business key, and the ``feed`` that loads it.

    Each feed has its own watermark, so several sources can share a table.
    """

    table: PartitionedTable
    keys: Sequence[str] = ()
    feed: str = "main"

    def replace(self, rows: DataFrame, context: RunContext) -> LoadResult:
        """Overwrite the table with a snapshot, which becomes the baseline for this feed's incremental loads."""
        staged = self.table.stage(self._stamped(rows, context), f"{self.feed}_snapshot")
        if staged.result.succeeded:
            for watermark in StoredWatermark.all_of(self.table):
                watermark.clear()
            self.table.publish(staged, retire=self.table.parts())
        return staged.result

    def append(
        self, rows: DataFrame, context: RunContext, load_name: str | None = None
    ) -> LoadResult:
        """Append a batch, overwriting any batch with the same ``load_name`` (the run ID by default)."""
        return self.table.put(self._stamped(rows, context), load_name or context.run_id)

    def watermark(self) -> str | None:
        """Return the highest watermark value loaded by ``append_new``, as a string."""
        return StoredWatermark(self.table, self.feed).get()

    def append_new(
        self,
        rows: DataFrame,
        watermark_column: str,
        context: RunContext,
        *,
        inclusive: bool = False,
    ) -> LoadResult:
        """Incrementally append the rows after the stored watermark, then advance it.

        The watermark comes from the source data rather than the run time, so rows changed during a load
        are not skipped. With ``inclusive``, rows equal to the watermark are also appended unless already
        stored, because a database can commit them late. Each load is numbered by the watermark's update
        count, so if it fails before advancing the watermark, the retry overwrites it without duplicates.
        """
        [column_name] = resolve_column_names(rows, [watermark_column])
        watermark_expr = column(column_name)
        data_type = rows.schema[column_name].dataType
        max_watermark = F.max(watermark_expr).cast("string")
        watermark = StoredWatermark(self.table, self.feed)
        last_watermark = watermark.get()
        partition = f"{self.feed}_{watermark.advances()}"
        previous_partitions = [
            name
            for name in self.table.parts()
            if name.startswith(f"{self.feed}_") and name != partition
        ]
        if last_watermark is None and previous_partitions:
            last_watermark = (
                self.table.read(previous_partitions).agg(max_watermark).first()[0]
            )

        lower_bound = lit(last_watermark or str(INITIAL_WATERMARK)).cast(data_type)
        is_new = (
            watermark_expr.isNotNull()
            if last_watermark is None and isinstance(data_type, NumericType)
            else watermark_expr > lower_bound
        )
        new_df = self._payload(rows.filter(is_new))
        if inclusive and last_watermark:
            existing_df = self.table.read([*previous_partitions, _COMPACTED]).filter(
                watermark_expr == lower_bound
            )
            new_df = new_df.union(
                self._payload(rows.filter(watermark_expr == lower_bound)).exceptAll(
                    self._payload(existing_df)
                )
            )
        staged = self.table.stage(
            add_bronze_audit_columns(new_df, self.keys, context),
            partition,
            highest=max_watermark,
        )
        if not staged.rows_sent:
            self.table.create(staged.schema)
        elif staged.result.succeeded:
            self.table.publish(staged)
            watermark.advance(staged.metrics["highest"])
        return staged.result

    def append_since(
        self,
        rows: DataFrame,
        watermark_column: str,
        start: datetime,
        context: RunContext,
    ) -> LoadResult:
        """Append rows at or after the external watermark ``start``. Reusing ``start`` overwrites that batch."""
        [column_name] = resolve_column_names(rows, [watermark_column])
        return self.append(
            rows.filter(column(column_name) >= instant(start)),
            context,
            f"{self.feed}_from_{start}",
        )

    def compact(self) -> LoadResult:
        """Compact many small loads into one partition, preserving all rows and the watermark.

        Load names are discarded, so run this only when no load is in progress or awaiting a retry.
        """
        return self.table.replace(self.table.read().hint("rebalance"), _COMPACTED)

    def _stamped(self, rows: DataFrame, context: RunContext) -> DataFrame:
        return add_bronze_audit_columns(self._payload(rows), self.keys, context)

    def _payload(self, rows: DataFrame) -> DataFrame:
        """Drop audit columns and cast to the table's types before hashing, since 10.5 and 10.50 hash differently."""
        payload = exclude_columns(rows, AUDIT_COLUMNS)
        if self.table.exists():
            schema = self.table.schema
            payload = align(
                payload,
                StructType(
                    [schema[n] for n in exclude_names(schema.names, AUDIT_COLUMNS)]
                ),
            )
        return payload


def load_database_changes(
    bronze: BronzeTable,
    database: Database,
    query: str,
    watermark_column: str,
    load_info: Table,
    context: RunContext,
) -> LoadResult:
    """Append the rows of a database query that changed at or after the target's watermark.

    The watermark is read from ``load_info``, where the run timestamp is recorded after a successful write.
    The lower bound is inclusive, so boundary rows are reloaded to avoid missing any.
    """
    spark = bronze.table.spark
    target = bronze.table.short_name
    watermark = get_target_watermark(
        load_info.create(StructType.fromDDL(LOAD_INFO_SCHEMA)).read(), target
    )
    changes_df = database.read_query(
        spark, query, bronze.keys, changed_since=(watermark_column, watermark)
    )
    # Include the load count in the name, since two loads may start from the same watermark.
    load_count = load_info.read().filter(col("target_table") == target).count()
    result = bronze.append(
        changes_df, context, load_name=f"load_{load_count}_from_{watermark}"
    )
    if result.succeeded:
        load_info.append(
            create_local_df(
                spark,
                [{"target_table": target, "load_timestamp": context.instant}],
                LOAD_INFO_SCHEMA,
            )
        )
    return result


def pending_deliveries(
    bronze: BronzeTable, rows: DataFrame, source: str, delivery_time_col: str, run: Run
) -> dict[Load, DataFrame]:
    """Return the source's deliveries that have no successful load in the ledger, oldest first."""
    successful_loads = run.ledger.loads().filter(
        (col("target_object") == bronze.table.name) & (col("status") == SUCCESS)
    )
    time_type = rows.schema[delivery_time_col].dataType
    prefix = f"{source}@"
    source_loads = successful_loads.filter(col("source_object").startswith(prefix))
    loaded_df = source_loads.select(
        substr("source_object", lit(len(prefix) + 1))
        .try_cast(time_type)
        .alias(delivery_time_col)
    )
    pending_df = (
        rows.select(column(delivery_time_col))
        .distinct()
        .join(loaded_df, delivery_time_col, "left_anti")
    )

    def build_load(delivery_time: date) -> Load:
        normalized_time = (
            delivery_time.astimezone(UTC)
            if isinstance(time_type, TimestampType)
            else delivery_time
        )
        return Load(
            prefix + normalized_time.isoformat(), bronze.table.name, INCREMENTAL
        )

    delivery_times = distinct_snapshot_times(pending_df, delivery_time_col)
    return {
        build_load(ts): rows.filter(
            column(delivery_time_col) == typed_literal(ts, time_type)
        )
        for ts in delivery_times
    }


def load_pending_deliveries(
    bronze: BronzeTable, rows: DataFrame, source: str, delivery_time_col: str, run: Run
) -> None:
    """Append each delivery that has not been loaded yet. This also resumes an interrupted job.

    Each delivery is stored under its own name, so retrying one that was written but never recorded
    atomically replaces the rows from the previous attempt.
    """
    for load, delivery in pending_deliveries(
        bronze, rows, source, delivery_time_col, run
    ).items():
        run.audit(load, partial(bronze.append, delivery, run.context, load.source))
