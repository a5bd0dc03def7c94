"""Jobs that build and maintain the item and order line silver tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tierline.context import INCREMENTAL, Layer
from tierline.functions.times import instant
from tierline.ledger.store import Load
from tierline.operators import history
from tierline.operators.changes import distinct_snapshot_times
from tierline.operators.layers import strip
from tierline.operators.merges import TIMES_WRITTEN
from tierline.plans.silver import SilverTable
from tierline.schemas import VERSION_COLUMNS
from tierline.supply.model import (
    ITEM_KEY,
    ITEM_PAYLOAD,
    LINE_KEY,
    LINE_PAYLOAD,
    for_display,
    item_extracts,
    read_table,
)
from tierline.supply.workspace import FIXED_RUN_TIME, SCHEMA, Workspace

MIDYEAR_LOAD = datetime(2024, 7, 1, 2)
LAST_GOOD_LOAD = datetime(2024, 10, 1, 2)

_ITEM_INTERVAL_COLUMNS = (*ITEM_KEY, *ITEM_PAYLOAD, "sv_start_stp", "sv_end_stp")
_FLAG_COLUMNS = ("sv_delt_flg", "sv_curr_vrsn_flg")


def silver_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest item extract through bronze into an empty silver table, creating one open version per key."""
    workspace = Workspace(spark)
    silver = workspace.item_silver()
    _merge_extract(
        workspace, item_extracts(spark, data_dir).newest(), silver, FIXED_RUN_TIME
    )
    return for_display(
        silver.table.read(), *ITEM_KEY, *ITEM_PAYLOAD, "bz_run_id", *VERSION_COLUMNS
    )


def load_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest item extract into the existing SCD2 history, effective at its extract timestamp.

    New keys open a version, changed keys close the current version and open another, and missing keys are soft-deleted.
    """
    workspace = Workspace(spark)
    extracts = item_extracts(spark, data_dir)
    silver = workspace.item_silver()
    silver.replace(read_table(spark, data_dir, "sku_silver"))
    extract_ts = extracts.rows.agg(F.min("extract_ts")).first()[0] or FIXED_RUN_TIME
    _merge_extract(
        workspace,
        extracts.rows.filter(col("extract_ts") == instant(extract_ts)),
        silver,
        extract_ts,
    )
    return for_display(
        silver.table.read(), *_ITEM_INTERVAL_COLUMNS, "sv_update_stp", *_FLAG_COLUMNS
    )


def merge_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order updates in quarterly batches. A late-arriving row never overwrites a newer one."""
    workspace = Workspace(spark)
    updates = read_table(spark, data_dir, "po_line_updates")
    silver = workspace.line_silver()
    with workspace.run(Layer.SILVER) as run:
        for quarter_end, batch in _split_by_quarter(updates):
            upsert = partial(
                silver.upsert, batch, run.context.at(quarter_end), count_writes=True
            )
            run.audit(Load("po_line_updates", silver.table.name, INCREMENTAL), upsert)
    return silver.table.read().select(*updates.columns, TIMES_WRITTEN)


def merge_scd2_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order line updates into SCD2 history at each quarter end. Unchanged lines keep their current version."""
    workspace = Workspace(spark)
    silver = workspace.line_silver(LINE_PAYLOAD)
    with workspace.run(Layer.SILVER) as run:
        for quarter_end, batch in _split_by_quarter(
            read_table(spark, data_dir, "po_line_updates")
        ):
            merge = partial(silver.merge_versions, batch, run.context.at(quarter_end))
            run.audit(Load("po_line_updates", silver.table.name, INCREMENTAL), merge)
    return for_display(
        silver.table.read(),
        *LINE_KEY,
        *LINE_PAYLOAD,
        "sv_start_stp",
        "sv_end_stp",
        "sv_curr_vrsn_flg",
    )


def merge_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full item history, including soft deletes, from all retained extracts in one load."""
    workspace = Workspace(spark)
    extracts = item_extracts(spark, data_dir)
    silver = workspace.item_silver()
    with workspace.run(Layer.SILVER) as run:
        run.audit(
            Load("sku_extracts", silver.table.name),
            lambda: silver.rebuild(extracts, run.context),
        )
    return for_display(silver.table.read(), *_ITEM_INTERVAL_COLUMNS, *_FLAG_COLUMNS)


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master as of the 1 July load, without the hash and version columns."""
    return strip(
        history.as_of(read_table(spark, data_dir, "sku_silver"), MIDYEAR_LOAD),
        Layer.GOLD,
    )


def silver_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item history with adjacent or overlapping versions of the same payload merged into one interval."""
    workspace = Workspace(spark)
    compacted_table = workspace.warehouse.table(
        workspace.catalog(Layer.SILVER), SCHEMA, "sku_master_compacted"
    )
    compacted_table.replace(
        history.compact(
            read_table(spark, data_dir, "sku_silver"), ITEM_KEY, ITEM_PAYLOAD
        )
    )
    return for_display(compacted_table.read(), *_ITEM_INTERVAL_COLUMNS, "rows_merged")


def silver_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the item master back to the 1 October load so that later loads can be rerun."""
    silver = Workspace(spark).item_silver()
    silver.replace(read_table(spark, data_dir, "sku_silver"))
    silver.roll_back(LAST_GOOD_LOAD)
    return for_display(
        silver.table.read(), *_ITEM_INTERVAL_COLUMNS, "sv_update_stp", *_FLAG_COLUMNS
    )


def _merge_extract(
    workspace: Workspace,
    extract: DataFrame,
    silver: SilverTable,
    effective_ts: datetime,
) -> None:
    bronze = workspace.bronze("sku_master", ITEM_KEY)
    with workspace.run(Layer.SILVER) as run:
        context = run.context.at(effective_ts)
        bronze_load = Load("sku_extracts", bronze.table.name, layer=Layer.BRONZE)
        if run.audit(bronze_load, lambda: bronze.replace(extract, context)).succeeded:
            silver_load = Load(bronze.table.name, silver.table.name)
            run.audit(
                silver_load,
                lambda: silver.merge_versions(
                    bronze.table.read(), context, full_snapshot=True
                ),
            )


def _split_by_quarter(updates: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield (quarter end, batch) for each calendar quarter in which updates arrived, in chronological order."""
    arrived_at = col("arrived_at")
    quarter_starts = distinct_snapshot_times(
        updates.select(trunc(arrived_at.cast("date"), "quarter").alias("day")), "day"
    )
    for quarter_start in list(quarter_starts) or [FIXED_RUN_TIME.date()]:
        start = datetime.combine(quarter_start, time.min)
        end = (start + timedelta(days=92)).replace(day=1)
        yield end, updates.filter(
            (arrived_at >= instant(start)) & (arrived_at < instant(end))
        )
