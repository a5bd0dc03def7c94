"""Jobs that ingest the supply sources into the bronze layer."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from tierline.context import INCREMENTAL, Layer
from tierline.functions.times import instant
from tierline.ledger.store import Load
from tierline.mapping import TableMapping
from tierline.operators.conform import conform_leniently
from tierline.operators.layers import add_bronze_audit_columns
from tierline.schemas import HASH_COLUMNS
from tierline.sources.reader import SourceReader
from tierline.supply.model import ITEM_KEY, LINE_KEY, item_extracts, read_table
from tierline.supply.workspace import Workspace, run_context

# Arrival cutoffs for the four incremental runs; None means all rows have arrived.
INCREMENTAL_RUNS = (datetime(2024, 5, 1), datetime(2024, 9, 1), None, None)
WEEKLY_DEMAND_SCHEMA = "week_start date, sku_id bigint, site_code string, units int, revenue decimal(12,2), promo_flag boolean"


def load_table_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order changes by table name and write them to bronze with hash and audit columns."""
    workspace = Workspace(spark)
    mapping = TableMapping(
        1,
        source_type="table",
        source_table="po_line_updates",
        primary_key="['PO_ID','line_no']",
    )
    reader = SourceReader(
        workspace.source_session(data_dir, [mapping.source_table]), workspace.warehouse
    )
    bronze = workspace.bronze("po_line", mapping.keys)
    with workspace.run(Layer.BRONZE) as run:
        source_df = reader.read(mapping, run.context)
        run.audit(
            Load(mapping.source_name, bronze.table.name),
            lambda: bronze.replace(source_df, run.context),
        )
    return bronze.table.read()


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order changes in four incremental runs, each appending available rows above the stored watermark.

    ``run_no`` identifies the run that loaded a row. Late rows at or below the watermark are never loaded.
    """
    workspace = Workspace(spark)
    updates = read_table(spark, data_dir, "po_line_updates")
    bronze = workspace.bronze("po_line", LINE_KEY)
    load = Load("po_line_updates", bronze.table.name, INCREMENTAL)
    for run_number, run_time in enumerate(INCREMENTAL_RUNS, start=1):
        available_updates = (
            updates.filter(col("arrived_at") < instant(run_time))
            if run_time
            else updates
        )
        with workspace.run(Layer.BRONZE, f"run_{run_number}") as run:
            run.audit(
                load,
                partial(
                    bronze.append_new, available_updates, "row_update_stp", run.context
                ),
            )
    run_no = substring_index("bz_run_id", "_", -1).cast("int").alias("run_no")
    return bronze.table.read().select("update_id", *LINE_KEY, "row_update_stp", run_no)


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest item extract, then fully overwrite it with the latest."""
    workspace = Workspace(spark)
    extracts = item_extracts(spark, data_dir)
    bronze = workspace.bronze("sku_master", ITEM_KEY)
    for run_id, extract in (("run_1", extracts.oldest()), ("run_2", extracts.newest())):
        with workspace.run(Layer.BRONZE, run_id) as run:
            run.audit(
                Load("sku_extracts", bronze.table.name),
                partial(bronze.replace, extract, run.context),
            )
    return bronze.table.read().select(*extracts.rows.columns, "bz_run_id")


def keyless_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash weekly demand, which has no primary key: the key hash is ``NA`` and the row hash covers every column."""
    demand = read_table(spark, data_dir, "demand_history")
    return add_bronze_audit_columns(demand, [], run_context()).select(
        *demand.columns, *HASH_COLUMNS
    )


def all_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash distinct supplier, item and site combinations. Every column is in the key, so the row hash is constant."""
    supplier_items = (
        read_table(spark, data_dir, "po_line_updates")
        .select("supplier_id", *ITEM_KEY)
        .distinct()
    )
    return add_bronze_audit_columns(
        supplier_items, supplier_items.columns, run_context()
    ).select(*supplier_items.columns, *HASH_COLUMNS)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw weekly demand to its gold table's types and column order, listing the columns that fail to cast."""
    target = (
        Workspace(spark)
        .gold("weekly_demand")
        .create(StructType.fromDDL(WEEKLY_DEMAND_SCHEMA))
    )
    return conform_leniently(
        read_table(spark, data_dir, "demand_history"), target.schema
    )
