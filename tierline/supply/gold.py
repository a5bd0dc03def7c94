"""Jobs that build the gold tables of the supply schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    trim,
    upper,
    when,
)

from tierline.context import FAILED, SUCCESS, Layer
from tierline.frames import create_local_df
from tierline.functions.columns import total
from tierline.ledger.store import Load
from tierline.operators.graphs import find_terminal_nodes
from tierline.operators.history import point_in_time_lookup
from tierline.operators.keys import latest_per_key
from tierline.operators.layers import active_rows, select_gold_rows
from tierline.plans.gold import gold_table_names, pending_changes
from tierline.plans.keyed import KeyedTable
from tierline.supply.model import ITEM_KEY, LINE_KEY, LINE_ORDER, read_table
from tierline.supply.workspace import FIXED_RUN_TIME, Workspace

MONEY_TYPE = "decimal(38,2)"
OPEN_STATUSES = ("OPEN", "CONFIRMED")


def load_source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order changes through bronze, silver and gold in one audited run.

    Gold holds the line count, quantity and value per status, and whether the upstream loads reconciled.
    """
    workspace = Workspace(spark)
    updates = read_table(spark, data_dir, "po_line_updates")
    bronze = workspace.bronze("po_line", LINE_KEY)
    silver = workspace.line_silver()
    gold = workspace.gold("po_status")
    with workspace.run(Layer.GOLD) as run:
        bronze_load = Load("po_line_updates", bronze.table.name, layer=Layer.BRONZE)
        bronze_result = run.audit(
            bronze_load, lambda: bronze.replace(updates, run.context)
        )
        silver_load = Load(bronze.table.name, silver.table.name, layer=Layer.SILVER)
        bronze_df = bronze.table.read()
        silver_result = run.audit(
            silver_load,
            lambda: silver.merge_versions(bronze_df, run.context, full_snapshot=True),
        )

        order_lines = select_gold_rows(silver.live_rows())
        summary = order_lines.groupBy(_normalized_status().alias("line_status")).agg(
            count("*").alias("line_count"),
            total("quantity").alias("total_quantity"),
            total(_line_value()).cast(MONEY_TYPE).alias("total_value"),
            lit(
                SUCCESS
                if bronze_result.succeeded and silver_result.succeeded
                else FAILED
            ).alias("load_status"),
        )
        run.audit(Load(silver.table.name, gold.name), lambda: gold.replace(summary))
    return gold.read()


def load_gold_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial control-table-driven load of the item master, a full load of all active silver rows."""
    workspace = Workspace(spark)
    silver_df = read_table(spark, data_dir, "sku_silver")
    gold = workspace.gold("sku_master")
    control = workspace.environment.gold_control
    control.seed(create_local_df(spark, [("SKU_MASTER",)], "table_name string"))
    with workspace.run(Layer.GOLD) as run:
        run.audit(
            Load("sku_silver", gold.name),
            lambda: control.load(KeyedTable(gold, ITEM_KEY), silver_df, run.context),
        )
    return gold.read()


def gold_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that the next control-table-driven load would upsert and delete in each gold item table."""
    item_mappings = read_table(spark, data_dir, "table_mtdt").filter(
        col("source_table") == "sku_silver"
    )
    control_df = read_table(spark, data_dir, "gold_control_tbl")
    silver_df = read_table(spark, data_dir, "sku_silver")
    return pending_changes(
        gold_table_names(item_mappings), control_df, silver_df, ITEM_KEY
    )


def gold_cost_at_update_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order change with its item's point-in-time cost and the resulting price variance."""
    required_columns = (
        "update_id",
        *ITEM_KEY,
        "row_update_stp",
        "quantity",
        "unit_price",
    )
    updates = read_table(spark, data_dir, "po_line_updates").select(*required_columns)
    updates_with_cost = point_in_time_lookup(
        updates,
        read_table(spark, data_dir, "sku_silver"),
        ITEM_KEY,
        "row_update_stp",
        "unit_cost",
    )
    price_variance = col("quantity") * (col("unit_price") - col("unit_cost"))
    facts = updates_with_cost.select(
        "update_id",
        *ITEM_KEY,
        col("sv_start_stp").alias("version_start"),
        "unit_cost",
        price_variance.cast(MONEY_TYPE).alias("price_variance"),
    )
    return _publish_and_read_back(spark, "po_line_cost", facts.distinct())


def gold_order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open and overdue order value by supplier and site (level 0), supplier (1) and grand total (2)."""
    required_columns = (
        "supplier_id",
        "site_code",
        "line_status",
        "due_date",
        "quantity",
        "unit_price",
    )
    updates = read_table(spark, data_dir, "po_line_updates").select(
        *LINE_KEY, *LINE_ORDER, *required_columns
    )
    open_lines = latest_per_key(updates, LINE_KEY, LINE_ORDER).filter(
        _normalized_status().isin(*OPEN_STATUSES)
    )
    totals = open_lines.rollup("supplier_id", "site_code").agg(
        bit_count(grouping_id()).alias("total_level"),
        count("*").alias("line_count"),
        total(_line_value()).cast(MONEY_TYPE).alias("open_value"),
        total(when(col("due_date") < FIXED_RUN_TIME.date(), _line_value()))
        .cast(MONEY_TYPE)
        .alias("overdue_value"),
    )
    output_df = totals.select(
        "total_level",
        "supplier_id",
        "site_code",
        "line_count",
        "open_value",
        "overdue_value",
    )
    return _publish_and_read_back(spark, "open_order_value", output_df)


def gold_sku_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced item to its final successor, flagging replacement chains that lead to a cycle."""
    replaced_items = active_rows(read_table(spark, data_dir, "sku_silver")).dropna(
        subset=["sku_id", "replaced_by"]
    )
    successors = replaced_items.groupBy(col("sku_id").alias("node")).agg(
        F.min("replaced_by").alias("successor")
    )
    final_successors = find_terminal_nodes(successors).select(
        col("node").alias("sku_id"),
        col("end").alias("final_sku_id"),
        col("hops").cast("int"),
        col("end").isNull().alias("in_loop"),
    )
    return _publish_and_read_back(spark, "sku_successor", final_successors)


def _normalized_status() -> Column:
    return upper(trim("line_status"))


def _line_value() -> Column:
    return col("quantity") * col("unit_price")


def _publish_and_read_back(
    spark: SparkSession, table_name: str, df: DataFrame
) -> DataFrame:
    gold = Workspace(spark).gold(table_name)
    gold.replace(df)
    return gold.read()
