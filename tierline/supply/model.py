"""Keys and columns of the supply-chain sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierline.functions.times import format_timestamp
from tierline.operators.changes import SnapshotSeries
from tierline.sources.files import read_folder

# The stock item master: nightly extracts in sku_extracts, version history in sku_silver.
ITEM_KEY = ("sku_id", "site_code")
ITEM_PAYLOAD = (
    "sku_name",
    "sku_status",
    "supplier_id",
    "unit_cost",
    "buyer",
    "planner",
    "replaced_by",
)
ITEM_ORDER = ("extract_row_id",)

# Purchase order lines: each row of po_line_updates holds a line's full state after the update.
LINE_KEY = ("po_id", "line_no")
LINE_PAYLOAD = (
    "sku_id",
    "site_code",
    "supplier_id",
    "quantity",
    "unit_price",
    "line_status",
    "due_date",
    "note",
)
LINE_ORDER = ("row_update_stp", "update_id")

# Schema of the goods receipt files in landed_files.
RECEIPT_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType()),
        StructField("po_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("received_at", TimestampNTZType()),
        StructField("remark", StringType()),
    ]
)

RAW_SOURCES = ("sku_extracts", "po_line_updates", "demand_history")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_folder(spark, f"{data_dir}/{table_name}.parquet")


def item_extracts(spark: SparkSession, data_dir: str) -> SnapshotSeries:
    """Read the nightly item master extracts as a snapshot series."""
    return SnapshotSeries(
        read_table(spark, data_dir, "sku_extracts"),
        "extract_ts",
        ITEM_KEY,
        ITEM_PAYLOAD,
        ITEM_ORDER,
    )


def for_display(versions: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, formatting ``sv_end_stp`` as a string since its high date overflows pandas timestamps."""
    return versions.withColumn("sv_end_stp", format_timestamp("sv_end_stp")).select(
        *columns
    )
