"""Jobs that export supply data to downstream systems and read the output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import INCREMENTAL, Layer
from tierline.ledger.store import Load
from tierline.operators.layers import select_gold_rows
from tierline.plans.deliveries import export_feed
from tierline.sinks.exports import FileFormat, export_files
from tierline.supply.model import item_extracts, read_table
from tierline.supply.workspace import Workspace

CONFIDENTIAL_COLUMNS = ("Buyer", "planner", "UNIT_COST", "margin")


def export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order changes, including multi-line notes, as pipe-delimited text and read them back."""
    return _export_and_read_back(
        spark, data_dir, "po_line_updates", FileFormat("csv", delimiter="|")
    )


def export_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item extracts as zipped CSV files and read them back."""
    return _export_and_read_back(
        spark, data_dir, "sku_extracts", FileFormat("csv", zipped=True)
    )


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the active items without confidential columns twice; the second write overwrites the first."""
    workspace = Workspace(spark)
    public_table = workspace.warehouse.table(
        workspace.catalog(Layer.EXPORT), "shared", "sku_public"
    )
    public_df = select_gold_rows(
        read_table(spark, data_dir, "sku_silver"), CONFIDENTIAL_COLUMNS
    )
    with workspace.run(Layer.EXPORT) as run:
        for _ in range(2):
            run.audit(
                Load("sku_silver", public_table.name),
                lambda: public_table.replace(public_df),
            )
    return public_table.read()


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inserts, updates and deletes between item extracts as a change feed and read it back."""
    workspace = Workspace(spark)
    extracts = item_extracts(spark, data_dir)
    path = (workspace.folder / "outbound/sku_changes").path
    file_format = FileFormat("parquet")
    with workspace.run(Layer.EXPORT) as run:
        run.audit(
            Load("sku_extracts", path, INCREMENTAL),
            lambda: export_feed(extracts, path, file_format),
        )
    return file_format.read(spark, path, extracts.feed_schema())


def _export_and_read_back(
    spark: SparkSession, data_dir: str, table_name: str, file_format: FileFormat
) -> DataFrame:
    workspace = Workspace(spark)
    source_df = read_table(spark, data_dir, table_name)
    path = (workspace.folder / "outbound" / table_name).path
    with workspace.run(Layer.EXPORT) as run:
        run.audit(
            Load(table_name, path), lambda: export_files(source_df, path, file_format)
        )
    return file_format.read(spark, path, source_df.schema)
