"""Jobs that inspect landed goods receipt files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.context import Layer
from tierline.plans.files import describe_files
from tierline.sources import inspection
from tierline.sources.blocks import blocks_from_bytes
from tierline.supply.model import RECEIPT_SCHEMA, read_table
from tierline.supply.workspace import SCHEMA, Workspace, run_context


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.filter(col("file_path").endswith(suffix)).drop("announced_at")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to expose schema drift between files."""
    return inspection.infer_column_types(
        blocks_from_bytes(
            filter_by_suffix(read_table(spark, data_dir, "landed_files"), ".csv")
        )
    )


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files whose header has missing, extra or reordered columns relative to the receipt schema."""
    return inspection.detect_header_drift(
        filter_by_suffix(read_table(spark, data_dir, "landed_files"), ".csv"),
        RECEIPT_SCHEMA.names,
    )


def file_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery by content or by name."""
    return inspection.find_redelivered_files(
        read_table(spark, data_dir, "landed_files")
    )


def file_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every loadable CSV file and archive with its source, uncompressed size and record count."""
    workspace = Workspace(spark)
    files = read_table(spark, data_dir, "landed_files")
    csv_files = filter_by_suffix(files, ".csv")
    zip_files = filter_by_suffix(files, ".csv.zip")
    blocks = blocks_from_bytes(csv_files).unionByName(
        blocks_from_bytes(zip_files, zipped=True)
    )
    load_info = workspace.warehouse.table(
        workspace.catalog(Layer.BRONZE), SCHEMA, "load_info"
    )
    load_info.append(describe_files(blocks, "goods_receipt", run_context()))
    return load_info.read()
