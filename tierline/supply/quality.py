"""Comparisons, integrity checks and profiling for the supply tables. Results are not written to storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierline.ledger.watermarks import summarize_late_arrivals
from tierline.operators import history, profile
from tierline.operators.bounds import get_latest_snapshot, get_earliest_snapshot
from tierline.operators.changes import diff_keyless, diff_snapshots
from tierline.operators.reconcile import reconcile_content, reconcile_counts
from tierline.supply.model import (
    ITEM_KEY,
    ITEM_ORDER,
    ITEM_PAYLOAD,
    RAW_SOURCES,
    item_extracts,
    read_table,
)

JOIN_COLUMNS = ("po_id", "sku_id", "supplier_id", "site_code")
HOT_KEY_MIN_SHARE = 0.015


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type of each item key between the earliest and latest extracts."""
    extracts = item_extracts(spark, data_dir)
    return diff_snapshots(
        extracts.oldest(), extracts.newest(), ITEM_KEY, ITEM_PAYLOAD, ITEM_ORDER
    )


def keyless_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand rows whose occurrence counts differ between the earliest and latest snapshots."""
    demand = read_table(spark, data_dir, "demand_history")
    earliest_df = get_earliest_snapshot(demand, "delivered_on")
    latest_df = get_latest_snapshot(demand, "delivered_on")
    return diff_keyless(
        earliest_df.drop("delivered_on"), latest_df.drop("delivered_on")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate item keys per extract, whether their rows conflict, and which row a merge keeps."""
    return item_extracts(spark, data_dir).repeated_keys("extract_row_id")


def hash_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item changes that a row hash comparison would miss."""
    return item_extracts(spark, data_dir).hash_blind_spots()


def reconcile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the earliest extract's key counts with active silver rows by site, in snapshot and incremental modes."""
    silver = read_table(spark, data_dir, "sku_silver")
    return reconcile_counts(
        item_extracts(spark, data_dir).oldest(), silver, ITEM_KEY, by=["site_code"]
    )


def reconcile_silver_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item keys with mismatches between the latest extract and the active silver rows."""
    silver = read_table(spark, data_dir, "sku_silver")
    return reconcile_content(
        item_extracts(spark, data_dir).newest(),
        silver,
        ITEM_KEY,
        ITEM_PAYLOAD,
        ITEM_ORDER,
    )


def silver_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item keys with invalid SCD2 history, with counts for each type of violation."""
    return history.find_invalid_history_keys(
        read_table(spark, data_dir, "sku_silver"), ITEM_KEY
    )


def silver_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item versions with incorrect stored hashes, along with the expected hashes."""
    return history.find_hash_mismatches(
        read_table(spark, data_dir, "sku_silver"), ITEM_KEY
    )


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the late order updates missed by a nightly run-time watermark and the lookback required."""
    updates = read_table(spark, data_dir, "po_line_updates")
    return summarize_late_arrivals(
        updates, "update_id", changed_at="row_update_stp", arrived_at="arrived_at"
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts per source column, for choosing keys and watermarks."""
    profiles = [
        profile.column_profile(read_table(spark, data_dir, source)).select(
            lit(source).alias("source_table"), "*"
        )
        for source in RAW_SOURCES
    ]
    return reduce(DataFrame.unionByName, profiles).drop("column_no")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join key values in the order updates."""
    return profile.find_frequent_values(
        read_table(spark, data_dir, "po_line_updates"), JOIN_COLUMNS, HOT_KEY_MIN_SHARE
    )
