"""Compare each supply job's output with its reference SQL query, run in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from tierline.supply import (
    bronze,
    bronze_sql,
    exports,
    exports_sql,
    gold,
    gold_sql,
    landed,
    landed_sql,
    mapped_jobs,
    mapped_jobs_sql,
    nights,
    nights_sql,
    operations,
    operations_sql,
    provisioning,
    provisioning_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
)

JOBS = {
    bronze.load_incremental: bronze_sql.INCREMENTALLY_LOADED_CHANGES,
    bronze.load_snapshot: bronze_sql.LATEST_SNAPSHOT,
    bronze.conform_to_schema: bronze_sql.CONFORMED_DEMAND,
    exports.export_file: exports_sql.ALL_ORDER_CHANGES,
    exports.export_zip: exports_sql.EXTRACTS_WITHOUT_EMPTY_STRINGS,
    exports.export_table: exports_sql.PUBLIC_ITEMS,
    exports.export_change_feed: exports_sql.ITEM_CHANGE_FEED,
    gold.load_source_to_gold: gold_sql.ORDER_LINES_PER_STATUS,
    gold.load_gold_full: gold_sql.LIVE_ITEMS,
    gold.gold_pending_changes: gold_sql.PENDING_ITEM_CHANGES,
    gold.gold_cost_at_update_time: gold_sql.COSTED_ORDER_CHANGES,
    gold.gold_order_value_rollup: gold_sql.OPEN_ORDER_VALUE,
    gold.gold_sku_successors: gold_sql.FINAL_SUCCESSORS,
    landed.file_header_drift: landed_sql.DRIFTING_HEADERS,
    landed.file_redeliveries: landed_sql.REDELIVERED_FILES,
    mapped_jobs.validate_mappings: mapped_jobs_sql.MAPPING_PROBLEMS,
    mapped_jobs.load_order: mapped_jobs_sql.MAPPING_WAVES,
    operations.latest_watermark: operations_sql.SUCCESS_WATERMARKS,
    operations.lookup_watermark: operations_sql.MAPPING_WATERMARKS,
    operations.last_write_metrics: operations_sql.LATEST_COMMITS,
    operations.reconcile_bronze: operations_sql.BRONZE_COUNT_CHECKS,
    operations.job_audit_lifecycle: operations_sql.ROLLED_UP_RUNS,
    operations.object_audit: operations_sql.AUDITED_LOADS,
    operations.restart_plan: operations_sql.UNFINISHED_MAPPINGS,
    operations.job_run_summary: operations_sql.MONTHLY_JOB_SUMMARY,
    operations.target_freshness: operations_sql.TARGET_FRESHNESS,
    operations.failure_streaks: operations_sql.OUTAGES,
    operations.overlapping_runs: operations_sql.CONCURRENT_RUNS,
    operations.error_digest: operations_sql.RECURRING_ERRORS,
    operations.lineage_impact: operations_sql.DOWNSTREAM_OBJECTS,
    provisioning.create_layer_tables: provisioning_sql.LAYER_COLUMNS,
    provisioning.tag_tables: provisioning_sql.TABLE_TAGS,
    provisioning.seed_gold_control: provisioning_sql.SEEDED_GOLD_CONTROL,
    quality.detect_changes: quality_sql.ITEM_SNAPSHOT_DIFF,
    quality.keyless_snapshot_diff: quality_sql.DEMAND_DIFFERENCES,
    quality.duplicate_key_report: quality_sql.DUPLICATE_ITEM_KEYS,
    quality.hash_blind_spots: quality_sql.CHANGES_MISSED_BY_HASHES,
    quality.reconcile_silver: quality_sql.COUNTS_PER_SITE,
    quality.reconcile_silver_content: quality_sql.CONTENT_MISMATCHES,
    quality.silver_integrity_check: quality_sql.INVALID_ITEM_HISTORIES,
    quality.watermark_missed_rows: quality_sql.MISSED_CHANGES_PER_DAY,
    nights.rollback_through_gold: nights_sql.GOLD_ITEMS_AFTER_ROLLBACK,
    silver.silver_stamp: silver_sql.FIRST_ITEM_VERSIONS,
    silver.load_bronze_to_silver: silver_sql.ITEMS_AFTER_SNAPSHOT_MERGE,
    silver.merge_scd1: silver_sql.UPSERTED_ORDER_LINES,
    silver.merge_scd2_increment: silver_sql.QUARTERLY_ORDER_LINE_VERSIONS,
    silver.merge_snapshot_backfill: silver_sql.ITEM_HISTORY_FROM_EXTRACTS,
    silver.silver_as_of: silver_sql.ITEMS_AT_MIDYEAR,
    silver.silver_compact_versions: silver_sql.COMPACTED_ITEM_HISTORY,
    silver.silver_rollback: silver_sql.ROLLED_BACK_ITEMS,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])
