"""Compare supply jobs that have no SQL equivalent with Python reference implementations on the same tables."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import xxhash

from tests import plain_files
from tests.helpers import CLOCK, assert_rows_equal, bag, query_duckdb, tables_in
from tierline.supply import bronze, landed, operations, quality
from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD, LINE_KEY, RAW_SOURCES


def reference_row_hash(row, columns):
    state = 42
    for value in (row[name] for name in sorted(columns) if row[name] is not None):
        text = (
            str(value).rstrip("0")
            if isinstance(value, datetime) and value.microsecond
            else str(value)
        )
        state = xxhash.xxh64_intdigest(text.encode(), state)
    return str(state - 2**64 if state >= 2**63 else state)


def test_bronze_order_changes_include_key_and_row_hashes(spark, data_dir):
    expected = [
        (
            *row.values(),
            reference_row_hash(row, LINE_KEY),
            reference_row_hash(row, row.keys() - LINE_KEY),
            CLOCK,
            "run_1",
        )
        for row in query_duckdb(data_dir, "FROM po_line_updates")
    ]
    assert_rows_equal(bronze.load_table_to_bronze(spark, data_dir), expected)


def test_keyless_rows_hash_every_column(spark, data_dir):
    expected = [
        (*row.values(), "NA", reference_row_hash(row, row))
        for row in query_duckdb(data_dir, "FROM demand_history")
    ]
    assert_rows_equal(bronze.keyless_hash(spark, data_dir), expected)


def test_link_table_rows_hash_only_key_columns(spark, data_dir):
    links = query_duckdb(
        data_dir, "SELECT DISTINCT supplier_id, sku_id, site_code FROM po_line_updates"
    )
    expected = [
        (*row.values(), reference_row_hash(row, row), "-7444071767201028348")
        for row in links
    ]
    assert_rows_equal(bronze.all_key_hash(spark, data_dir), expected)


def test_hash_audit_reports_exactly_the_mismatched_hashes(spark, data_dir):
    expected = []
    for row in query_duckdb(data_dir, "FROM sku_silver"):
        hashes = reference_row_hash(row, ITEM_KEY), reference_row_hash(
            row, ITEM_PAYLOAD
        )
        hash_matches = hashes[0] == row["composite_hash"], hashes[1] == row["row_hash"]
        if not all(hash_matches):
            expected.append(
                (
                    row["sku_id"],
                    row["site_code"],
                    row["sv_start_stp"],
                    *hashes,
                    *hash_matches,
                )
            )
    assert expected
    assert_rows_equal(quality.silver_hash_audit(spark, data_dir), expected)


def test_infers_schema_per_file(spark, data_dir):
    expected = []
    for file in query_duckdb(
        data_dir, "FROM landed_files WHERE file_path LIKE '%.csv'"
    ):
        header, records = plain_files.split(file["file_bytes"], file["src_delimiter"])
        for index, name in enumerate(header):
            values = [
                record[index] for record in records if record[index:] and record[index]
            ]
            expected.append(
                (
                    file["file_path"],
                    index + 1,
                    name,
                    len(values),
                    plain_files.inferred_type(values),
                )
            )
    assert_rows_equal(landed.infer_file_schemas(spark, data_dir), expected)


def test_file_load_log_counts_records_in_files_and_archives(spark, data_dir):
    expected = []
    for file in query_duckdb(data_dir, "FROM landed_files"):
        path, data = file["file_path"], file["file_bytes"]
        path_match = re.fullmatch(r".*/(.*)\.csv(\.zip)?", path)
        if path_match and (
            csv_bytes := (
                plain_files.read_first_csv_member(data) if path_match[2] else data
            )
        ):
            record_count = len(plain_files.split(csv_bytes, file["src_delimiter"])[1])
            source = (
                path_match[1],
                "goods_receipt",
                file["source_system"],
                "SNAPSHOT",
                path,
            )
            expected.append((CLOCK, *source, len(csv_bytes), "SUCCESS", record_count))
    assert_rows_equal(landed.file_load_log(spark, data_dir), expected)


def test_log_errors_appends_one_row_per_failed_load(spark, data_dir):
    actual = operations.log_errors(spark, data_dir).collect()
    existing = tables_in(data_dir).sql("FROM error_log").fetchall()
    expected_appended = tables_in(data_dir).sql(
        """SELECT job_id, run_id, (SELECT min(job_name) FROM job_mtdt j WHERE j.job_id = l.job_id),
                  'Load failed: ' || target_object, 'ERROR', layer, TIMESTAMP '2025-01-01'
           FROM object_run_stats l WHERE lower(status) = 'failed'"""
    )
    appended = list((bag(actual) - bag(existing)).elements())
    assert (
        len({row.error_id for row in actual})
        == len(actual)
        == len(existing) + len(appended)
    )
    assert all(re.fullmatch(r"err_[0-9a-f-]{36}", row[0]) for row in appended)
    assert bag(row[1:] for row in appended) == bag(expected_appended.fetchall())


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    profile = quality.approx_source_profile(spark, data_dir).collect()
    all_columns = [
        (table, name)
        for table in RAW_SOURCES
        for name in tables_in(data_dir).table(table).columns
    ]
    assert bag(row[:2] for row in profile) == bag(all_columns)
    for table, name, row_count, null_count, estimate in profile:
        counts_sql = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {table}"
        [(expected_rows, expected_nulls, expected_distinct)] = (
            tables_in(data_dir).sql(counts_sql).fetchall()
        )
        assert (row_count, null_count) == (expected_rows, expected_nulls)
        assert estimate == pytest.approx(expected_distinct, rel=0.05, abs=2)


def test_finds_all_hot_keys_with_exact_counts(spark, data_dir):
    updates = query_duckdb(data_dir, "FROM po_line_updates")
    expected = [
        (name, None if value is None else str(value), count, len(updates))
        for name in quality.JOIN_COLUMNS
        for value, count in Counter(row[name] for row in updates).items()
        if count >= quality.HOT_KEY_MIN_SHARE * len(updates)
    ]
    assert_rows_equal(quality.approx_hot_keys(spark, data_dir), expected)


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for run in query_duckdb(data_dir, "FROM job_run_stats WHERE end_ts >= start_ts"):
        job_id = (
            int(run["job_id"])
            if re.fullmatch(r" *[0-9]{1,18} *", run["job_id"] or "")
            else None
        )
        durations[job_id].append((run["end_ts"] - run["start_ts"]).total_seconds())
    actual = operations.approx_run_durations(spark, data_dir).collect()
    assert bag(row[:3] for row in actual) == bag(
        (job_id, len(values), max(values)) for job_id, values in durations.items()
    )
    for row in actual:
        sorted_durations = sorted(durations[row.job_id])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * row.runs), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.runs), row.runs)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def held_out(data_dir, condition, value_expr, aggregate):
    """Pair each held-out load with a baseline aggregated from its target's training values (all targets if unseen)."""
    loads = query_duckdb(
        data_dir,
        f"SELECT DISTINCT *, {value_expr} AS value FROM object_run_stats WHERE {condition}",
    )
    train_by_target = defaultdict(list)
    for load in loads:
        if load["load_timestamp"] < operations.TRAIN_BEFORE:
            train_by_target[load["target_object"]].append(load["value"])
    all_train_values = [
        value for values in train_by_target.values() for value in values
    ]
    held_out_loads = [
        load for load in loads if load["load_timestamp"] >= operations.TRAIN_BEFORE
    ]
    return [
        (load, aggregate(train_by_target.get(load["target_object"], all_train_values)))
        for load in held_out_loads
    ]


def identity(load):
    return (
        load["audit_id"],
        load["target_object"],
        load["load_timestamp"],
        load["value"],
    )


def test_volume_model_beats_median_baseline_on_held_out_loads(spark, data_dir):
    holdout = held_out(
        data_dir,
        "lower(status) = 'success' AND records_read >= 0",
        "records_read",
        statistics.median,
    )
    scored = operations.learn_load_volume(spark, data_dir).collect()
    errors = [
        abs(math.log1p(row.records_read) - math.log1p(row.expected_rows))
        for row in scored
    ]
    assert bag(row[:4] for row in scored) == bag(identity(load) for load, _ in holdout)
    assert [row.unusual for row in scored] == [error > math.log(5) for error in errors]
    assert sum(errors) < sum(
        abs(math.log1p(load["value"]) - math.log1p(median)) for load, median in holdout
    )


def test_risk_model_beats_failure_rate_baseline_on_held_out_loads(spark, data_dir):
    holdout = held_out(
        data_dir,
        "lower(status) IN ('success', 'failed')",
        "lower(status) = 'failed'",
        statistics.fmean,
    )
    scored = operations.learn_load_failure_risk(spark, data_dir).collect()
    assert bag(row[:4] for row in scored) == bag(identity(load) for load, _ in holdout)
    assert all(0 <= row.risk <= 1 for row in scored)
    assert sum((row.risk - row.failed) ** 2 for row in scored) < sum(
        (rate - load["value"]) ** 2 for load, rate in holdout
    )
