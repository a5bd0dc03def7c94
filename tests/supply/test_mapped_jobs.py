"""Compare the mapping-driven supply jobs with the results of evaluating each mapping in DuckDB."""

import ast

import duckdb

from tests.helpers import assert_rows_equal, query_duckdb, tables_in
from tierline.schemas import HASH_COLUMNS, VERSION_COLUMNS
from tierline.supply import mapped_jobs, nights
from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD


def fetch_job_mappings(data_dir, job_name):
    job_ids_sql = f"SELECT job_id FROM job_mtdt WHERE job_name = '{job_name}'"
    return query_duckdb(
        data_dir, f"FROM table_mtdt WHERE active_flag AND job_id IN ({job_ids_sql})"
    )


def stored_sql(mapping):
    sql = mapping["transformation_code"]
    return sql if sql and sql.strip().lower() not in ("", "null") else None


def read_mapping_source(data_dir, mapping):
    """Return the mapping's source as a DuckDB relation, or ``None`` if it cannot be read."""
    try:
        return tables_in(data_dir).sql(
            stored_sql(mapping) or f"FROM {mapping['source_table']}"
        )
    except duckdb.Error:
        return None


def parse_name_set(text):
    return {name.lower() for name in ast.literal_eval((text or "").strip() or "[]")}


def build_select_list(source, mapping, extra_exclusions=()):
    excluded_columns = parse_name_set(mapping["target_exclusions"]) | set(
        extra_exclusions
    )
    return ",".join(name for name in source.columns if name not in excluded_columns)


def test_bronze_job_loads_valid_mappings_and_fails_invalid_ones(spark, data_dir):
    expected = []
    for mapping in fetch_job_mappings(data_dir, "supply_bronze"):
        source = read_mapping_source(data_dir, mapping)
        row_count = 0
        status = "FAILED"
        is_table = str(mapping["source_type"]).lower() == "table"
        if (
            is_table
            and source is not None
            and parse_name_set(mapping["primary_key"]) <= set(source.columns)
        ):
            if str(mapping["load_type"]).upper() == "INCREMENTAL":
                source = source.filter(f"{mapping['watermark_column']} > '1900-01-01'")
            row_count, status = len(source), "SUCCESS"
        expected.append(
            (mapping["id"], mapping["target_table"], row_count, row_count, status)
        )
    assert {row[-1] for row in expected} == {"SUCCESS", "FAILED"}
    assert_rows_equal(
        mapped_jobs.run_bronze_job(spark, data_dir),
        [(*row, "FAILED") for row in expected],
    )


def test_silver_job_keeps_one_active_row_per_key(spark, data_dir):
    expected = []
    for mapping in fetch_job_mappings(data_dir, "supply_silver"):
        source = read_mapping_source(data_dir, mapping)
        keys = parse_name_set(mapping["primary_key"])
        outcome = (0, 0, "FAILED")
        if (
            source is not None
            and keys
            and keys <= set(source.columns)
            and mapping["scd"] in ("1", "2")
        ):
            distinct_key_count = len(source.select(*keys).distinct())
            if mapping["watermark_column"] or distinct_key_count == len(source):
                outcome = (len(source), distinct_key_count, "SUCCESS")
        expected.append((mapping["id"], mapping["target_table"], *outcome))
    assert_rows_equal(mapped_jobs.run_silver_job(spark, data_dir), expected)


def test_gold_job_keeps_active_rows_and_business_columns(spark, data_dir):
    expected = []
    for mapping in fetch_job_mappings(data_dir, "supply_gold"):
        source = read_mapping_source(data_dir, mapping)
        outcome = (None, 0, "FAILED")
        if source is not None:
            if "sv_delt_flg" in source.columns:
                source = source.filter("sv_delt_flg = 'N' AND sv_curr_vrsn_flg = 'Y'")
            outcome = (
                build_select_list(source, mapping, HASH_COLUMNS + VERSION_COLUMNS),
                len(source),
                "SUCCESS",
            )
        expected.append((mapping["id"], mapping["target_table"], *outcome))
    assert_rows_equal(mapped_jobs.run_gold_job(spark, data_dir), expected)


def test_export_job_writes_files_and_tables(spark, data_dir):
    expected = []
    for mapping in fetch_job_mappings(data_dir, "supply_export"):
        source, file_type = (
            read_mapping_source(data_dir, mapping),
            mapping["export_file_type"],
        )
        outcome = (None, None, None, "FAILED")
        if file_type is None or file_type.lower() in ("csv", "json", "parquet", "orc"):
            counts = [
                len(source) if target else None
                for target in (file_type, mapping["export_table_name"])
            ]
            outcome = (build_select_list(source, mapping), *counts, "SUCCESS")
        expected.append((mapping["id"], *outcome))
    assert_rows_equal(mapped_jobs.run_export_job(spark, data_dir), expected)


def test_scan_stored_sql_profiles_each_column(spark, data_dir):
    expected = []
    for mapping in filter(stored_sql, query_duckdb(data_dir, "FROM table_mtdt")):
        source = read_mapping_source(data_dir, mapping)
        if source is None:
            expected.append((mapping["id"], 0, None, None, None, "FAILED"))
            continue
        rows = source.fetchall()
        for index, name in enumerate(source.columns):
            expected.append(
                (
                    mapping["id"],
                    index + 1,
                    name,
                    len(rows),
                    sum(r[index] is None for r in rows),
                    "OK",
                )
            )
    assert_rows_equal(mapped_jobs.scan_stored_sql(spark, data_dir), expected)


def read_item_extracts(data_dir):
    """Map each extract timestamp to its (key, payload) rows, in read order."""
    extracts = {}
    for row in query_duckdb(
        data_dir, "FROM sku_extracts ORDER BY extract_ts, extract_row_id"
    ):
        item = tuple(
            tuple(map(row.get, columns)) for columns in (ITEM_KEY, ITEM_PAYLOAD)
        )
        extracts.setdefault(row["extract_ts"], []).append(item)
    return extracts


def build_item_histories(extracts):
    """Yield the active and closed SCD Type 2 versions after each extract."""
    active, closed = {}, []
    for run_number, (extract_ts, rows) in enumerate(extracts.items(), start=1):
        snapshot = dict(rows)
        for key in [
            key for key, (payload, *_) in active.items() if snapshot.get(key) != payload
        ]:
            payload, *load_metadata = active.pop(key)
            closed.append(
                (
                    *key,
                    *payload,
                    *load_metadata,
                    f"{extract_ts:%F %T}",
                    "N" if key in snapshot else "Y",
                    "N",
                )
            )
        active = {
            key: (payload, f"run_{run_number}", extract_ts)
            for key, payload in snapshot.items()
        } | active
        yield [
            (*key, *payload, *load_metadata)
            for key, (payload, *load_metadata) in active.items()
        ], list(closed)


def test_backfill_after_skipped_nightly_runs_preserves_all_versions(spark, data_dir):
    first, *_, last = build_item_histories(read_item_extracts(data_dir))
    expected = []
    for night, (active, closed) in ((1, first), (2, last)):
        expected += [
            (night, "silver", *version, "9999-12-31 23:59:59", "N", "Y")
            for version in active
        ]
        expected += [(night, "silver", *version) for version in closed]
        expected += [
            (night, "gold", *version[:-1], None, None, None, None) for version in active
        ]
    assert_rows_equal(nights.run_two_nights(spark, data_dir), expected)
