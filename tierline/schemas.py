"""Control table schemas and the audit columns of each layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema from whitespace-separated names. Columns not in ``column_types`` default to string."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


# One row per source-to-target load.
MAPPINGS_SCHEMA = _build_schema(
    """
    id source_type source_system_name source_system_dtls source_table source_schema source_catalog
    source_file_type source_file_path source_file_name
    target_type target_system_name target_system_dtls target_table target_schema target_catalog
    export_file_type export_file_path export_file_name export_table_name export_schema export_catalog
    transformation_code usecase primary_key connection_key watermark_column job_id active_flag
    load_type flow_type scd created_by src_delimiter trg_delimiter zip_details target_exclusions
    """,
    id=_LONG,
    job_id=_LONG,
    active_flag=BooleanType(),
)
JOBS_SCHEMA = _build_schema("job_description job_id job_name", job_id=_LONG)
GOLD_CONTROL = _build_schema(
    "table_name load_date is_history", load_date=_TIME, is_history=BooleanType()
)

# Audit ledger: runs, the loads within each run, and errors.
RUNS_SCHEMA = _build_schema(
    "audit_id job_id layer run_id status start_ts end_ts triggered_by execution_env",
    start_ts=_TIME,
    end_ts=_TIME,
)
LOADS_SCHEMA = _build_schema(
    """
    audit_id job_id mtdt_id layer run_id source_object target_object load_type
    records_read records_written load_timestamp status
    """,
    job_id=_LONG,
    mtdt_id=_LONG,
    records_read=_LONG,
    records_written=_LONG,
    load_timestamp=_TIME,
)
ERRORS_SCHEMA = _build_schema(
    "error_id job_id job_run_id job_name error_message level layer error_timestamp",
    job_id=_LONG,
    error_timestamp=_TIME,
)

# Metadata columns that loads add alongside the business columns.
LINEAGE_SCHEMA = _build_schema(
    "load_timestamp source_system source_file", load_timestamp=_TIME
)
LINEAGE_COLUMNS = tuple(LINEAGE_SCHEMA.names)
HASH_COLUMNS = ("composite_hash", "row_hash")
VERSION_COLUMNS = (
    "sv_start_stp",
    "sv_end_stp",
    "sv_add_stp",
    "sv_add_user_id",
    "sv_update_stp",
    "sv_update_user_id",
    "sv_delt_flg",
    "sv_curr_vrsn_flg",
)
# Not propagated to silver. Tierline only writes bz_add_stp; pre-existing tables may have the rest.
BRONZE_AUDIT_COLUMNS = (
    "bz_start_stp",
    "bz_end_stp",
    "bz_add_stp",
    "bz_add_user_id",
    "bz_update_stp",
    "bz_update_user_id",
    "bz_source_id",
)
