"""Add and drop audit columns as rows move from a source through the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_user, lit, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tierline.context import Layer, RunContext
from tierline.functions.columns import columns, exclude_names, resolve_column_names
from tierline.functions.hashing import fingerprint, business_key_hash
from tierline.functions.times import OPEN_END, instant
from tierline.operators.conform import exclude_columns
from tierline.schemas import (
    BRONZE_AUDIT_COLUMNS,
    HASH_COLUMNS,
    LINEAGE_COLUMNS,
    VERSION_COLUMNS,
)

AUDIT_COLUMNS = (*HASH_COLUMNS, *BRONZE_AUDIT_COLUMNS, "bz_run_id", *VERSION_COLUMNS)

_AUDIT_COLUMNS_BY_LAYER = {
    Layer.BRONZE: (*HASH_COLUMNS, "bz_add_stp", "bz_run_id"),
    Layer.SILVER: (*HASH_COLUMNS, "bz_run_id", *VERSION_COLUMNS),
    Layer.GOLD: ("bz_run_id",),
}
_DROPPED_COLUMNS_BY_LAYER = {
    Layer.SILVER: BRONZE_AUDIT_COLUMNS,
    Layer.GOLD: (*HASH_COLUMNS, *VERSION_COLUMNS),
}


def layer_schema(source_schema: StructType, layer: Layer | str) -> StructType:
    """Return the source schema with the layer's audit columns appended."""
    audit_fields = [
        StructField(name, TimestampNTZType() if name.endswith("_stp") else StringType())
        for name in _AUDIT_COLUMNS_BY_LAYER.get(Layer(layer), ())
    ]
    return StructType([*source_schema.fields, *audit_fields])


def infer_layer(column_names: Sequence[str]) -> Layer:
    """Infer a table's layer from its audit columns."""
    return next(
        (
            layer
            for layer, required in _AUDIT_COLUMNS_BY_LAYER.items()
            if not exclude_names(required, column_names)
        ),
        Layer.GOLD,
    )


def business_columns(df: DataFrame) -> list[str]:
    """Return the source column names, excluding audit and lineage columns.

    Lineage column names are generic enough to occur in a source, so they are excluded only if all are present.
    """
    has_lineage = not exclude_names(LINEAGE_COLUMNS, df.columns)
    return exclude_names(
        df.columns, AUDIT_COLUMNS + (LINEAGE_COLUMNS if has_lineage else ())
    )


def add_lineage(
    df: DataFrame, context: RunContext, source_system: Column, source_file: Column
) -> DataFrame:
    """Add lineage columns for the ingestion timestamp, source system and source file."""
    values = (instant(context.instant), source_system.cast("string"), source_file)
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values)))


def build_hash_columns(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Build the business key hash and the row hash, which covers all non-key business columns."""
    keys = resolve_column_names(df, keys)
    hashes = (
        business_key_hash(keys),
        fingerprint(exclude_names(business_columns(df), keys)),
    )
    return dict(zip(HASH_COLUMNS, hashes))


def add_bronze_audit_columns(
    df: DataFrame, keys: Sequence[str], context: RunContext
) -> DataFrame:
    """Add the hash columns, load timestamp and run ID. Raises if a key column is missing."""
    audit_values = {
        "bz_add_stp": instant(context.instant),
        "bz_run_id": lit(context.run_id),
    }
    return df.withColumns(build_hash_columns(df, keys) | audit_values)


def add_silver_audit_columns(df: DataFrame, context: RunContext) -> DataFrame:
    """Mark every row as an open-ended, active version effective from the run timestamp."""
    now = instant(context.instant)
    user = audit_user(context)
    values = (now, instant(OPEN_END), now, user, now, user, lit("N"), lit("Y"))
    return df.withColumns(dict(zip(VERSION_COLUMNS, values)))


def strip(df: DataFrame, layer: Layer | str) -> DataFrame:
    """Drop the audit columns that are not propagated to ``layer``. ``bz_run_id`` is kept in every layer."""
    return exclude_columns(df, _DROPPED_COLUMNS_BY_LAYER.get(Layer(layer), ()))


def promote(
    df: DataFrame, layer: Layer | str, context: RunContext, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace the previous layer's audit columns with those of ``layer``, without filtering any rows."""
    stripped = strip(df, layer)
    match Layer(layer):
        case Layer.BRONZE:
            return add_bronze_audit_columns(stripped, keys, context)
        case Layer.SILVER:
            return add_silver_audit_columns(stripped, context)
    return stripped


def as_silver_history(
    versions: DataFrame, keys: Sequence[str], context: RunContext
) -> DataFrame:
    """Add the remaining silver audit columns to versions that already have a validity interval and flags."""
    now = instant(context.instant)
    user = audit_user(context)
    audit_values = {
        "sv_add_stp": now,
        "sv_add_user_id": user,
        "sv_update_stp": now,
        "sv_update_user_id": user,
    }
    with_audit_columns = add_bronze_audit_columns(versions, keys, context).withColumns(
        audit_values
    )
    return with_audit_columns.select(
        *columns(business_columns(versions)), *_AUDIT_COLUMNS_BY_LAYER[Layer.SILVER]
    )


def audit_user(context: RunContext) -> Column:
    return lit(context.user) if context.user else current_user()


def yn_flag(condition: Column) -> Column:
    """Return ``Y`` where the condition is true, otherwise ``N``."""
    return when(condition, "Y").otherwise("N")


def is_active() -> Column:
    """Check that a silver row is current and not deleted, by exact match on its flags. Never null."""
    return col("sv_delt_flg").eqNullSafe("N") & col("sv_curr_vrsn_flg").eqNullSafe("Y")


def is_versioned(df: DataFrame) -> bool:
    return not exclude_names(("sv_delt_flg", "sv_curr_vrsn_flg"), df.columns)


def active_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(is_active())


def select_gold_rows(df: DataFrame, excluded_columns: Sequence[str] = ()) -> DataFrame:
    """Return the rows to publish to gold (active only, if versioned), without hash, version or excluded columns."""
    active = active_rows(df) if is_versioned(df) else df
    return exclude_columns(strip(active, Layer.GOLD), excluded_columns)
