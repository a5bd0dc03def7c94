"""Preflight checks that validate the mapping table without loading any source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count, explode, lit, lower, when

from tierline.context import INCREMENTAL, Layer
from tierline.functions.columns import NAME_LIST_PATTERN
from tierline.functions.text import (
    is_blank,
    isin_ignore_case,
    matches,
    replace_environment_prefix,
)
from tierline.operators.graphs import topological_levels

SOURCE_TYPES = ("table", "jdbc", "blob", "file")

_TARGET_COLUMNS = ("target_catalog", "target_schema", "target_table")


def mapping_problems(mappings_df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    """Return one row per configuration error in an active mapping that would fail or corrupt a run."""
    missing_target = (
        is_blank("target_catalog")
        | is_blank("target_schema")
        | is_blank("target_table")
    )
    target = when(~missing_target, array(*map(lower, _TARGET_COLUMNS)))
    active_df = mappings_df.filter("active_flag").withColumn("target", target)
    writer_counts_df = active_df.groupBy("target").agg(count("*").alias("writers"))
    known_jobs_df = jobs_df.select("job_id", lit(True).alias("known_job")).distinct()

    primary_key = col("primary_key")
    missing_query = is_blank("transformation_code") | isin_ignore_case(
        "transformation_code", "null"
    )
    missing_key = is_blank("primary_key") | matches(primary_key, r" *\[ *\] *")
    rules = {
        "UNKNOWN_JOB": col("known_job").isNull(),
        "BAD_SOURCE_TYPE": ~isin_ignore_case("source_type", *SOURCE_TYPES),
        "NO_SOURCE": is_blank("source_table") & missing_query,
        "NO_TARGET": missing_target,
        "BAD_KEY_LIST": ~is_blank("primary_key")
        & ~matches(primary_key, NAME_LIST_PATTERN),
        "KEYLESS_MERGE": isin_ignore_case("flow_type", Layer.SILVER) & missing_key,
        "NO_WATERMARK": isin_ignore_case("load_type", INCREMENTAL)
        & is_blank("watermark_column"),
        "SHARED_TARGET": col("writers") > 1,
    }
    violations = array(
        *[when(is_violated, problem) for problem, is_violated in rules.items()]
    )
    joined_df = active_df.join(writer_counts_df, "target", "left").join(
        known_jobs_df, "job_id", "left"
    )
    return joined_df.select(
        col("id").alias("mapping_id"), explode(violations).alias("problem")
    ).dropna()


def mapping_waves(mappings_df: DataFrame) -> DataFrame:
    """Assign each active mapping a ``wave`` (topological level) after all mappings that write its source table.

    A mapping in or downstream of a cycle is ``blocked`` and has no wave. Dependencies in stored SQL are ignored.
    """
    steps_df = mappings_df.filter("active_flag").select(
        col("id").alias("step"),
        _normalized_object_name("source").alias("reads"),
        _normalized_object_name("target").alias("writes"),
    )
    return topological_levels(steps_df).select(
        col("step").alias("mapping_id"),
        "feeders",
        col("wave").isNull().alias("blocked"),
        "wave",
    )


def _normalized_object_name(column_prefix: str) -> Column:
    """Normalize a source or target name for comparison across environments. Return null if any part is null."""
    catalog, schema, table = (
        lower(f"{column_prefix}_{part}") for part in ("catalog", "schema", "table")
    )
    is_fully_qualified = concat(catalog, schema, table).isNotNull()
    return when(
        is_fully_qualified,
        array(replace_environment_prefix(catalog, ""), schema, table),
    )
