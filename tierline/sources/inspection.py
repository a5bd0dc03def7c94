"""Pre-load checks on landed files: type inference, header drift and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tierline.frames import materialize
from tierline.functions.delimited import (
    decode_file,
    delimiter_or_comma,
    parse_header_names,
    split_fields,
    unquote,
)
from tierline.functions.paths import base_name
from tierline.operators.inference import inferred_type
from tierline.operators.keys import join_on_keys


def infer_column_types(blocks_df: DataFrame) -> DataFrame:
    """Infer the type of each header column, independently for each file.

    Type drift between deliveries changes how values are formatted, and therefore their hashes.
    """
    delimiter = delimiter_or_comma(col("src_delimiter"))
    values_df = (
        blocks_df.select(
            "file_path",
            "src_delimiter",
            "lines",
            parse_header_names(col("header"), delimiter).alias("names"),
        )
        .withColumn("line", explode_outer("lines"))
        .withColumn("fields", split_fields(col("line"), delimiter))
        .select(
            "file_path", "fields", posexplode("names").alias("position", "column_name")
        )
        .withColumn("value", nullif(unquote(get("fields", col("position"))), lit("")))
    )
    return values_df.groupBy(
        "file_path", (col("position") + 1).alias("column_no"), "column_name"
    ).agg(
        count("value").alias("value_count"),
        inferred_type(col("value")).alias("inferred_type"),
    )


def detect_header_drift(
    files_df: DataFrame, expected_names: Sequence[str]
) -> DataFrame:
    """Return files whose header (first non-empty line) differs from ``expected_names``, ignoring case and quotes."""
    file_bytes = col("file_bytes")
    first_line = lower(regexp_extract(decode_file(file_bytes), "[^\n]+", 0))
    header = col("header")
    delimiter = delimiter_or_comma(col("src_delimiter"))
    # The explode blocks pushdown of the filter below, which would decode the file once per header reference.
    headers_df = files_df.filter(length(file_bytes) > 0).withColumn(
        "header", explode(array(first_line))
    )
    parsed_df = headers_df.withColumn(
        "names",
        when(header != "", parse_header_names(header, delimiter)).otherwise(array()),
    )
    actual = col("names")
    expected = lit([name.lower() for name in expected_names])

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return parsed_df.filter(actual != expected).select(
        "file_path",
        "source_system",
        format_names(array_except(expected, actual)).alias("missing_columns"),
        format_names(array_except(actual, expected)).alias("extra_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
    )


def find_redelivered_files(files_df: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's content or, failing that, its base name.

    File contents are read once and never shuffled; they are compared by SHA-256 digest.
    """
    file_bytes = col("file_bytes")
    metadata_df = files_df.filter(length(file_bytes) > 0).select(
        struct("announced_at", "file_path").alias("arrival"),
        unhex(sha2(file_bytes, 256)).alias("content"),
        base_name(col("file_path")).alias("name"),
        length(file_bytes).cast("bigint").alias("size_bytes"),
    )
    joined_df = metadata_df = materialize(metadata_df).rows
    for join_key in ("content", "name"):
        earliest_df = metadata_df.groupBy(join_key).agg(
            F.min("arrival")["file_path"].alias(f"first_by_{join_key}")
        )
        joined_df = join_on_keys(joined_df, earliest_df, [join_key], "inner")

    path = col("arrival.file_path")
    same_content = col("first_by_content") != path
    same_name = col("first_by_name") != path
    return joined_df.filter(same_content | same_name).select(
        path.alias("file_path"),
        when(same_content, "SAME_CONTENT").otherwise("SAME_NAME").alias("kind"),
        when(same_content, col("first_by_content"))
        .otherwise(col("first_by_name"))
        .alias("first_path"),
        "size_bytes",
    )
