"""Parse landed CSV and JSON files into typed records, flagging invalid ones instead of dropping them.

All parsers return the file metadata columns, plus:

``record``
    the schema's columns, nested in a struct to avoid name collisions with the other columns;
``is_record``
    false for the placeholder row that represents a file with no records;
``problem`` and ``raw_record``
    the rejection reason and raw text of an invalid record; both null for a valid one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    nullif,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from tierline.functions.columns import columns, exclude_names
from tierline.functions.delimited import (
    delimiter_or_comma,
    parse_header_names,
    split_fields,
    unquote,
)
from tierline.functions.text import strict_cast


def parse_csv_records(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse blocks of CSV lines using each file's own header and ``src_delimiter``.

    Header matching is case-insensitive. Unknown columns are ignored; missing columns and empty fields
    are null. A record is invalid if its field count differs from the header's or a value cannot be cast.
    """
    metadata_cols = exclude_names(blocks_df.columns, ("header", "lines"))
    delimiter = delimiter_or_comma(col("src_delimiter"))
    header_names = col("_names")
    field_positions = [
        array_position(header_names, name.lower()).cast("int") - 1
        for name in schema.names
    ]
    with_headers_df = blocks_df.withColumn(
        "_names", transform(parse_header_names(col("header"), delimiter), lower)
    )
    records_df = (
        with_headers_df.select(
            *metadata_cols,
            "lines",
            size(header_names).alias("_width"),
            array(*field_positions).alias("_places"),
        )
        .withColumn("raw_record", explode_outer("lines"))
        .withColumn("_fields", split_fields(col("raw_record"), delimiter))
    )
    raw_values = [
        nullif(unquote(get("_fields", col("_places")[position])), lit(""))
        for position in range(len(schema))
    ]
    parse_error = when(array_size("_fields") != col("_width"), "wrong number of fields")
    return _cast_and_validate(
        records_df, schema, raw_values, parse_error, metadata_cols
    )


def parse_json_records(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse blocks of JSON lines using ``schema``. Blank lines are skipped.

    Fields match by exact name. A line is valid only if it is one complete object whose values can be cast.
    Spark's JSON reader is not used because it also accepts arrays, quoted numbers and trailing text.
    """
    trimmed_lines = transform(
        "lines", lambda line: btrim(line, lit(" \t\r\N{BYTE ORDER MARK}"))
    )
    lines_df = blocks_df.withColumn(
        "raw_record", explode_outer(array_remove(trimmed_lines, ""))
    ).drop("header", "lines")
    line = col("raw_record")
    parsed = col("_parsed")
    # Wrap the line in an array so that trailing content becomes a parse error or a second element.
    records_df = lines_df.withColumn(
        "_parsed", try_parse_json(concat(lit("["), line, lit("]")))
    )
    is_object = line.startswith("{") & line.endswith("}") & parsed.isNotNull()
    is_single_value = try_variant_get(parsed, "$[1]", "variant").isNull()
    parse_error = when(
        line.isNotNull() & ~(is_object & is_single_value), "not a JSON object"
    )
    raw_values = [_json_field_as_string(parsed, field) for field in schema]
    return _cast_and_validate(
        records_df,
        schema,
        raw_values,
        parse_error,
        exclude_names(lines_df.columns, ["raw_record"]),
    )


def cast_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns using Spark's cast rules. An invalid row's ``raw_record`` is a JSON array of its fields."""
    fields_df = raw_df.select(array(*columns(schema.names)).alias("_fields"))
    records_df = fields_df.withColumn("raw_record", to_json("_fields"))
    raw_values = [fields_df[0][i] for i in range(len(schema))]
    return _cast_and_validate(
        records_df,
        schema,
        raw_values,
        lit(None).cast("string"),
        [],
        lambda value, data_type: value.try_cast(data_type),
    )


def _json_field_as_string(parsed: Column, field: StructField) -> Column:
    """Extract a field as a string. In numeric and boolean fields, JSON strings keep their quotes so the cast fails."""
    path = f'$[0]["{field.name}"]'
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return nullif(to_json(try_variant_get(parsed, path, "variant")), lit("null"))
    return try_variant_get(parsed, path, "string")


def _cast_and_validate(
    records_df: DataFrame,
    schema: StructType,
    raw_values: Sequence[Column],
    parse_error: Column,
    metadata_cols: Sequence[str],
    cast_fn: Callable[[Column, DataType], Column] = strict_cast,
) -> DataFrame:
    aliases = [f"_text_{position}" for position in range(len(schema))]
    extracted_df = records_df.select(
        *metadata_cols,
        "raw_record",
        parse_error.alias("problem"),
        *[value.alias(alias) for value, alias in zip(raw_values, aliases)],
    )
    typed_df = extracted_df.withColumns(
        {
            f"{alias}_value": cast_fn(col(alias), field.dataType)
            for field, alias in zip(schema, aliases)
        }
    )
    cast_errors = [
        when(
            col(alias).isNotNull() & col(f"{alias}_value").isNull(),
            f"unfit value in {name}",
        )
        for name, alias in zip(schema.names, aliases)
    ]
    return typed_df.withColumn("problem", coalesce("problem", *cast_errors)).select(
        struct(
            *[
                col(f"{alias}_value").alias(name)
                for name, alias in zip(schema.names, aliases)
            ]
        ).alias("record"),
        *metadata_cols,
        col("raw_record").isNotNull().alias("is_record"),
        "problem",
        when(col("problem").isNotNull(), col("raw_record")).alias("raw_record"),
    )
