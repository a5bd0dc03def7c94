"""Type inference for string columns: a best-fit type per group, or a lossless schema for a whole table."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    instr,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tierline.frames import collect_control_rows
from tierline.functions.columns import column
from tierline.functions.text import (
    DATE,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    matches,
)
from tierline.tasks import Batches

# Candidate types, narrowest first. Each has one bit in a value's mask of compatible types.
_TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "date": 8,
    "timestamp": 16,
    "boolean": 32,
}

# Accepted formats for each type in schema inference. A value with a leading zero is an identifier, not a number.
_INTEGER_PATTERN = "[+-]?(?:0|[1-9][0-9]*+)"
_TIMESTAMP_PATTERN = DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_LOSSLESS_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,2})?",
    "decimal": _INTEGER_PATTERN + r"(?:\.[0-9]++)?",
    "date": DATE,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN + "(?:Z|[+-][0-9]{2}:[0-9]{2})",
    "boolean": "(?i:true|false)",
}
_LOSSLESS_BITS = {name: 1 << bit for bit, name in enumerate(_LOSSLESS_PATTERNS)}
_NUMERIC_TYPES = ("int", "bigint", "double", "decimal")
_INT_DIGITS = 9
_DOUBLE_DIGITS = 15
_DECIMAL_DIGITS = 38
_INT_RANGE = -(1 << 31), (1 << 31) - 1

# Common formats, in Arrow's regex syntax. Values with the same first matching pattern have the same compatible types.
_SHORT_INTEGER_PATTERN = "[+-]?(?:0|[1-9][0-9]{0,8})"
_VALID_DATE_PATTERN = "[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_VALID_TIMESTAMP_PATTERN = (
    _VALID_DATE_PATTERN
    + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)
_COMMON_FORMAT_PATTERNS = (
    _SHORT_INTEGER_PATTERN + "|[+-]?1[0-9]{9}",
    _VALID_TIMESTAMP_PATTERN,
    _SHORT_INTEGER_PATTERN + r"\.[0-9]{1,6}",
    _VALID_DATE_PATTERN,
    "[+-]?(?:[3-9][0-9]{9}|[1-9][0-9]{10,14})",
    _VALID_TIMESTAMP_PATTERN + "(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])",
    "(?i:true|false)",
    "0[0-9]+|(?s:.*[^-+0-9.:eETZ ].*)",
)


def inferred_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits every non-null value, falling back to ``string``."""

    def bit_if_castable(type_name: str) -> Column:
        target_type = "timestamp_ntz" if type_name == "timestamp" else type_name
        return when(
            text.try_cast(target_type).isNotNull(), _TYPE_BITS[type_name]
        ).otherwise(0)

    type_mask = (
        when(
            matches(text, INTEGER_PATTERN),
            bit_if_castable("int") + bit_if_castable("bigint") + _TYPE_BITS["double"],
        )
        .when(matches(text, NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(matches(text, TIMESTAMP_PATTERN), bit_if_castable("timestamp"))
        .when(matches(text, DATE), bit_if_castable("date"))
        .when(matches(text, "(?i:true|false)"), _TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )
    common_mask = bit_and(type_mask)
    return coalesce(
        *[
            when(common_mask.bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ],
        lit("string"),
    )


def infer_schema(texts: DataFrame) -> StructType:
    """Infer the narrowest lossless type for each string column, falling back to ``string``."""
    position_col = col("pos")
    text = col("col")
    dot_pos = col("point")
    bits = _LOSSLESS_BITS
    encoded = texts.select(
        *[
            column(name).cast("binary").alias(f"_{n}")
            for n, name in enumerate(texts.columns)
        ]
    )
    values = encoded.mapInArrow(
        _representative_values, "pos int, col binary"
    ).withColumn("col", text.cast("string"))
    # Digit counts only matter for decimal columns, where only a leading sign sorts before "0".
    length = octet_length(text)
    sign_length = (text < "0").cast("int")
    int_digits = when(dot_pos > 0, dot_pos - 1).otherwise(length) - sign_length
    scale = when(dot_pos > 0, length - dot_pos).otherwise(0)
    by_column = values.withColumn("point", instr(text, ".")).groupBy(position_col)
    column_stats = by_column.agg(
        bit_and(_compatible_type_mask(text)), F.max(int_digits), F.max(scale)
    )
    types = ["string"] * len(texts.columns)
    for position, common_mask, max_int_digits, max_scale in collect_control_rows(
        column_stats
    ):
        ddl_overrides = {
            "decimal": (
                f"decimal({max_int_digits + max_scale},{max_scale})"
                if max_int_digits + max_scale <= _DECIMAL_DIGITS
                else "string"
            )
        }
        types[position] = next(
            (
                ddl_overrides.get(name, name)
                for name, bit in bits.items()
                if common_mask & bit
            ),
            "string",
        )
    return StructType(
        [
            StructField(name, DataType.fromDDL(ddl))
            for name, ddl in zip(texts.columns, types)
        ]
    )


def _representative_values(batches: Batches) -> Batches:
    """Yield a subset of each column that infers the same type: two values per common format, plus unmatched values."""
    for batch in batches:
        for position, values in enumerate(batch.columns):
            unmatched = values.unique().drop_null()
            samples = []
            for pattern in _COMMON_FORMAT_PATTERNS:
                if not len(unmatched):
                    break
                is_match = pc.match_substring_regex(unmatched, rf"\A(?:{pattern})\z")
                if is_match.true_count:
                    samples.append(_values_with_max_digits(unmatched.filter(is_match)))
                    unmatched = unmatched.filter(pc.invert(is_match))
            subset = pa.concat_arrays([*samples, unmatched])
            yield pa.record_batch(
                {
                    "pos": pa.repeat(pa.scalar(position, pa.int32()), len(subset)),
                    "col": subset,
                }
            )


def _values_with_max_digits(values: pa.Array) -> pa.Array:
    """Return the value with the most integer digits and the value with the most fractional digits."""
    length = pc.binary_length(values)
    dot_pos = pc.find_substring(values, ".")
    int_end = pc.if_else(pc.less(dot_pos, 0), length, dot_pos)
    part_lengths = pc.subtract(
        int_end, pc.less(values, b"0").cast(int_end.type)
    ), pc.subtract(length, int_end)
    return values.take([lengths.to_numpy().argmax() for lengths in part_lengths])


def _compatible_type_mask(text: Column) -> Column:
    """Return a value's bitmask of lossless types. Prefix and length checks limit most values to one regex match."""
    length = octet_length(text)
    bits = _LOSSLESS_BITS

    def lossless_mask(*type_names: str) -> Column:
        return sum(
            when(_is_lossless_cast(name, text), bits[name]).otherwise(0)
            for name in type_names
        )

    return (
        when(
            text >= "A",
            when(length <= len("false"), lossless_mask("boolean")).otherwise(0),
        )
        .when(
            (length <= _INT_DIGITS) & matches(text, _INTEGER_PATTERN),
            sum(bits[name] for name in _NUMERIC_TYPES),
        )
        .when(
            (length == len("yyyy-MM-dd")) & _is_lossless_cast("date", text),
            bits["date"],
        )
        .when(
            (length <= _DOUBLE_DIGITS) & matches(text, _INTEGER_PATTERN + r"\.[0-9]++"),
            bits["double"] + bits["decimal"],
        )
        .when(_is_lossless_cast("timestamp_ntz", text), bits["timestamp_ntz"])
        .when(
            matches(text, _LOSSLESS_PATTERNS["double"]), lossless_mask(*_NUMERIC_TYPES)
        )
        .otherwise(lossless_mask("timestamp"))
    )


def _is_lossless_cast(type_name: str, text: Column) -> Column:
    matches_format = matches(text, _LOSSLESS_PATTERNS[type_name])
    if type_name == "int":
        # Range-check as bigint: a failed cast throws internally, which would be slow on a column of large IDs.
        return (
            matches_format
            & (octet_length(text) <= _INT_DIGITS + 2)
            & text.try_cast("bigint").between(*_INT_RANGE)
        )
    if type_name == "double":
        digit_count = F.length(regexp_replace(text, "[eE].*|[^0-9]", ""))
        return matches_format & (
            (digit_count <= _DOUBLE_DIGITS)
            | (text.try_cast("double").cast("string") == text)
        )
    return (
        matches_format
        if type_name == "decimal"
        else matches_format & text.try_cast(type_name).isNotNull()
    )
