"""Predicates for manually entered text, and strict casts from strings to other types."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

ENVIRONMENTS = ("dev", "stg", "prd")

# Accepted format for each type. Spark's built-in casts also accept padding, '1d' or '2024-1'.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
BOOLEAN_PATTERN = r"(?i:true|t|yes|y|1|false|f|no|n|0)"

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (DateType, DATE),
    ((TimestampType, TimestampNTZType), TIMESTAMP_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(col_name: str) -> Column:
    """Check whether a column is null, empty or contains only spaces."""
    return col(col_name).isNull() | (trim(col_name) == "")


def isin_ignore_case(col_name: str, *values: str) -> Column:
    """Check whether a column equals any of the values, ignoring case. Return false for null."""
    alternatives = "|".join(map(re.escape, values))
    return col(col_name).isNotNull() & matches(col(col_name), f"(?i:{alternatives})")


def parse_unsigned_bigint(text: Column) -> Column:
    """Parse a string of 1 to 18 digits, which always fits in a bigint. Return null for any other input."""
    return when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range.

    Decimals round half away from zero.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        # Rounding 1e-99999999 as a decimal would first expand it to all of its digits.
        has_exponent = text.contains("e") | text.contains("E")
        underflows = has_exponent & (F.abs(text.try_cast("double")) < 1e-40)
        value = when(underflows, lit(0).cast(data_type)).otherwise(value)
    for types, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, types):
            return when(matches(text, pattern), value)
    return value


def rewrite_environment(
    text: Column, environment: str, known_environments: Sequence[str] = ENVIRONMENTS
) -> Column:
    """Rewrite known environment prefixes, such as ``dev_``, to ``environment`` at the start of each word.

    Matching is case-sensitive. A prefix inside a word (``my_dev_a``) is ignored in any Unicode script.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", environment):
        raise ValueError(f"Not an environment name: {environment!r}")
    prefixes = "|".join(map(re.escape, known_environments))
    return regexp_replace(
        text, rf"(^|[^\p{{L}}\p{{Nd}}_])(?:{prefixes})_", f"$1{environment}_"
    )


def replace_environment_prefix(catalog: Column, replacement: str) -> Column:
    """Replace a catalog name's environment prefix, if any, with ``replacement``."""
    return regexp_replace(catalog, f"^(?:{'|'.join(ENVIRONMENTS)})_", replacement)
