"""Parse delimited text with a per-row delimiter.

``from_csv`` requires the same delimiter and column order for all rows, but both vary by source
for landed files. These expressions read both from columns and still run in the JVM.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from tierline.functions.text import matches

# Possessive quantifiers match fields of any length without backtracking.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def delimiter_or_comma(delimiter: Column) -> Column:
    return when(delimiter != "", delimiter).otherwise(",")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes and normalize CRLF to LF. Invalid bytes become replacement characters."""
    return replace(make_valid_utf8(data.cast("string")), lit("\r\n"), lit("\n"))


def decode_file(data: Column) -> Column:
    """Decode the start of a file with ``decode_text``, stripping the byte-order mark if present."""
    bom = codecs.BOM_UTF8
    has_bom = substring(data, 1, len(bom)) == lit(bom)
    return decode_text(when(has_bom, substr(data, lit(len(bom) + 1))).otherwise(data))


def split_ignoring_quotes(line: Column, delimiter: Column) -> Column:
    """Split a line on every delimiter, including those inside quotes."""
    return split(line, _escape_delimiter(delimiter))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a record into fields, preserving their quotes; see ``unquote``."""
    field = concat(
        lit(rf"(?s)\G({_QUOTED_FIELD_PATTERN}|.*?)"), _escape_delimiter(delimiter)
    )
    quote_aware_fields = regexp_extract_all(concat(line, delimiter), field, 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split_ignoring_quotes(line, delimiter)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & matches(field, _QUOTED_FIELD_PATTERN), unquoted
    ).otherwise(field)


def parse_header_names(header: Column, delimiter: Column) -> Column:
    return transform(split_fields(header, delimiter), unquote)


def _escape_delimiter(delimiter: Column) -> Column:
    """Escape a delimiter for use in a regex. Java's split has a fast path for a single escaped character."""
    is_common = delimiter.isin(",", ";", "|", "\t")
    quoted = concat(lit(r"\Q"), delimiter, lit(r"\E"))
    return when(is_common, concat(lit("\\"), delimiter)).otherwise(quoted)
