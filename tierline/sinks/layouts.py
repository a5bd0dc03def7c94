"""Record layouts required by downstream applications.

A layout converts rows to output records and specifies their file format. Its input is either
a full extract or a change set with a leading ``change_type`` column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_format,
    get_json_object,
    length,
    lit,
    lpad,
    raise_error,
    regexp_replace,
    rpad,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tierline.functions.columns import (
    column,
    columns,
    exclude_names,
    resolve_column_names,
)
from tierline.sinks.exports import FileFormat

CHANGE_TYPE = "change_type"


class Layout(Protocol):
    @property
    def file_format(self) -> FileFormat:
        """The format of the delivered files."""

    def records(self, df: DataFrame) -> DataFrame:
        """Return one output record per input row."""


@dataclass(frozen=True)
class Delimited:
    """Delimited text for line-based importers: upper-case header, one record per line, ``Y``/``N`` booleans.

    Change records start with an ``ACTION`` column: ``I``, ``U`` or ``D``.
    """

    delimiter: str = "|"
    zipped: bool = False
    date_pattern: str = "yyyyMMdd"
    time_pattern: str = "yyyyMMddHHmmss"

    @property
    def file_format(self) -> FileFormat:
        return FileFormat("csv", self.delimiter, self.zipped)

    def records(self, df: DataFrame) -> DataFrame:
        string_cols = _format_as_strings(df, self.date_pattern, self.time_pattern)
        return df.select(
            *_action_columns(df, "ACTION"),
            *[value.alias(name.upper()) for name, value in string_cols.items()],
        )


@dataclass(frozen=True)
class FixedWidth:
    """Fixed-width records of the columns in ``widths``: numbers right-aligned, other types left-aligned.

    Change records start with an extra character: ``I``, ``U`` or ``D``. A value that exceeds its
    width fails the delivery, since truncating it would silently corrupt the data.
    """

    widths: Mapping[str, int]
    date_pattern: str = "yyyyMMdd"
    time_pattern: str = "yyyyMMddHHmmss"

    @property
    def file_format(self) -> FileFormat:
        return FileFormat("text")

    def records(self, df: DataFrame) -> DataFrame:
        string_cols = _format_as_strings(df, self.date_pattern, self.time_pattern)
        padded_cols = []
        for name, width in zip(
            resolve_column_names(df, self.widths), self.widths.values()
        ):
            value = coalesce(string_cols[name], lit(""))
            pad = lpad if isinstance(df.schema[name].dataType, NumericType) else rpad
            overflow_error = raise_error(
                lit(f"A value of {name} is longer than {width} characters")
            )
            padded_cols.append(
                when(length(value) > width, overflow_error).otherwise(
                    pad(value, width, " ")
                )
            )
        return df.select(
            concat(*_action_columns(df, "action"), *padded_cols).alias("value")
        )


@dataclass(frozen=True)
class JsonEvents:
    """One JSON object per line, ``{"op": ..., "data": {...}}``; ``op`` is ``LOAD`` in a full extract.

    Every line repeats the column names, so a large extract is many times smaller when ``gzipped``.
    """

    gzipped: bool = False

    @property
    def file_format(self) -> FileFormat:
        return FileFormat("json", gzipped=self.gzipped)

    def records(self, df: DataFrame) -> DataFrame:
        operation = col(CHANGE_TYPE) if CHANGE_TYPE in df.columns else lit("LOAD")
        data = struct(*columns(exclude_names(df.columns, [CHANGE_TYPE])))
        return df.select(operation.alias("op"), data.alias("data"))


def _action_columns(df: DataFrame, alias: str) -> list[Column]:
    return (
        [substring(CHANGE_TYPE, 1, 1).alias(alias)] if CHANGE_TYPE in df.columns else []
    )


def _format_as_strings(
    df: DataFrame, date_pattern: str, time_pattern: str
) -> dict[str, Column]:
    """Format each business column as a single-line string, keyed by column name."""

    def format_value(value: Column, data_type: DataType) -> Column:
        match data_type:
            case DateType():
                return date_format(value, date_pattern)
            case TimestampType():
                return date_format(value, time_pattern)
            case TimestampNTZType():
                # date_format would shift timestamps that fall in a DST gap of the session time zone.
                json_array = to_json(array(value), {"timestampNTZFormat": time_pattern})
                return when(value.isNotNull(), get_json_object(json_array, "$[0]"))
            case BooleanType():
                return when(value, "Y").when(~value, "N")
            case NumericType():
                return value.cast("string")
        return regexp_replace(value.cast("string"), r"\r\n?|\n", " ")

    column_names = exclude_names(df.columns, [CHANGE_TYPE])
    return {
        name: format_value(column(name), df.schema[name].dataType)
        for name in column_names
    }
