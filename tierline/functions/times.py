"""Times. All stamps are ``timestamp_ntz`` meant as UTC, so no result depends on a time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, substring_index
from pyspark.sql.types import DataType, TimestampNTZType

# The end of a version that is still valid, and the watermark of a target that was never loaded.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
INITIAL_WATERMARK = datetime(1900, 1, 1)


def instant(value: datetime) -> Column:
    """A time as a literal. ``lit`` would read it in the machine's zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def typed_literal(value: object, data_type: DataType) -> Column:
    """A collected value as a literal of the type it had."""
    return (
        instant(value)
        if value and isinstance(data_type, TimestampNTZType)
        else lit(value).cast(data_type)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, exact to the microsecond."""
    return (end - start).cast("decimal(19,6)")


def format_timestamp(time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, for readers whose timestamps cannot hold the open end."""
    value = col(time) if isinstance(time, str) else time
    return substring_index(value.cast("string"), ".", 1)
