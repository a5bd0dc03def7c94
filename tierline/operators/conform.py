"""Conform a batch to its target schema. Column names are always matched case-insensitively."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, nullif, raise_error, trim, when
from pyspark.sql.types import (
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierline.functions.columns import (
    column,
    columns,
    exclude_names,
    quote,
    resolve_column_names,
)
from tierline.functions.text import strict_cast

_LOSSY_CAST_TYPES = (FractionalType, TimestampType, TimestampNTZType)


def conform(rows: DataFrame, target: StructType, *, exact: bool = False) -> DataFrame:
    """Cast and reorder columns to match the target schema, dropping extras. Raises if a column is missing.

    With ``exact``, a cast that would round a number or truncate a timestamp fails the job.
    """
    if rows.schema.simpleString() == target.simpleString():
        return rows
    select_exprs = []
    for name, field in zip(
        resolve_column_names(rows, target.names), target.toNullable()
    ):
        source_type = rows.schema[name].dataType
        if (name, source_type) == (field.name, field.dataType):
            select_exprs.append(quote(name))
            continue
        cast_value = column(name).cast(field.dataType)
        if (
            exact
            and source_type != field.dataType
            and isinstance(source_type, _LOSSY_CAST_TYPES)
        ):
            cast_error = raise_error(
                lit(f"A value of {name} does not fit {field.dataType.simpleString()}")
            )
            cast_value = when(
                cast_value.cast(source_type).eqNullSafe(column(name)), cast_value
            ).otherwise(cast_error)
        select_exprs.append(cast_value.alias(field.name))
    return rows.select(*select_exprs)


def align(rows: DataFrame, target: StructType) -> DataFrame:
    """Conform rows for a lossless write: casts must be exact, and extra columns raise ``ValueError``."""
    if extra_cols := exclude_names(rows.columns, target.names):
        raise ValueError(f"The target has no place for the columns {extra_cols}")
    return conform(rows, target, exact=True)


def cast_to_target_types(rows: DataFrame, target: StructType) -> DataFrame:
    """Apply the target's name casing and types to matching columns, leaving other columns unchanged."""
    target_fields = {field.name.lower(): field for field in target}
    return conform(
        rows,
        StructType(
            [target_fields.get(field.name.lower(), field) for field in rows.schema]
        ),
        exact=True,
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def conform_leniently(rows: DataFrame, target: StructType) -> DataFrame:
    """Like ``conform``, but a value that cannot be cast becomes null instead of failing the job.

    Strings cast to another type are first trimmed of spaces, and become null if empty. The added
    ``unfit_columns`` column is a comma-separated list of the columns that failed to cast, in target order.
    """
    select_exprs, cast_failures = [], []
    for position, (name, field) in enumerate(
        zip(resolve_column_names(rows, target.names), target)
    ):
        source_value = column(name)
        if isinstance(rows.schema[name].dataType, StringType) and not isinstance(
            field.dataType, StringType
        ):
            source_value = nullif(trim(source_value), lit(""))
            cast_value = strict_cast(source_value, field.dataType)
        else:
            cast_value = source_value.try_cast(field.dataType)
        select_exprs += [
            cast_value.alias(field.name),
            source_value.isNotNull().alias(f"_given_{position}"),
        ]
        cast_failures.append(
            when(expr(f"_given_{position} AND {quote(field.name)} IS NULL"), field.name)
        )
    return rows.select(*select_exprs).select(
        *columns(target.names), concat_ws(",", *cast_failures).alias("unfit_columns")
    )


def exclude_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    remaining_cols = exclude_names(rows.columns, names)
    return (
        rows
        if remaining_cols == rows.columns
        else rows.select(*columns(remaining_cols))
    )
