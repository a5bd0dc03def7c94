"""Helpers for parsing and resolving column names from mappings, and for null-safe comparisons."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

_QUOTED_NAME_PATTERN = r"""(?:'[^']+'|"[^"]+")"""
# Matches a bracketed list of quoted names, such as ['a', "b"]. Valid as both a Python and a Java regex.
NAME_LIST_PATTERN = (
    rf" *\[ *(?:{_QUOTED_NAME_PATTERN}(?: *, *{_QUOTED_NAME_PATTERN})* *)?\] *"
)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or spaces."""
    return col(quote(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for functions that accept names as well as expressions."""
    return [quote(name) for name in names]


def field_path(name: str, struct_col: str | None = None) -> str:
    """Return the quoted SQL reference to a column, or to a field of ``struct_col``."""
    return f"{quote(struct_col)}.{quote(name)}" if struct_col else quote(name)


def parse_names(text: str | None) -> list[str]:
    """Parse a list of names such as ``['a', 'b']``. Return an empty list for null, blank or ``[]``."""
    if text is None or not text.strip():
        return []
    if not re.fullmatch(NAME_LIST_PATTERN, text):
        raise ValueError(f"Not a bracketed list of quoted names: {text!r}")
    return [quoted[1:-1] for quoted in re.findall(_QUOTED_NAME_PATTERN, text)]


def resolve_column_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve ``names`` case-insensitively to the column names in ``df``, dropping duplicates.

    Raises ``ValueError`` if a column is missing.
    """
    available = {name.lower(): name for name in df.columns}
    requested = {name.lower(): name for name in names}
    if missing := [
        name for lower_name, name in requested.items() if lower_name not in available
    ]:
        raise ValueError(f"Missing columns {missing}; there are only {df.columns}")
    return [available[lower_name] for lower_name in requested]


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, ignoring case and preserving order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can compare values of this type without conversion."""
    return not re.search(r"\bmap<|\bvariant\b(?!:)", data_type.simpleString())


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a comparable type: maps become sorted entry arrays and variants become JSON."""
    if isinstance(data_type, VariantType):
        return to_json(value)
    if is_orderable(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type.fields
    ]
    return when(value.isNotNull(), struct(*fields))


def content(
    schema: StructType, names: Sequence[str], struct_col: str | None = None
) -> Column:
    """Build a comparable struct from the named columns, or from the named fields of ``struct_col``.

    These structs are compared field by field with null-safe equality.
    """
    fields = []
    for name in names:
        path = field_path(name, struct_col)
        data_type = schema[name].dataType
        fields.append(
            path
            if is_orderable(data_type)
            else to_comparable(col(path), data_type).alias(name)
        )
    return struct(*fields) if fields else struct(lit(0).alias("nothing"))


def diff_field_names(
    old_col: str, new_col: str, schema: StructType, names: Sequence[str]
) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    changed_fields = [
        when(content(schema, [n], old_col) != content(schema, [n], new_col), n)
        for n in names
    ]
    return concat_ws(",", *changed_fields)


def array_bisect_right(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    The array must be sorted in ascending order and contain at most ``max_length`` elements.
    """
    steps = lit([1 << shift for shift in reversed(range(max_length.bit_length()))])

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(sorted_array, offset + step - 1) <= value, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
