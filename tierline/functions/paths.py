"""Extract components of slash-separated paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last slash, or null if it has no slash."""
    return when(path.contains("/"), regexp_replace(path, r"/[^/]*\z", ""))
