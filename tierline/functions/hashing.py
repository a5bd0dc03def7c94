"""Hash fingerprints for business keys and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

from tierline.functions.columns import field_path

NO_KEY = "NA"


def hash_input(columns: Sequence[str], of: str | None = None) -> list[Column]:
    """Return the columns to hash, cast to strings and sorted by name in code point order."""
    return [expr(f"CAST({field_path(name, of)} AS STRING)") for name in sorted(columns)]


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the columns' XXH64 hash as a signed decimal string. With no columns, hash the empty string.

    Nulls are skipped, so ``('a', null)`` and ``(null, 'a')`` collide. Merges therefore
    compare the actual values and only store the fingerprints.
    """
    return xxhash64(*(hash_input(columns) or [lit("")])).cast("string")


def business_key_hash(keys: Sequence[str]) -> Column:
    """Return the business key's fingerprint, or ``NA`` if the table has no business key."""
    return fingerprint(keys) if keys else lit(NO_KEY)
