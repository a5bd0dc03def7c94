"""Deduplicate and join rows by business key. All key comparisons are null-safe.

Deduplication uses aggregation rather than ranking windows, so each task reduces a hot key to
one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierline.functions.columns import (
    columns,
    content,
    field_path,
    is_orderable,
    exclude_names,
    quote,
    resolve_column_names,
)
from tierline.operators.conform import cast_to_target_types

# Maximum number of 64-bit words that ``split_by_bloom_filter`` broadcasts, regardless of key count.
SIEVE_WORDS = 1 << 20


def sort_key(order_by: Sequence[str], of: str | None = None) -> Column:
    """Build a nulls-first sort key from the ``order_by`` columns, or from those fields of the struct column ``of``."""
    return struct(*[field_path(name, of) for name in order_by]) if order_by else lit(0)


def top_ranked_row(
    schema: StructType,
    column_names: Sequence[str],
    order_by: Sequence[str],
    among: Column | None = None,
) -> Column:
    """Aggregate to a struct of ``order_by`` and ``column_names`` from the group's top-ranked row.

    The remaining columns break ties, so the result is deterministic across task retries. If ``among``
    is given, only rows that meet that condition are considered, and the result is null if none do.
    """
    sort_columns = [*order_by, *exclude_names(column_names, order_by)]
    rank_key = content(schema, sort_columns)
    if among is not None:
        rank_key = when(among, rank_key)
    if all(is_orderable(schema[name].dataType) for name in sort_columns):
        return F.max(rank_key)
    return max_by(struct(*columns(sort_columns)), rank_key)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with any per-key ``aggregates`` appended as columns."""
    keys = resolve_column_names(rows, keys)
    latest_row = top_ranked_row(
        rows.schema,
        exclude_names(rows.columns, keys),
        exclude_names(resolve_column_names(rows, order_by), keys),
    )
    grouped = rows.groupBy(*columns(keys)).agg(
        latest_row.alias("_winner"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    return grouped.select("*", "_winner.*").select(
        *columns([*rows.columns, *aggregates])
    )


def pair_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each ``key`` from either side with its top-ranked ``old`` and ``new`` row.

    All three columns are structs; ``old`` or ``new`` is null if that side lacks the key. Deduplication
    and matching share a single shuffle.
    """
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    value_columns = exclude_names(old.columns, keys)
    order_by = exclude_names(order_by, keys)
    is_new = col("_is_new")
    paired = combined.groupBy(*columns(keys)).agg(
        top_ranked_row(old.schema, value_columns, order_by, among=~is_new).alias(
            "_old"
        ),
        top_ranked_row(old.schema, value_columns, order_by, among=is_new).alias("_new"),
    )
    return paired.select(struct(*columns(keys)), "_old", "_new").toDF(
        "key", "old", "new"
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quote(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for the keys in ``lookup``.

    A Bloom filter allows false positives, so the possible matches still need an exact join. The false
    positive rate is under 1% for 3 million keys and about 20% for 20 million.
    """
    hash_expr = f"xxhash64({', '.join(columns(keys))})"
    word_index = expr(f"pmod({hash_expr}, {SIEVE_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    typed_lookup = cast_to_target_types(lookup, rows.select(*columns(keys)).schema)
    bloom_filter = typed_lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def semi_join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``lookup``, which should have unique keys."""
    return join_on_keys(rows, lookup.select(*columns(keys)), keys, "left_semi")


def anti_join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup``, which should have unique keys."""
    return join_on_keys(rows, lookup.select(*columns(keys)), keys, "left_anti")
