"""SCD merges implemented as joins and aggregations. Each returns the rows that replace the active ones.

``live`` (the active rows) and ``incoming`` share the same silver columns, and ``incoming`` has unique keys.
Results include an extra ``IN_BATCH`` column indicating whether the row's key exists in ``incoming``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tierline.context import RunContext
from tierline.functions.columns import (
    column,
    columns,
    content,
    exclude_names,
    resolve_column_names,
)
from tierline.functions.times import OPEN_END, instant
from tierline.operators.keys import latest_per_key, pair_by_key, sort_key
from tierline.operators.layers import audit_user, yn_flag
from tierline.operators.timeline import Timelines, earlier, aggregate_following

TIMES_WRITTEN = "times_written"
IN_BATCH = "_in_batch"


def merge_versions(
    live: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    context: RunContext,
    *,
    full_snapshot: bool,
    damaged: bool = False,
) -> DataFrame:
    """Apply an SCD Type 2 merge: when a payload changes, close the active version and insert the incoming one.

    Keys missing from the batch are left unchanged, or soft-deleted if it is a ``full_snapshot``.
    This takes a single join and preserves the active row count of each matched key. In a ``damaged`` table,
    where a key can have multiple active rows, a second join inserts a version only if none stays active.
    """
    schema = live.schema
    old = col("_old")
    new = col("_new")

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        # Put the hash first in the join key because Spark sorts numbers much faster than structs.
        key = content(schema, keys)
        return df.select(xxhash64(key), key, struct(*columns(schema.names))).toDF(
            "_lead", "_key", alias
        )

    joined = prepare_join_side(live, "_old").join(
        prepare_join_side(incoming, "_new"),
        ["_lead", "_key"],
        "left" if damaged else "full",
    )
    has_changed = content(schema, payload, "_old") != content(schema, payload, "_new")
    should_close = when(new.isNull(), full_snapshot).otherwise(has_changed)
    should_insert = lit(not damaged) & (old.isNull() | has_changed)
    stacked_versions = stack(
        lit(2), old, should_close, when(should_insert, new), lit(False)
    ).alias("_row", "_ends")
    merged = joined.select(stacked_versions, new.isNotNull().alias(IN_BATCH)).filter(
        col("_row").isNotNull()
    )
    close_values = _close_version_values(context, deleted=~col(IN_BATCH))
    merged = update_where(
        merged.select("_row.*", "_ends", IN_BATCH), col("_ends"), close_values
    ).drop("_ends")
    if not damaged:
        return merged
    key_and_payload = content(schema, [*keys, *payload])
    existing = live.select(key_and_payload.alias("_held")).distinct()
    inserts = incoming.join(existing, key_and_payload == col("_held"), "left_anti")
    return merged.unionByName(inserts.withColumn(IN_BATCH, lit(True)))


def upsert(
    live: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    context: RunContext,
    *,
    full_snapshot: bool,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply an SCD Type 1 merge: the incoming row overwrites the active one and no history is kept.

    With ``order_by``, the incoming row must rank higher, so late-arriving and replayed rows are ignored.
    Without it, or in a ``full_snapshot``, any payload change overwrites. A snapshot also soft-deletes
    missing keys. The ``times_written`` column, if present, counts the writes per key.
    """
    schema = live.schema
    old = col("old")
    new = col("new")
    order_by = exclude_names(resolve_column_names(live, order_by), keys)
    if order_by and not full_snapshot:
        update_condition = sort_key(order_by, "new") > sort_key(order_by, "old")
    else:
        update_condition = content(schema, payload, "new") != content(
            schema, payload, "old"
        )
    should_overwrite = old.isNotNull() & new.isNotNull() & update_condition

    paired = pair_by_key(live, incoming, keys, order_by).withColumn(
        "_overwrites", should_overwrite
    )
    resolved = paired.withColumn(
        "_row", expr("IF(_overwrites OR old IS NULL, new, old)")
    )
    merged = resolved.select(
        "key.*",
        "_row.*",
        "_overwrites",
        old.alias("_old"),
        new.isNull().alias("_absent"),
    )

    audit_values = {
        name: col(f"_old.{name}") for name in ("sv_add_stp", "sv_add_user_id")
    }
    if TIMES_WRITTEN in schema.names:
        audit_values[TIMES_WRITTEN] = col(f"_old.{TIMES_WRITTEN}") + 1
    merged = update_where(merged, col("_overwrites"), audit_values)
    if full_snapshot:
        merged = update_where(
            merged, col("_absent"), _close_version_values(context, deleted=lit(True))
        )
    return merged.select(*columns(schema.names), (~col("_absent")).alias(IN_BATCH))


def versions_from_updates(
    updates: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    at: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 version for each payload change, valid from ``at`` until the key's next change.

    Updates with the same key and timestamp are deduplicated to the highest by ``order_by``. The
    result is independent of arrival order. Keys that are not hot take one shuffle and one sort,
    and their output is range-partitioned by ``keys``.
    """
    valid_updates = updates.filter(column(at).isNotNull())
    payload_struct = content(updates.schema, payload)
    timelines = Timelines.of(updates, keys, at)

    def build_versions_windowed(df: DataFrame) -> DataFrame:
        deduplicated = latest_per_key(
            df.repartitionByRange(*columns(keys)), [*keys, at], order_by
        )
        window = Window.partitionBy(*columns(keys)).orderBy(column(at))
        changes = deduplicated.withColumn(
            "_opens", ~lag(payload_struct).over(window).eqNullSafe(payload_struct)
        ).filter("_opens")
        return changes.drop("_opens").withColumn("_next", lead(column(at)).over(window))

    def build_versions_sliced(df: DataFrame) -> DataFrame:
        deduplicated = latest_per_key(df, [*keys, at], order_by)
        state = struct(column(at).alias("at"), payload_struct.alias("payload"))
        with_previous = timelines.with_running(
            deduplicated, at, _previous=earlier("max", state)
        )
        changes = with_previous.filter(
            ~col("_previous.payload").eqNullSafe(state["payload"])
        ).drop("_previous")
        return timelines.with_running(
            changes, at, _next=aggregate_following("min", column(at))
        )

    if timelines.is_hot is None:
        versions = build_versions_windowed(valid_updates)
    else:
        versions = build_versions_windowed(
            valid_updates.filter(~timelines.is_hot)
        ).unionByName(build_versions_sliced(valid_updates.filter(timelines.is_hot)))
    return versions.select(
        *columns(updates.columns),
        column(at).cast("timestamp_ntz").alias("sv_start_stp"),
        coalesce(col("_next").cast("timestamp_ntz"), instant(OPEN_END)).alias(
            "sv_end_stp"
        ),
        lit("N").alias("sv_delt_flg"),
        yn_flag(col("_next").isNull()).alias("sv_curr_vrsn_flg"),
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the equivalent of SQL's ``UPDATE ... SET ... WHERE`` as a projection."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(column(name))
            for name, value in assignments.items()
        }
    )


def _close_version_values(context: RunContext, deleted: Column) -> dict[str, Column]:
    now = instant(context.instant)
    return {
        "sv_end_stp": now,
        "sv_update_stp": now,
        "sv_update_user_id": audit_user(context),
        "sv_delt_flg": yn_flag(deleted),
        "sv_curr_vrsn_flg": lit("N"),
    }
