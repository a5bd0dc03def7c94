"""Snapshot-based change data capture (CDC). Changes are detected by exact value comparison, not by row hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierline.frames import materialize
from tierline.functions.columns import (
    column,
    columns,
    content,
    diff_field_names,
    exclude_names,
    resolve_column_names,
)
from tierline.functions.hashing import hash_input
from tierline.functions.times import OPEN_END, instant
from tierline.operators.bounds import get_latest_snapshot, get_earliest_snapshot
from tierline.operators.keys import latest_per_key, pair_by_key
from tierline.operators.layers import yn_flag

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UNCHANGED = "UNCHANGED"


def distinct_snapshot_times(df: DataFrame, snapshot_col: str) -> Iterator[Any]:
    """Iterate over the distinct non-null values of ``snapshot_col``, oldest first, for per-snapshot processing."""
    snapshot_times = df.select(column(snapshot_col)).dropna().distinct()
    return (
        row[0]
        for row in snapshot_times.repartition(1)
        .sortWithinPartitions(column(snapshot_col))
        .toLocalIterator()
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    payload_cols: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Classify each key as ``INSERT``, ``UPDATE``, ``DELETE`` or ``UNCHANGED``.

    ``changed_columns`` lists the payload columns modified by an update. Each snapshot is
    deduplicated by key, keeping the row that ranks highest by ``order_by``.
    """
    required_cols = columns(dict.fromkeys([*keys, *payload_cols, *order_by]))
    change_type = _change_type(old_df.schema, payload_cols)
    changed_cols = diff_field_names("old", "new", old_df.schema, payload_cols)
    return pair_by_key(
        old_df.select(*required_cols), new_df.select(*required_cols), keys, order_by
    ).select(
        "key.*",
        change_type.alias("change_type"),
        when(change_type == UPDATE, changed_cols).alias("changed_columns"),
    )


def diff_keyless(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two keyless snapshots."""
    combined_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    counts = combined_df.groupBy(*columns(old_df.columns)).agg(
        count_if(~col("_is_new")).alias("old_count"),
        count_if("_is_new").alias("new_count"),
    )
    change_type = when(col("new_count") > col("old_count"), "ADDED").otherwise(
        "REMOVED"
    )
    return counts.filter(col("old_count") != col("new_count")).withColumn(
        "change_type", change_type
    )


def row_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the full rows to insert, update and delete to turn ``old_df`` into ``new_df``.

    ``change_type`` is the first column. Without ``keys`` there are no updates, and a row is emitted
    once for each occurrence added or removed.
    """
    if not keys:
        count_delta = col("new_count") - col("old_count")
        change_type = when(count_delta > 0, INSERT).otherwise(DELETE)
        changes = _repeat_rows(diff_keyless(old_df, new_df), F.abs(count_delta))
        return changes.select(
            change_type.alias("change_type"), *columns(new_df.columns)
        )
    keys = resolve_column_names(new_df, keys)
    change_type = _change_type(new_df.schema, exclude_names(new_df.columns, keys))
    return (
        pair_by_key(old_df, new_df, keys, ())
        .select(
            change_type.alias("change_type"),
            "key.*",
            coalesce("new", "old").alias("_row"),
        )
        .filter(col("change_type") != UNCHANGED)
        .select("*", "_row.*")
        .select("change_type", *columns(new_df.columns))
    )


def _change_type(schema: StructType, payload_cols: Sequence[str]) -> Column:
    """Derive a key's change type from its ``old`` and ``new`` row structs."""
    return (
        when(col("old").isNull(), INSERT)
        .when(col("new").isNull(), DELETE)
        .when(
            content(schema, payload_cols, "old")
            != content(schema, payload_cols, "new"),
            UPDATE,
        )
        .otherwise(UNCHANGED)
    )


def _repeat_rows(
    df: DataFrame, num_copies: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, exploding in two stages to avoid building very large arrays."""
    chunked_df = df.withColumn(
        "_from", explode(sequence(lit(1), num_copies, lit(chunk_size)))
    )
    copy_indices = sequence(
        col("_from"), least(col("_from") + chunk_size - 1, num_copies)
    )
    return chunked_df.hint("rebalance").withColumn("_copy", explode(copy_indices))


@dataclass(frozen=True)
class SnapshotSeries:
    """Full snapshots of a keyed table, stored together and identified by the ``taken_at`` column.

    Each snapshot is deduplicated by key, keeping the row that ranks highest by ``order_by``.
    All snapshots are compared in one pass. Deduplication runs before any window function, so a
    key's window partition holds at most one row per snapshot.
    """

    rows: DataFrame
    taken_at: str
    keys: Sequence[str]
    payload: Sequence[str]
    order_by: Sequence[str] = ()

    def oldest(self) -> DataFrame:
        return get_earliest_snapshot(self.rows, self.taken_at)

    def newest(self) -> DataFrame:
        return get_latest_snapshot(self.rows, self.taken_at)

    def feed_schema(self) -> StructType:
        """Return the schema of ``change_feed``, for reading an exported feed."""
        change_type = lit(None).cast("string").alias("change_type")
        return self.rows.select(
            column(self.taken_at), change_type, *columns([*self.keys, *self.payload])
        ).schema

    def change_feed(self) -> DataFrame:
        """Return the inserts, updates and deletes between consecutive snapshots.

        A delete includes the key's last payload. A deleted key that reappears is an insert.
        """
        upsert_type = when(col("_previous").isNull(), INSERT).when(
            col("_changed"), UPDATE
        )
        delete_type = when(col("_vanishes"), DELETE)
        events = array(
            struct(
                column(self.taken_at).alias("_at"), upsert_type.alias("change_type")
            ),
            struct(col("_following").alias("_at"), delete_type.alias("change_type")),
        )
        return (
            self._steps()
            .select(inline(events), *columns([*self.keys, *self.payload]))
            .filter(col("change_type").isNotNull())
            .withColumnRenamed("_at", self.taken_at)
        )

    def versions(self) -> DataFrame:
        """Build the SCD Type 2 history, including soft deletes, that merging the snapshots in order would produce.

        Each insert or update is valid until the key's next change.
        """
        key_window = Window.partitionBy(*columns(self.keys)).orderBy(
            column(self.taken_at)
        )
        valid_to = lead(column(self.taken_at)).over(key_window)
        history_df = self.change_feed().select(
            "change_type",
            *columns([*self.keys, *self.payload]),
            column(self.taken_at).cast("timestamp_ntz").alias("sv_start_stp"),
            coalesce(valid_to.cast("timestamp_ntz"), instant(OPEN_END)).alias(
                "sv_end_stp"
            ),
            yn_flag(lead("change_type").over(key_window) == DELETE).alias(
                "sv_delt_flg"
            ),
            yn_flag(valid_to.isNull()).alias("sv_curr_vrsn_flg"),
        )
        return history_df.filter(col("change_type") != DELETE).drop("change_type")

    def hash_blind_spots(self) -> DataFrame:
        """Find updates that the row hash misses because a value only moved into a previously null column."""
        before_col, after_col = "_previous", "_payload"
        hash_input_before, hash_input_after = (
            array_compact(array(*hash_input(self.payload, of=struct_col)))
            for struct_col in (before_col, after_col)
        )
        changed_cols = diff_field_names(
            before_col, after_col, self.rows.schema, sorted(self.payload)
        )
        return (
            self._steps()
            .filter(col("_changed") & (hash_input_before == hash_input_after))
            .select(
                *columns([self.taken_at, *self.keys]),
                changed_cols.alias("changed_columns"),
            )
        )

    def repeated_keys(self, row_id_col: str) -> DataFrame:
        """Find duplicate keys within each snapshot and count their distinct payloads."""
        group_cols = columns([self.taken_at, *self.keys])
        payload_counts = self.rows.groupBy(*group_cols, *columns(self.payload)).agg(
            count("*").alias("_copies"), F.max(column(row_id_col)).alias("_row_id")
        )
        key_counts = payload_counts.groupBy(*group_cols).agg(
            F.sum("_copies").alias("copies"),
            count("*").alias("distinct_payloads"),
            F.max("_row_id").alias("kept_row_id"),
        )
        return key_counts.filter(col("copies") > 1)

    def _steps(self) -> DataFrame:
        """Compare each key in each snapshot with the previous and next snapshots.

        ``_previous`` is the payload in the previous snapshot, or null if the key was absent from it.
        ``_vanishes`` is true if the key is missing from the next snapshot, taken at ``_following``.
        """
        snapshot_time = column(self.taken_at)
        schema = self.rows.schema
        required_cols = columns(
            dict.fromkeys([self.taken_at, *self.keys, *self.payload, *self.order_by])
        )
        deduped_df = latest_per_key(
            self.rows.select(*required_cols), [self.taken_at, *self.keys], self.order_by
        )
        joined_df = deduped_df.join(self._calendar(), self.taken_at)

        key_window = Window.partitionBy(*columns(self.keys)).orderBy(snapshot_time)
        in_previous = lag("_following").over(key_window) == snapshot_time
        is_retained = lead(snapshot_time).over(key_window).eqNullSafe(col("_following"))
        transitions_df = joined_df.withColumn(
            "_payload", struct(*columns(self.payload))
        ).withColumns(
            {
                "_previous": when(in_previous, lag("_payload").over(key_window)),
                "_vanishes": ~is_retained,
            }
        )
        payload_changed = content(schema, self.payload, "_previous") != content(
            schema, self.payload
        )
        return transitions_df.withColumn(
            "_changed", col("_previous").isNotNull() & payload_changed
        )

    def _calendar(self) -> DataFrame:
        """Pair each snapshot time with the next. The result is materialized so the planner knows how small it is."""
        snapshot_time = column(self.taken_at)
        times_df = self.rows.select(snapshot_time).dropna().distinct()
        return materialize(
            times_df.withColumn(
                "_following", lead(snapshot_time).over(Window.orderBy(snapshot_time))
            )
        ).rows
