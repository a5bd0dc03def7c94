"""Silver loads: merge batches by key into a versioned table (SCD Type 1 or Type 2)."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    when,
)

from tierline.context import FAILED, SUCCESS, Layer, LoadResult, RunContext, verdict
from tierline.folders import temporary_folder, generate_unique_name
from tierline.frames import materialize
from tierline.functions.columns import (
    columns,
    exclude_names,
    resolve_column_names,
    total,
)
from tierline.functions.times import INITIAL_WATERMARK, OPEN_END, instant
from tierline.ledger.watermarks import StoredWatermark
from tierline.operators import merges
from tierline.operators.changes import SnapshotSeries, distinct_snapshot_times
from tierline.operators.conform import cast_to_target_types, align
from tierline.operators.history import roll_back_to
from tierline.operators.keys import latest_per_key, semi_join_on_keys, anti_join_on_keys
from tierline.operators.layers import (
    as_silver_history,
    business_columns,
    build_hash_columns,
    is_active,
    promote,
)
from tierline.plans.keyed import ROWS_PER_RANGE, KeyRanges
from tierline.sinks.tables import CatalogEntry, PartitionedTable, StagedWrite

_LIVE_PARTITION_PREFIX = "live"
_EDITION = "tierline.edition"
_MERGED_AT = "tierline.merged_at"
# Set while a key may have duplicate active rows: after a history replacement or a failed count reconciliation.
_SUSPECT_PROPERTY = "tierline.suspect"
# Broadcast thresholds for an incremental batch: maximum key count, and maximum fraction of the affected ranges' size.
_FEW_KEYS, _SMALL_SHARE = 500_000, 0.005


def edition_of(table: CatalogEntry) -> str:
    """Return a token that changes whenever a silver table has changes not detectable from newer ``sv_update_stp`` values."""
    return table.properties().get(_EDITION, "")


@dataclass(frozen=True)
class SilverTable:
    """A silver table and its merge configuration.

    ``order_by``
        the columns used to pick the latest row per key in a batch. Without it, duplicate keys fail the merge.
    ``payload``
        the non-key business columns to keep; defaults to all.
    ``rows_per_range``
        the approximate number of active rows per key range. Incremental loads rewrite only the affected ranges.

    Active and closed versions are stored in separate partitions. A merge reads and rewrites only active
    rows and appends the versions it closes, so its cost does not grow with the history.
    """

    table: PartitionedTable
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    payload: Sequence[str] | None = None
    rows_per_range: int = ROWS_PER_RANGE

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(f"Cannot merge into {self.table.name} without a key")

    def live_rows(self) -> DataFrame:
        """Read the active versions without scanning the closed partitions."""
        return self.table.read(
            [
                name
                for name in self.table.parts()
                if name.startswith(_LIVE_PARTITION_PREFIX)
            ]
        )

    def merge_versions(
        self, batch_df: DataFrame, context: RunContext, *, full_snapshot: bool = False
    ) -> LoadResult:
        """Apply an SCD Type 2 merge at the run timestamp. The merge is idempotent."""
        merge = partial(
            merges.merge_versions, context=context, full_snapshot=full_snapshot
        )
        duplicate_safe_merge = partial(merge, damaged=True)
        strategies = (
            [duplicate_safe_merge]
            if self.table.properties().get(_SUSPECT_PROPERTY)
            else [merge, duplicate_safe_merge]
        )
        return self._merge(
            self._open_versions(batch_df, context), strategies, context, full_snapshot
        )

    def upsert(
        self,
        batch_df: DataFrame,
        context: RunContext,
        *,
        full_snapshot: bool = False,
        count_writes: bool = False,
    ) -> LoadResult:
        """Apply an SCD Type 1 merge. If the ``order_by`` columns are stored, late rows never overwrite newer ones.

        With ``count_writes``, add a ``times_written`` column to the table.
        """
        source_df = self._open_versions(batch_df, context)
        if count_writes:
            source_df = source_df.withColumn(merges.TIMES_WRITTEN, lit(1))
        order_by = (
            [] if exclude_names(self.order_by, source_df.columns) else self.order_by
        )
        merge = partial(
            merges.upsert,
            context=context,
            full_snapshot=full_snapshot,
            order_by=order_by,
        )
        return self._merge(source_df, [merge], context, full_snapshot)

    def catch_up(
        self,
        bronze_df: DataFrame,
        merge: Callable[[DataFrame, RunContext], LoadResult],
        context: RunContext,
        feed: str = "main",
    ) -> LoadResult:
        """Call ``merge`` on each unprocessed bronze load, oldest first, using that load's timestamp.

        The resulting history is the same regardless of how many runs were skipped. Each bronze file has a
        single ``bz_add_stp``, so file statistics prune the other loads. Returns the summed row counts.
        """
        watermark = StoredWatermark(self.table, feed)
        load_time_col = col("bz_add_stp")
        bronze_df = bronze_df.withColumn(
            "bz_add_stp", load_time_col.cast("timestamp_ntz")
        )
        if merged_until := watermark.get():
            bronze_df = bronze_df.filter(
                load_time_col > instant(datetime.fromisoformat(merged_until))
            )
        totals = LoadResult(0, 0, SUCCESS, 0)
        for loaded_at in list(distinct_snapshot_times(bronze_df, "bz_add_stp")):
            # Clamp to the last merge time so that an intervening merge cannot make a version end before it starts.
            effective_at = max(loaded_at, self._merged_at() or loaded_at)
            result = merge(
                bronze_df.filter(load_time_col == instant(loaded_at)),
                context.at(effective_at),
            )
            rows_read = totals.records_read + result.records_read
            rows_written = totals.records_written + result.records_written
            totals = LoadResult(
                rows_read,
                rows_written,
                result.status if totals.succeeded else FAILED,
                result.active_rows,
            )
            # A merge that fails reconciliation is still published. One with no active row count was not published.
            if result.active_rows is None:
                return totals
            watermark.advance(loaded_at.isoformat())
        return (
            totals
            if self.table.exists()
            else merge(bronze_df, context.at(INITIAL_WATERMARK))
        )

    def replace(
        self, history_df: DataFrame, merged_until: datetime | None = None
    ) -> LoadResult:
        """Replace the entire history with ``history_df``, which must already have the silver columns.

        ``catch_up`` then replays the bronze loads after ``merged_until``, or all of them by default.
        """
        ranges = self._ranges(history_df)
        latest_change_time = F.max(
            greatest("sv_start_stp", nullif("sv_end_stp", instant(OPEN_END)))
        ).cast("string")
        staged = self.table.stage(
            ranges.clustered(history_df),
            _partition_name(ranges),
            newest=latest_change_time,
        )
        if staged.result.succeeded:
            for watermark in StoredWatermark.all_of(self.table):
                watermark.advance(
                    min(watermark.get(), merged_until.isoformat())
                    if merged_until
                    else ""
                )
            properties = {
                _MERGED_AT: staged.metrics["newest"] or "",
                _SUSPECT_PROPERTY: "yes",
            }
            self._show(staged, ranges, self.table.parts(), properties, new_edition=True)
        return LoadResult(
            staged.rows_sent,
            staged.rows_stored,
            staged.result.status,
            _live_count(staged),
        )

    def rebuild(self, snapshots: SnapshotSeries, context: RunContext) -> LoadResult:
        """Rebuild the entire history from retained snapshots in one pass instead of one merge per snapshot."""
        result = self.replace(
            as_silver_history(snapshots.versions(), self.keys, context)
        )
        latest_key_count = (
            snapshots.newest().select(*columns(self.keys)).distinct().count()
        )
        status = (
            verdict(latest_key_count, result.active_rows)
            if result.succeeded
            else FAILED
        )
        return LoadResult(
            snapshots.rows.count(), result.records_written, status, result.active_rows
        )

    def roll_back(self, as_of: datetime) -> LoadResult:
        """Roll back every load after ``as_of``. Downstream gold tables detect the rollback on their next load."""
        return self.replace(roll_back_to(self.table.read(), as_of), as_of)

    def _open_versions(self, batch_df: DataFrame, context: RunContext) -> DataFrame:
        """Deduplicate the batch to one open version per key, with the key's source row count in ``_copies``."""
        output_cols = (
            business_columns(batch_df)
            if self.payload is None
            else resolve_column_names(batch_df, [*self.keys, *self.payload])
        )
        required_cols = resolve_column_names(batch_df, [*output_cols, *self.order_by])
        run_id = (
            col("bz_run_id") if "bz_run_id" in batch_df.columns else lit(context.run_id)
        )
        df = batch_df.select(*columns(required_cols), run_id.alias("bz_run_id"))
        if self.table.exists():
            df = cast_to_target_types(df, self.table.schema)
        latest_df = latest_per_key(df, self.keys, self.order_by, _copies=count("*"))

        business_cols = columns(resolve_column_names(df, output_cols))
        hash_cols = [
            expr.alias(name)
            for name, expr in build_hash_columns(
                latest_df.select(*business_cols), self.keys
            ).items()
        ]
        return promote(
            latest_df.select(*business_cols, *hash_cols, "bz_run_id", "_copies"),
            Layer.SILVER,
            context,
        )

    def _merge(
        self,
        source_df: DataFrame,
        strategies: Sequence[Callable[..., DataFrame]],
        context: RunContext,
        full_snapshot: bool,
    ) -> LoadResult:
        """Merge into the active rows of the affected ranges, reading the source only once.

        Fall back to the next of the ``strategies`` only if a batch key ends up with duplicate active rows.
        """
        ranges = self._ranges(source_df)
        if not ranges.parts:
            return self._load_first(source_df, ranges, context)
        with temporary_folder(self.table.spark, "batch") as temp_dir:
            source_df, metrics = materialize(
                source_df,
                temp_dir,
                rows_read=total("_copies"),
                parts=collect_set(ranges.part),
            )
            key_count = metrics["row_count"]
            self._refuse_unordered_repeats(metrics["rows_read"], key_count)
            affected_partitions = {
                *metrics["parts"],
                *(ranges.parts if full_snapshot else ranges.strays),
            }

            active_df = self.table.read(affected_partitions)
            incoming_df = align(source_df.drop("_copies"), active_df.schema)
            keys, unchanged_df = resolve_column_names(
                incoming_df, self.keys
            ), active_df.limit(0)
            if not full_snapshot and key_count <= min(
                _FEW_KEYS, _SMALL_SHARE * self.rows_per_range * len(affected_partitions)
            ):
                keys_df = broadcast(incoming_df.select(*columns(keys)))
                active_df, unchanged_df = semi_join_on_keys(
                    active_df, keys_df, keys
                ), anti_join_on_keys(active_df, keys_df, keys)
            for merge in strategies:
                merged_df, observation = (
                    merge(active_df, incoming_df, keys, self._compared(incoming_df)),
                    Observation(),
                )
                output_df = ranges.clustered(
                    merged_df.unionByName(unchanged_df, allowMissingColumns=True),
                    len(affected_partitions),
                )
                output_df = output_df.observe(
                    observation,
                    count_if(is_active() & col(merges.IN_BATCH)).alias("accounted"),
                )
                staged = self.table.stage(
                    output_df.drop(merges.IN_BATCH), _partition_name(ranges)
                )
                if (active_count := observation.get["accounted"]) == key_count:
                    break
        result = LoadResult(
            metrics["rows_read"],
            staged.rows_stored,
            verdict(key_count, active_count),
            active_count,
        )
        return self._publish(staged, ranges, affected_partitions, context, result)

    def _compared(self, incoming_df: DataFrame) -> list[str]:
        """Return the columns used for change detection. A new ``order_by`` value alone is not a change."""
        if self.payload is not None:
            return exclude_names(
                resolve_column_names(incoming_df, self.payload), self.keys
            )
        return exclude_names(
            business_columns(incoming_df),
            [*self.keys, *self.order_by, merges.TIMES_WRITTEN],
        )

    def _load_first(
        self, source_df: DataFrame, ranges: KeyRanges, context: RunContext
    ) -> LoadResult:
        """Write the batch directly, since the table has no active rows to join against."""
        observation = Observation()
        incoming_df = source_df.observe(
            observation, total("_copies").alias("rows")
        ).drop("_copies")
        if self.table.exists():
            incoming_df = align(incoming_df, self.table.schema)
        staged = self.table.stage(incoming_df, ranges.part)
        self._refuse_unordered_repeats(observation.get["rows"], staged.rows_sent)
        result = LoadResult(
            observation.get["rows"],
            staged.rows_stored,
            staged.result.status,
            staged.rows_stored,
        )
        return self._publish(staged, ranges, (), context, result)

    def _refuse_unordered_repeats(self, rows_read: int, key_count: int) -> None:
        if rows_read != key_count and not self.order_by:
            raise ValueError(
                f"The batch for {self.table.name} repeats keys, and no column says which row counts"
            )

    def _publish(
        self,
        staged: StagedWrite,
        ranges: KeyRanges,
        replaced_partitions: Collection[str],
        context: RunContext,
        result: LoadResult,
    ) -> LoadResult:
        """Publish a staged merge. ``result`` reconciles the batch's distinct keys with their active rows.

        A failed reconciliation is reported but does not block publishing: it indicates pre-existing
        duplicate active rows, which leaving the table stale would not fix.
        """
        if not staged.result.succeeded:
            return LoadResult(result.records_read, 0, FAILED)
        last_merged_at = self._merged_at() or datetime.min
        properties = {
            _MERGED_AT: str(max(last_merged_at, context.instant)),
            _SUSPECT_PROPERTY: "" if result.succeeded else "yes",
        }
        self._show(
            staged,
            ranges,
            replaced_partitions,
            properties,
            new_edition=context.instant <= last_merged_at,
        )
        return result

    def _show(
        self,
        staged: StagedWrite,
        ranges: KeyRanges,
        replaced_partitions: Collection[str],
        properties: dict[str, str],
        new_edition: bool,
    ) -> None:
        """Publish the write. A new edition is set both before (in case of a crash) and after (for concurrent readers)."""
        self.table.create(staged.schema)
        self.table.set_properties(
            properties
            | ({_EDITION: generate_unique_name("before")} if new_edition else {})
        )
        self.table.publish(staged, retire=replaced_partitions)
        if new_edition:
            self.table.set_properties({_EDITION: generate_unique_name("after")})
        ranges.split_large(staged, self.rows_per_range)

    def _merged_at(self) -> datetime | None:
        merged_at = self.table.properties().get(_MERGED_AT)
        return datetime.fromisoformat(merged_at) if merged_at else None

    def _ranges(self, df: DataFrame) -> KeyRanges:
        return KeyRanges.of(self.table, _LIVE_PARTITION_PREFIX, df, self.keys)


def _partition_name(ranges: KeyRanges) -> Column:
    return when(is_active(), ranges.part).otherwise(generate_unique_name("closed"))


def _live_count(staged: StagedWrite) -> int:
    return sum(
        row_count
        for name, row_count in staged.stored.items()
        if name.startswith(_LIVE_PARTITION_PREFIX)
    )
