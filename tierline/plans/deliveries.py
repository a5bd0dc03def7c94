"""Export full extracts and change feeds to downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from tierline.context import LoadResult
from tierline.functions.columns import column, resolve_column_names
from tierline.operators.changes import (
    SnapshotSeries,
    row_changes,
    distinct_snapshot_times,
)
from tierline.operators.conform import align
from tierline.sinks.exports import FileFormat, export_files
from tierline.sinks.layouts import Layout
from tierline.sinks.tables import PartitionedTable

FEED_FOLDER = "snapshot"


def export_feed(
    snapshots: SnapshotSeries, path: str, file_format: FileFormat
) -> LoadResult:
    """Write the changes between consecutive snapshots, with one partition directory per snapshot.

    Directories are named with the digits of the snapshot timestamp, so they sort in the order consumers must
    apply them. A snapshot with no changes produces an empty feed, which distinguishes it from a missed snapshot.
    """
    partition_expr = regexp_replace(
        column(snapshots.taken_at).cast("string"), "[^0-9]", ""
    )
    partition_values = distinct_snapshot_times(
        snapshots.rows.select(partition_expr.alias(FEED_FOLDER)), FEED_FOLDER
    )
    feed_df = snapshots.change_feed().withColumn(FEED_FOLDER, partition_expr)
    return export_files(
        feed_df,
        path,
        file_format,
        [FEED_FOLDER],
        (f"{FEED_FOLDER}={value}" for value in partition_values),
    )


@dataclass(frozen=True)
class Delivery:
    """The export results for one delivery to a consumer. The first delivery has no ``changes``."""

    number: int
    full: LoadResult
    changes: LoadResult | None = None

    @property
    def result(self) -> LoadResult:
        """The change export's result if it failed, otherwise the full extract's result."""
        return (
            self.changes if self.changes and not self.changes.succeeded else self.full
        )


def deliver(
    df: DataFrame,
    path: str,
    layout: Layout,
    state_table: PartitionedTable,
    keys: Sequence[str] = (),
) -> Delivery:
    """Write ``path/full`` and, from the second delivery on, ``path/changes/<number>``.

    ``state_table`` stores the last delivered snapshot and is updated only after both exports
    succeed. An interrupted delivery is therefore retried with the same sequence number, so the
    change files have no gaps.
    """
    keys = resolve_column_names(df, keys)
    previous_partitions = state_table.parts()
    delivery_number = (
        int(previous_partitions[0].removeprefix("delivery_")) + 1
        if previous_partitions
        else 1
    )
    staged = state_table.stage(
        align(df, state_table.schema) if previous_partitions else df,
        f"delivery_{delivery_number}",
    )
    if not staged.result.succeeded:
        return Delivery(delivery_number, staged.result)

    current_df, changes_result = staged.read(), None
    if previous_partitions:
        changes_df = layout.records(row_changes(state_table.read(), current_df, keys))
        changes_result = export_files(
            changes_df, f"{path}/changes/{delivery_number:06d}", layout.file_format
        )
    delivery = Delivery(
        delivery_number,
        export_files(layout.records(current_df), f"{path}/full", layout.file_format),
        changes_result,
    )
    if delivery.result.succeeded:
        state_table.publish(staged, retire=previous_partitions)
    return delivery
