"""Tables partitioned by key range, so that a change rewrites only the affected partitions."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    split,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from tierline.context import SUCCESS, LoadResult
from tierline.folders import temporary_folder
from tierline.frames import collect_control_rows, materialize
from tierline.functions.columns import (
    column,
    columns,
    array_bisect_right,
    resolve_column_names,
)
from tierline.operators.conform import cast_to_target_types, conform
from tierline.operators.keys import (
    split_by_bloom_filter,
    semi_join_on_keys,
    anti_join_on_keys,
)
from tierline.sinks.tables import PartitionedTable, StagedWrite

ROWS_PER_RANGE = 2_000_000
# Soft limit on the range count, since every publish lists all ranges. Near it, ranges grow instead of splitting.
_MANY_RANGES = 4_096
_FEW_RANGES = 4
# Number of tasks that may write one range in parallel. Adaptive query execution splits large ranges further.
_WRITERS_PER_RANGE = 16
# Above this average file count per range, a rewrite also compacts the unchanged rows.
_FILES_PER_RANGE = 2 * _WRITERS_PER_RANGE


@dataclass(frozen=True)
class KeyRanges:
    """A table's key-range partitioning. Each partition in ``parts`` is named after its range's lower bound.

    A key's position is its first column, if numeric or a date, plus a fraction derived from the hash of
    the full key. Recent keys, which change most often, thus share a few ranges, while other key types are
    distributed evenly. A table starts with a single range, and oversized ranges are split.
    """

    table: PartitionedTable
    parts: list[str]
    prefix: str
    position: Column
    cuts: list[float]

    @classmethod
    def of(
        cls, table: PartitionedTable, label: str, rows: DataFrame, keys: Sequence[str]
    ) -> KeyRanges:
        """Build the ranges from partition names starting with ``label``. ``rows`` must have the table's key types."""
        keys = resolve_column_names(rows, keys)
        key_signature = ",".join(
            rows.schema[key].simpleString() for key in keys
        ).lower()
        prefix = f"{label}_{zlib.crc32(key_signature.encode()):08x}_"
        partitions = [name for name in table.parts() if name.startswith(label)]
        encoded_bounds = (
            bytes.fromhex(name.removeprefix(prefix))
            for name in partitions
            if name.startswith(prefix)
        )
        split_points = sorted(
            {struct.unpack(">d", bound)[0] for bound in encoded_bounds} - {-math.inf}
        )
        return cls(
            table, partitions, prefix, _position(rows.schema, keys), split_points
        )

    @property
    def part(self) -> Column:
        """An expression for the name of the range partition that each row belongs to."""
        names = [
            self.prefix + struct.pack(">d", lower_bound).hex()
            for lower_bound in (-math.inf, *self.cuts)
        ]
        if not self.cuts:
            return lit(names[0])
        # Join the values into one string so that thousands of them need only a single lit() call.
        split_points = split(lit(",".join(map(repr, self.cuts))), ",").cast(
            "array<double>"
        )
        return get(
            split(lit(",".join(names)), ","),
            array_bisect_right(split_points, self.position, len(self.cuts)),
        )

    @property
    def strays(self) -> list[str]:
        """The partitions written with a different key definition. The next change must rewrite all of them."""
        return [name for name in self.parts if not name.startswith(self.prefix)]

    def clustered(self, rows: DataFrame, num_ranges: int | None = None) -> DataFrame:
        """Repartition ``rows`` by range to avoid writing one file per task and range.

        Skip the shuffle if the table has few ranges, or the rows are known to span few (``num_ranges``).
        """
        if min(len(self.cuts) + 1, num_ranges or math.inf) <= _FEW_RANGES:
            return rows
        shuffle_cols = {
            "_range": self.part,
            "_lane": pmod(xxhash64(self.position), lit(_WRITERS_PER_RANGE)),
        }
        return (
            rows.withColumns(shuffle_cols)
            .hint("rebalance", *shuffle_cols)
            .drop(*shuffle_cols)
        )

    def with_room_for(self, rows: DataFrame, rows_per_range: int) -> KeyRanges:
        """Return these ranges pre-split as ``split_large`` would split them if they contained only ``rows``."""
        oversized, num_ranges = self._oversized(
            dict(collect_control_rows(rows.groupBy(self.part).count())), rows_per_range
        )
        return (
            self._divided(rows.filter(self.part.isin(oversized)), num_ranges)
            if oversized
            else self
        )

    def split_large(self, published: StagedWrite, rows_per_range: int) -> None:
        """Rewrite the ranges of a published write that exceed twice the target size as target-sized ranges."""
        oversized, num_ranges = self._oversized(published.stored, rows_per_range)
        if not oversized:
            return
        oversized_df = self.table.read(oversized)
        split_ranges = self._divided(oversized_df, num_ranges)
        staged = self.table.stage(
            split_ranges.clustered(oversized_df), split_ranges.part
        )
        if staged.result.succeeded:
            self.table.publish(staged, retire=oversized)

    def _oversized(
        self, rows_by_partition: Mapping[str, int], rows_per_range: int
    ) -> tuple[list[str], int]:
        """Return the partitions over twice the target size, and the total number of ranges to split them into."""
        sizes = {
            name: size
            for name, size in rows_by_partition.items()
            if name.startswith(self.prefix)
        }
        estimated_total_rows = (
            sum(sizes.values()) * (len(self.cuts) + 1) // max(len(sizes), 1)
        )
        target_size = max(rows_per_range, estimated_total_rows // _MANY_RANGES)
        oversized = {
            name: size for name, size in sizes.items() if size > 2 * target_size
        }
        return list(oversized), sum(oversized.values()) // target_size

    def _divided(self, rows: DataFrame, num_ranges: int) -> KeyRanges:
        percentiles = expr(
            f"array({', '.join(f'{(i + 0.001) / num_ranges}D' for i in range(1, num_ranges))})"
        )
        [split_points] = rows.agg(
            percentile_approx(self.position, percentiles, 100 * num_ranges)
        ).first()
        return replace(self, cuts=sorted({*self.cuts, *split_points}))


@dataclass(frozen=True)
class KeyedTable:
    """A range-partitioned table that supports replacing rows by key."""

    table: PartitionedTable
    keys: Sequence[str]
    rows_per_range: int = ROWS_PER_RANGE

    def replace(self, rows: DataFrame) -> LoadResult:
        """Replace the entire table contents with ``rows``."""
        ranges = KeyRanges.of(self.table, "keys", rows, self.keys)
        return self._publish(
            ranges,
            self.table.stage(ranges.clustered(rows), ranges.part),
            self.table.parts(),
        )

    def position(self, rows: DataFrame) -> Column:
        """Return the expression used to range-partition ``rows`` by key."""
        return _position(rows.schema, resolve_column_names(rows, self.keys))

    def rewrite(
        self,
        changes_df: DataFrame,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        *,
        adding: DataFrame | None = None,
        clustered: bool = False,
    ) -> LoadResult:
        """Replace the existing rows for the keys in ``changes_df`` with ``merge(existing_rows, changes_df)``.

        ``existing_rows`` is ``None`` if the table does not exist yet. ``changes_df`` is evaluated once; if it
        is empty, an existing table is left untouched. ``adding`` has one row for each row that may be added
        for those keys, and is used to pre-split ranges before writing. Set ``clustered`` to skip the shuffle
        when the merged rows are already range-partitioned by ``position``.
        """
        if table_exists := self.table.exists():
            changes_df = cast_to_target_types(
                changes_df, self.table.read().select(*columns(self.keys)).schema
            )
        ranges = KeyRanges.of(self.table, "keys", changes_df, self.keys)
        with temporary_folder(self.table.spark, "changes") as temp_dir:
            changes_df, metrics = materialize(
                changes_df, temp_dir, parts=collect_set(ranges.part)
            )
            if table_exists and not metrics["row_count"]:
                return LoadResult(0, 0, SUCCESS)
            legacy_partitions = [
                name
                for name in self.table.parts()
                if not name.startswith(ranges.prefix)
            ]
            partitions = [*metrics["parts"], *legacy_partitions]
            changed_keys_df = changes_df.select(*columns(self.keys))
            existing_df, num_ranges = (
                self.table.read(partitions) if table_exists else None
            ), len(partitions)
            if adding is not None:
                expected_keys_df = conform(adding, changed_keys_df.schema)
                if table_exists:
                    expected_keys_df = expected_keys_df.union(
                        existing_df.select(*columns(self.keys))
                    )
                split_ranges = ranges.with_room_for(
                    expected_keys_df, self.rows_per_range
                )
                ranges, num_ranges = split_ranges, num_ranges + len(
                    split_ranges.cuts
                ) - len(ranges.cuts)

            def cluster_if_needed(rows: DataFrame, is_clustered: bool) -> DataFrame:
                return rows if is_clustered else ranges.clustered(rows, num_ranges)

            if table_exists:
                candidates_df, unmatched_df = split_by_bloom_filter(
                    existing_df, changed_keys_df, self.keys
                )
                merged_df = merge(
                    semi_join_on_keys(
                        candidates_df, changed_keys_df.distinct(), self.keys
                    ),
                    changes_df,
                )
                false_positives_df = anti_join_on_keys(
                    candidates_df, changed_keys_df.distinct(), self.keys
                )
                is_compact = not legacy_partitions and len(
                    existing_df.inputFiles()
                ) <= _FILES_PER_RANGE * len(partitions)
                unchanged_df = cluster_if_needed(unmatched_df, is_compact).unionByName(
                    ranges.clustered(false_positives_df, num_ranges)
                )
                output_df = unchanged_df.unionByName(
                    cluster_if_needed(merged_df, clustered)
                )
            else:
                output_df = cluster_if_needed(merge(None, changes_df), clustered)
            staged = self.table.stage(output_df, ranges.part)
        return replace(
            self._publish(ranges, staged, partitions), records_read=metrics["row_count"]
        )

    def overwrite(self, rows: DataFrame) -> LoadResult:
        """Write ``rows``, replacing all existing rows that have the same keys."""
        return self.rewrite(rows, lambda existing_df, changes_df: changes_df)

    def _publish(
        self, ranges: KeyRanges, staged: StagedWrite, replaced_partitions: Sequence[str]
    ) -> LoadResult:
        if staged.result.succeeded:
            self.table.publish(staged, retire=replaced_partitions)
            ranges.split_large(staged, self.rows_per_range)
        return staged.result


def _position(schema: StructType, keys: Sequence[str]) -> Column:
    first_key = column(keys[0])
    hash_fraction = pmod(xxhash64(*columns(keys)), lit(1 << 40)) / (1 << 40)
    match schema[keys[0]].dataType:
        case IntegralType() | DecimalType():
            return coalesce(first_key.cast("double"), lit(0)) + hash_fraction
        case DateType() | TimestampNTZType():
            return coalesce(unix_date(first_key.cast("date")), lit(0)) + hash_fraction
    return hash_fraction
