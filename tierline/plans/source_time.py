"""SCD Type 2 history effective-dated by source event time rather than load time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tierline.context import LoadResult, RunContext
from tierline.functions.columns import column, columns
from tierline.operators.bounds import filter_by_key_range
from tierline.operators.keys import join_on_keys, split_by_bloom_filter
from tierline.operators.layers import as_silver_history
from tierline.operators.merges import versions_from_updates
from tierline.plans.keyed import KeyedTable
from tierline.sinks.tables import PartitionedTable, sanitize_name


@dataclass(frozen=True)
class SourceTimeHistory:
    """Tracks versions of ``payload`` effective from ``changed_at``, breaking ties with ``order_by``.

    A late-arriving update can split a version or turn a no-op update into a real change.
    All ``updates`` are therefore retained, and each key's versions are rebuilt from them, starting
    at the key's earliest timestamp in the batch.
    """

    versions: KeyedTable
    updates: PartitionedTable
    quarantine: PartitionedTable
    payload: Sequence[str]
    changed_at: str
    order_by: Sequence[str]

    def merge(
        self, batch_df: DataFrame, batch_name: str, context: RunContext
    ) -> LoadResult:
        """Merge a batch into the history. Retries must reuse the same ``batch_name``.

        Rows with a null ``changed_at`` are quarantined.
        """
        keys = self.versions.keys
        changed_at = column(self.changed_at)
        required_cols = columns([*keys, *self.order_by, *self.payload, self.changed_at])
        valid_df = batch_df.filter(changed_at.isNotNull()).select(*required_cols)
        for table, df in (
            (self.quarantine, batch_df.filter(changed_at.isNull())),
            (self.updates, valid_df),
        ):
            if not (write_result := table.put(df, batch_name)).succeeded:
                return write_result
        affected_keys_df = valid_df.groupBy(*columns(keys)).agg(
            F.min(changed_at).alias("_since")
        )
        rebuild_versions = partial(
            self._derive, part=sanitize_name(batch_name), context=context
        )
        result = self.versions.rewrite(
            affected_keys_df, rebuild_versions, adding=valid_df, clustered=True
        )
        return replace(result, records_read=write_result.records_read)

    def _derive(
        self,
        existing_df: DataFrame | None,
        affected_keys_df: DataFrame,
        part: str,
        context: RunContext,
    ) -> DataFrame:
        """Rebuild the versions of the affected keys.

        Every update in the batch's own ``part`` is relevant, so only the other parts are filtered by key.
        """
        keys, since = self.versions.keys, col("_since")
        batch_df = self.updates.read([part])
        prior_updates_df = self.updates.read(set(self.updates.parts()) - {part})
        candidates_df, _ = split_by_bloom_filter(
            filter_by_key_range(prior_updates_df, affected_keys_df, keys[0]),
            affected_keys_df,
            keys,
        )
        matched_updates_df = join_on_keys(
            candidates_df, affected_keys_df, keys, "inner"
        )
        if existing_df is None:
            return self._as_versions(
                batch_df.unionByName(matched_updates_df.drop("_since")), context
            )

        # Versions that ended before _since are unchanged. The one active at _since replaces all earlier updates.
        matched_versions_df = join_on_keys(existing_df, affected_keys_df, keys, "inner")
        unchanged_df = matched_versions_df.filter(col("sv_end_stp") < since).drop(
            "_since"
        )
        active_df = matched_versions_df.filter(
            (col("sv_start_stp") < since) & (since <= col("sv_end_stp"))
        )
        baseline_df = active_df.withColumn(self.changed_at, col("sv_start_stp")).select(
            *columns(candidates_df.columns)
        )
        replay_df = matched_updates_df.filter(column(self.changed_at) >= since).drop(
            "_since"
        )
        rebuilt_df = self._as_versions(
            batch_df.unionByName(baseline_df).unionByName(replay_df), context
        )
        return unchanged_df.repartitionByRange(
            self.versions.position(unchanged_df)
        ).unionByName(rebuilt_df)

    def _as_versions(self, updates_df: DataFrame, context: RunContext) -> DataFrame:
        # Prefix the key with the position so the shuffle that sorts the updates also clusters them by key range.
        # Use an integer because Spark normalises floating-point keys, which would cause a second shuffle.
        position = floor(self.versions.position(updates_df) * (1 << 16))
        keys = self.versions.keys
        positioned_df = updates_df.withColumn("_position", position)
        versions_df = versions_from_updates(
            positioned_df,
            ["_position", *keys],
            self.payload,
            self.changed_at,
            self.order_by,
        )
        return as_silver_history(
            versions_df.drop("_position", self.changed_at), keys, context
        )
