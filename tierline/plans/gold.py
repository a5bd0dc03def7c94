"""Gold loads driven by a control table that selects a full or incremental load for each gold table."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    upper,
    when,
)

from tierline import schemas
from tierline.context import Layer, LoadResult, RunContext
from tierline.frames import collect_control_rows, create_local_df
from tierline.functions.columns import columns, resolve_column_names
from tierline.functions.text import isin_ignore_case
from tierline.functions.times import INITIAL_WATERMARK, instant
from tierline.operators.history import changed_keys
from tierline.operators.keys import semi_join_on_keys
from tierline.operators.layers import select_gold_rows, is_active
from tierline.plans.keyed import KeyedTable
from tierline.sinks.tables import PartitionedTable, Table

_READ_UNTIL = "tierline.silver_read_until"
_EDITION = "tierline.silver_edition"
_PENDING_CHANGES_SCHEMA = "table_name string, load_date timestamp_ntz, load_mode string, keys_to_write bigint, keys_to_remove bigint"


def gold_table_names(mappings: DataFrame) -> DataFrame:
    """Return the distinct gold mapping targets as ``table_name``, uppercased to match the control table."""
    table_names = mappings.filter(isin_ignore_case("flow_type", Layer.GOLD)).select(
        upper("target_table").alias("table_name")
    )
    return table_names.dropna().distinct()


def control_states(control_df: DataFrame) -> DataFrame:
    """Return each table's latest ``load_date`` and its ``since`` watermark, which is null if a full load is needed."""
    last_load_date = F.max("load_date")
    since = when(count_if("is_history") == 0, last_load_date)
    return control_df.groupBy("table_name").agg(
        last_load_date.alias("load_date"), since.alias("since")
    )


def pending_changes(
    table_names: DataFrame,
    control_df: DataFrame,
    silver_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Count the keys that the next load of each given gold table would upsert and delete.

    The silver table is scanned once, regardless of how many gold tables it feeds. Nothing is written.
    """
    states = collect_control_rows(
        table_names.join(control_states(control_df), "table_name", "left")
    )
    if not states:
        return create_local_df(silver_df.sparkSession, [], _PENDING_CHANGES_SCHEMA)
    key_status_df = silver_df.groupBy(*columns(keys)).agg(
        F.max("sv_update_stp").alias("_changed_at"), bool_or(is_active()).alias("_live")
    )
    summaries = []
    for state in states:
        is_full_load = state.since is None
        is_changed = (
            lit(True) if is_full_load else col("_changed_at") > instant(state.since)
        )
        summaries.append(
            struct(
                lit(state.table_name),
                instant(state.load_date) if state.load_date else lit(None),
                lit("FULL" if is_full_load else "INCREMENTAL"),
                count_if(is_changed & col("_live")),
                lit(0) if is_full_load else count_if(is_changed & ~col("_live")),
            ).cast(f"struct<{_PENDING_CHANGES_SCHEMA}>")
        )
    return key_status_df.agg(array(*summaries).alias("forecasts")).select(
        inline("forecasts")
    )


class GoldControl:
    """Manages the gold control table and the loads it drives.

    Control rows are keyed by short table name and let an operator request a full load or an earlier start.
    The actual silver watermark for each gold table is stored in that gold table's properties.
    """

    def __init__(self, table: Table):
        self.table = table
        self._updating = threading.Lock()

    def read(self) -> DataFrame:
        return self.table.create(schemas.GOLD_CONTROL).read()

    def seed(self, table_names: DataFrame) -> None:
        """Request an initial full load for every ``table_name`` that has no control row yet."""
        with self._updating:
            new_tables = table_names.join(self.read(), "table_name", "left_anti")
            self.table.append(
                new_tables.withColumns(
                    {"load_date": lit(None), "is_history": lit(True)}
                )
            )

    def changes_wanted_since(
        self, gold: PartitionedTable, edition: str = ""
    ) -> datetime | None:
        """Return the watermark after which silver changes must be applied to ``gold``, or ``None`` for a full load."""
        state = control_states(
            self.read().filter(col("table_name") == gold.short_name.upper())
        ).first()
        properties = gold.properties()
        if (
            not (state and state.since and gold.parts())
            or properties.get(_EDITION, "") != edition
        ):
            return None
        return (
            min(state.since, datetime.fromisoformat(properties[_READ_UNTIL]))
            if _READ_UNTIL in properties
            else state.since
        )

    def load(
        self,
        gold: KeyedTable,
        silver_df: DataFrame,
        context: RunContext,
        exclusions: Sequence[str] = (),
        edition: str = "",
    ) -> LoadResult:
        """Sync ``gold`` with the active silver rows, then update its table properties and control row.

        After a full load, later loads upsert changed keys, remove deleted keys, and rewrite only the affected
        key ranges. A different silver ``edition`` (e.g. after a rollback) or a schema change triggers a full
        load. State is updated last, so an interrupted load can safely be retried.
        """
        gold_df = select_gold_rows(silver_df, exclusions)
        updated_at = col("sv_update_stp")
        since = self.changes_wanted_since(gold.table, edition)
        lower_bound = instant(since or INITIAL_WATERMARK)
        [new_watermark] = (
            silver_df.filter(updated_at > lower_bound)
            .agg(coalesce(F.max(updated_at), lower_bound).cast("string"))
            .first()
        )
        if since and gold.table.schema.simpleString() == gold_df.schema.simpleString():
            keys = resolve_column_names(gold_df, gold.keys)
            changed_keys_df = changed_keys(silver_df, keys, since)
            result = gold.rewrite(
                changed_keys_df,
                lambda existing_df, changes_df: semi_join_on_keys(
                    gold_df, changes_df, keys
                ),
            )
        else:
            result = gold.replace(gold_df)
        if result.succeeded:
            gold.table.set_properties({_READ_UNTIL: new_watermark, _EDITION: edition})
            self._mark_loaded(gold.table.short_name.upper(), context.instant)
        return result

    def _mark_loaded(self, table_name: str, load_date: datetime) -> None:
        control_row = {
            "table_name": table_name,
            "load_date": load_date,
            "is_history": False,
        }
        with self._updating:
            unchanged_df = self.read().filter(~col("table_name").eqNullSafe(table_name))
            updated_df = unchanged_df.unionByName(
                create_local_df(self.table.spark, [control_row], schemas.GOLD_CONTROL)
            )
            self.table.replace(updated_df.hint("rebalance"))
