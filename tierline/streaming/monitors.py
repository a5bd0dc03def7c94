"""Streaming monitors that maintain metrics tables from the audit ledger."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tierline.context import LoadResult
from tierline.functions.columns import total
from tierline.ledger.audit import has_failed
from tierline.operators.keys import join_on_keys
from tierline.plans.keyed import ROWS_PER_RANGE, KeyedTable
from tierline.sinks.tables import PartitionedTable
from tierline.streaming.runner import StreamingConfig

_RUN_TOTALS = ("loads", "failed_loads", "records_written")


def start_hourly_load_monitor(
    loads: DataFrame, table: PartitionedTable, config: StreamingConfig
) -> StreamingQuery:
    """Start a query that upserts load metrics into ``table``, one row per hourly window and layer.

    There is no watermark, so late rows are never dropped. The state is one small row per hour and layer.
    Updates are totals rather than increments, so replaying a micro-batch is idempotent.
    """
    hourly_totals = loads.groupBy(
        window("load_timestamp", "1 hour"), lower("layer").alias("layer")
    ).agg(
        count("*").alias("loads"),
        count_if(has_failed()).alias("failed_loads"),
        total("records_read").alias("records_read"),
        total("records_written").alias("records_written"),
    )
    metrics_df = hourly_totals.select(
        col("window.start").alias("window_start"), *hourly_totals.columns[1:]
    )
    metrics_table = KeyedTable(table, ["window_start", "layer"])
    return config.start(
        metrics_df,
        lambda batch_df, _: metrics_table.overwrite(batch_df),
        output_mode="update",
    )


@dataclass(frozen=True)
class RunMonitor:
    """Joins the stream of loads to the stream of run starts, regardless of arrival order.

    A load counts toward its run if it falls within ``span`` of the run's start. ``table`` holds one row
    of totals per run. Loads whose run has not arrived are buffered in the same table, one row per
    ``waiting_at``, so neither stream needs any other state.
    """

    table: PartitionedTable
    span: timedelta = timedelta(hours=24)
    rows_per_range: int = ROWS_PER_RANGE

    def follow(
        self, runs: DataFrame, loads: DataFrame, config: StreamingConfig
    ) -> StreamingQuery:
        load_events = loads.select(
            "audit_id",
            col("load_timestamp").alias("waiting_at"),
            col("load_timestamp").alias("last_load_at"),
            lit(1).alias("loads"),
            has_failed().cast("int").alias("failed_loads"),
            "records_written",
        )
        events = runs.select("audit_id", "start_ts").unionByName(
            load_events, allowMissingColumns=True
        )
        return config.start(events, self._apply)

    def status(self) -> DataFrame:
        """Return one row per run with its totals and ``health`` (``IDLE``, ``FAILING`` or ``OK``)."""
        health = (
            when(col("loads") == 0, "IDLE")
            .when(col("failed_loads") > 0, "FAILING")
            .otherwise("OK")
        )
        started_runs = self.table.read().filter(col("start_ts").isNotNull())
        return started_runs.select(
            "audit_id", *_RUN_TOTALS, "last_load_at", health.alias("health")
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> LoadResult:
        """Merge a micro-batch into the totals. Each row stores its ``last_batch``, so replays are idempotent."""

        def merge_totals(
            existing_df: DataFrame | None, incoming_df: DataFrame
        ) -> DataFrame:
            events = incoming_df.withColumn("last_batch", lit(None).cast("string"))
            events = events if existing_df is None else events.unionByName(existing_df)
            run_state = events.groupBy("audit_id").agg(
                F.min("start_ts").alias("start_ts"),
                count_if(col("last_batch") == batch_name).alias("replayed"),
            )
            start_ts = col("start_ts")
            waiting_at = col("waiting_at")
            is_within_span = coalesce(
                waiting_at.between(start_ts, start_ts + lit(self.span)), lit(True)
            )
            is_replay = (col("replayed") > 0) & col("last_batch").isNull()
            valid_events = (
                join_on_keys(events.drop("start_ts"), run_state, ["audit_id"], "inner")
                .filter(is_within_span & ~is_replay)
                .withColumn("waiting_at", when(start_ts.isNull(), waiting_at))
            )
            return _aggregate_run_totals(valid_events).withColumn(
                "last_batch", lit(batch_name)
            )

        return KeyedTable(self.table, ["audit_id"], self.rows_per_range).rewrite(
            _aggregate_run_totals(batch_df), merge_totals
        )


def _aggregate_run_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("audit_id", "start_ts", "waiting_at").agg(
        *[total(column).alias(column) for column in _RUN_TOTALS],
        F.max("last_load_at").alias("last_load_at"),
    )
