"""Watermarks stored in table properties or derived from load times, and late-arriving data that the latter miss."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tierline.context import SUCCESS
from tierline.functions.columns import column
from tierline.functions.text import replace_environment_prefix
from tierline.functions.times import INITIAL_WATERMARK, instant, seconds_between
from tierline.sinks.tables import CatalogEntry

_VALUE = "tierline.watermark."
_ADVANCES = "tierline.advances."


@dataclass(frozen=True)
class StoredWatermark:
    """The maximum value a table has ingested from one ``feed``, stored as a string in the table properties."""

    table: CatalogEntry
    feed: str

    @classmethod
    def all_of(cls, table: CatalogEntry) -> list[StoredWatermark]:
        keys = (
            key
            for key, value in table.properties().items()
            if value and key.startswith(_VALUE)
        )
        return [cls(table, key.removeprefix(_VALUE)) for key in keys]

    def get(self) -> str | None:
        return self.table.properties().get(_VALUE + self.feed) or None

    def advances(self) -> int:
        """Return the number of times the watermark has been set."""
        return int(self.table.properties().get(_ADVANCES + self.feed, 0))

    def advance(self, value: str) -> None:
        self.table.set_properties(
            {_VALUE + self.feed: value, _ADVANCES + self.feed: str(self.advances() + 1)}
        )

    def clear(self) -> None:
        self.advance("")


def get_success_watermarks(loads: DataFrame) -> DataFrame:
    """Return the latest load timestamp per job and target, among loads whose status is exactly ``SUCCESS``."""
    last_success = F.max(when(col("status") == SUCCESS, col("load_timestamp")))
    return loads.groupBy("job_id", "target_object").agg(
        _watermark_or_initial(last_success)
    )


def get_mapping_watermarks(
    mappings: DataFrame, load_info: DataFrame, environment: str
) -> DataFrame:
    """Return the latest load timestamp for each mapping's target in ``environment``, regardless of status."""
    catalog = replace_environment_prefix(col("target_catalog"), f"{environment}_")
    dot = lit(".")
    targets = mappings.select(
        col("id").alias("mapping_id"),
        concat(catalog, dot, "target_schema", dot, "target_table").alias(
            "target_object"
        ),
    )
    latest_loads = load_info.groupBy("target_object").agg(
        F.max("load_timestamp").alias("newest")
    )
    joined = targets.join(latest_loads, "target_object", "left")
    return joined.select(
        "mapping_id", "target_object", _watermark_or_initial(col("newest"))
    )


def get_target_watermark(load_info: DataFrame, target: str) -> datetime:
    """Return the maximum ``load_timestamp`` for one ``target_table`` in a load-info table."""
    return (
        load_info.filter(col("target_table") == target)
        .agg(_watermark_or_initial(F.max("load_timestamp")))
        .first()[0]
    )


def summarize_late_arrivals(
    changes: DataFrame, change_id: str, changed_at: str, arrived_at: str
) -> DataFrame:
    """Count, by arrival date, the late changes that a nightly load with a run-time watermark would miss.

    A change is late if its timestamp precedes the start of its arrival date. ``lookback_seconds`` is
    the watermark lookback needed to capture all late changes. Duplicate changes count once.
    """
    change_ts = column(changed_at)
    arrival_date = column(arrived_at).cast("date")
    lateness = seconds_between(change_ts, arrival_date.cast("timestamp_ntz"))
    deduplicated = changes.select(
        column(change_id), change_ts, column(arrived_at)
    ).distinct()
    return deduplicated.groupBy(arrival_date.alias("arrival_date")).agg(
        count("*").alias("updates"),
        count_if(lateness > 0).alias("missed"),
        count_if(change_ts.isNull()).alias("unstamped"),
        greatest(ceil(F.max(lateness)).cast("bigint"), lit(0)).alias(
            "lookback_seconds"
        ),
    )


def _watermark_or_initial(latest_ts: Column) -> Column:
    return coalesce(latest_ts, instant(INITIAL_WATERMARK)).alias("watermark")
