"""Helpers for creating, collecting, repartitioning and materializing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.folders import (
    Folder,
    is_local_mode,
    new_scratch_folder,
    generate_unique_name,
)

MAX_CONTROL_ROWS = 100_000


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any] | tuple],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame, e.g. of ledger entries, from tuples or mappings keyed by field name.

    Converting through Arrow produces a local relation, which Spark can read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_control_rows(rows: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect control rows, such as a job's mappings, to the driver.

    Raises ``ValueError`` rather than truncating if there are more than ``limit`` rows.
    """
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"Expected at most {limit} control rows with columns {rows.columns}"
        )
    return collected


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, which may still be scaling up, this is at least ``spark.sql.shuffle.partitions``.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if is_local_mode(spark)
        else max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_across_cores(
    rows: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition rows that are expensive to process, such as one row per file, across all cores.

    The partition count is explicit because AQE would coalesce such small rows into one partition.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *partition_cols)


class Materialized(NamedTuple):
    rows: DataFrame
    metrics: dict[str, Any]


def materialize(
    rows: DataFrame, within: Folder | None = None, **metrics: Column
) -> Materialized:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    ``row_count`` and the aggregates in ``metrics`` are computed during the write.
    """
    spark = rows.sparkSession
    folder = (
        within / generate_unique_name("rows")
        if within
        else new_scratch_folder(spark, "rows")
    )
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"row_count": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.parquet(folder.path)
    return Materialized(
        spark.read.schema(rows.schema).parquet(folder.path), observation.get
    )
