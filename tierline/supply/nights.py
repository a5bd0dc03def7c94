"""Multi-run scenarios for the item master's mapped jobs: catch-up after skipped runs, and rollback."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierline.context import INCREMENTAL, SNAPSHOT_SERIES, Layer, RunContext
from tierline.functions.times import instant
from tierline.mapping import TableMapping
from tierline.operators.changes import distinct_snapshot_times
from tierline.plans.jobs import JobRunner
from tierline.sources.reader import SourceReader
from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD, for_display, read_table
from tierline.supply.silver import LAST_GOOD_LOAD
from tierline.supply.workspace import FIXED_RUN_TIME, Workspace, run_context


def run_two_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract into bronze, but run silver and gold only after the first and the last.

    Silver processes pending extracts in order, so no version is lost. Returns silver and gold rows after each night.
    """
    workspace = Workspace(spark)
    source_session = workspace.source_session(data_dir, ())
    extracts = read_table(source_session, data_dir, "sku_extracts")
    runner = JobRunner(
        workspace.environment, SourceReader(source_session, workspace.warehouse)
    )
    silver_settings = {
        "load_type": SNAPSHOT_SERIES,
        "scd": "2",
        "watermark_column": "extract_row_id",
    }
    gold_settings = {
        "load_type": INCREMENTAL,
        "target_exclusions": "['extract_row_id']",
    }
    bronze_mapping = workspace.item_mapping(
        1, None, Layer.BRONZE, load_type=SNAPSHOT_SERIES
    )
    silver_mapping = workspace.item_mapping(
        2, Layer.BRONZE, Layer.SILVER, **silver_settings
    )
    gold_mapping = workspace.item_mapping(3, Layer.SILVER, Layer.GOLD, **gold_settings)

    snapshot_times = list(distinct_snapshot_times(extracts, "extract_ts")) or [
        FIXED_RUN_TIME
    ]
    runs = [
        run_context(f"run_{number}", clock=extract_ts)
        for number, extract_ts in enumerate(snapshot_times, start=1)
    ]
    layer_dfs = []
    for night, bronze_runs, context in (
        (1, runs[:1], runs[0]),
        (2, runs[1:], runs[-1]),
    ):
        for run in bronze_runs:
            extract = extracts.filter(col("extract_ts") == instant(run.instant)).drop(
                "extract_ts"
            )
            extract.createOrReplaceTempView("sku_master")
            _run_or_raise(runner, bronze_mapping, Layer.BRONZE, run)
        for layer, mapping in (
            (Layer.SILVER, silver_mapping),
            (Layer.GOLD, gold_mapping),
        ):
            _run_or_raise(runner, mapping, layer, context)
            df = workspace.partitioned(layer, "sku_master").read()
            layer_dfs.append(
                df.withColumns({"night": lit(night), "layer": lit(layer.value)})
            )
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layer_dfs
    )
    version_columns = "sv_start_stp", "sv_end_stp", "sv_delt_flg", "sv_curr_vrsn_flg"
    return for_display(
        df, "night", "layer", *ITEM_KEY, *ITEM_PAYLOAD, "bz_run_id", *version_columns
    )


def rollback_through_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish items to two gold tables, roll silver back to 1 October, then rerun the incremental gold loads."""
    workspace = Workspace(spark)
    schemas = ("sales", "planning")
    runner = JobRunner(workspace.environment, SourceReader(spark, workspace.warehouse))
    gold_mappings = [
        workspace.item_mapping(
            mapping_id,
            Layer.SILVER,
            Layer.GOLD,
            load_type=INCREMENTAL,
            target_schema=schema,
        )
        for mapping_id, schema in enumerate(schemas, start=2)
    ]
    workspace.item_silver().replace(read_table(spark, data_dir, "sku_silver"))
    for mapping in gold_mappings:
        _run_or_raise(runner, mapping, Layer.GOLD, run_context("run_1"))
    runner.roll_back(
        workspace.item_mapping(1, Layer.BRONZE, Layer.SILVER),
        LAST_GOOD_LOAD,
        run_context("run_2"),
    )
    for mapping in gold_mappings:
        _run_or_raise(runner, mapping, Layer.GOLD, run_context("run_3"))

    def read_target(mapping: TableMapping) -> DataFrame:
        df = workspace.warehouse.partitioned_table(*mapping.target).read()
        return df.select(
            lit(mapping.target_schema).alias("gold_schema"),
            *ITEM_KEY,
            *ITEM_PAYLOAD,
            "bz_run_id",
        )

    return reduce(DataFrame.unionByName, map(read_target, gold_mappings))


def _run_or_raise(
    runner: JobRunner, mapping: TableMapping, layer: Layer, context: RunContext
) -> None:
    [outcome] = runner.run_mappings(f"items_{layer}", [mapping], layer, context)
    if not outcome.result.succeeded:
        raise RuntimeError(
            f"The {layer} load of {mapping.target_name} failed; the error log says why"
        )
