"""Tests for Spark execution behavior: predicate pushdown, shuffles and task retries."""

import re

import pytest
from pyspark import TaskContext, cloudpickle

from tests.helpers import assert_rows_equal, at, context, get_physical_plan
from tierline.context import LoadResult
from tierline.operators import history, keys
from tierline.operators.bounds import filter_by_key_range
from tierline.operators.keys import latest_per_key
from tierline.operators.layers import add_bronze_audit_columns
from tierline.operators.merges import versions_from_updates
from tierline.operators.timeline import as_of_join
from tierline.plans.bronze import BronzeTable
from tierline.plans.keyed import KeyedTable
from tierline.plans.source_time import SourceTimeHistory
from tierline.sinks.exports import FileFormat, export_files
from tierline.supply import operations, quality
from tierline.supply.model import LINE_KEY, LINE_ORDER, LINE_PAYLOAD, read_table
from tierline.tasks import locate


def count_plan_nodes(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def make_flaky_df(spark):
    """Return a 100-row DataFrame whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, warehouse, tmp_path
):
    bronze = BronzeTable(warehouse.partitioned_table("bronze", "stock", "ids"))
    zipped = FileFormat("csv", zipped=True)
    assert bronze.replace(make_flaky_df(spark), context()) == LoadResult(
        100, 100, "SUCCESS"
    )
    assert export_files(
        make_flaky_df(spark), str(tmp_path / "ids"), zipped
    ) == LoadResult(100, 100, "SUCCESS")
    assert_rows_equal(
        zipped.read(spark, str(tmp_path / "ids"), spark.range(0).schema),
        [(n,) for n in range(100)],
    )


def test_task_functions_do_not_need_the_package_on_executors():
    assert locate.__code__.co_code in cloudpickle.dumps(locate)


def test_bronze_audit_columns_need_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        add_bronze_audit_columns(
            read_table(spark, data_dir, "po_line_updates"), LINE_KEY, context()
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, data_dir):
    latest_df = latest_per_key(
        read_table(spark, data_dir, "po_line_updates"), LINE_KEY, LINE_ORDER
    )
    assert "partial_max" in get_physical_plan(latest_df)
    assert (
        count_plan_nodes(latest_df, "Exchange"),
        count_plan_nodes(latest_df, "Window"),
    ) == (1, 0)


def test_versions_from_updates_uses_one_shuffle(spark, data_dir):
    updates_df = read_table(spark, data_dir, "po_line_updates")
    versions_df = versions_from_updates(
        updates_df, LINE_KEY, LINE_PAYLOAD, "row_update_stp", ["update_id"]
    )
    assert count_plan_nodes(versions_df, "Exchange") == 1


@pytest.mark.parametrize(("words", "most"), [(keys.SIEVE_WORDS, 510), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(keys, "SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    lookup_df = spark.range(500)
    splits = keys.split_by_bloom_filter(
        df, lookup_df.selectExpr("int(nullif(id, 0)) AS ID"), ["id"]
    )
    candidates = {row.id for row in splits[0].collect()}
    assert candidates >= {None, *range(1, 500)} and len(candidates) <= most
    assert_rows_equal(splits[0].union(splits[1]), df.collect())


def test_large_batch_writes_history_once(spark, warehouse, monkeypatch):
    table, log, quarantine = (
        warehouse.partitioned_table("silver", "stock", name)
        for name in ("all", "log", "bad")
    )
    source_history = SourceTimeHistory(
        KeyedTable(table, ["id"], 100), log, quarantine, ["name"], "changed", []
    )
    writes, original_stage = [], table.stage
    monkeypatch.setattr(
        table, "stage", lambda df, part: writes.append(part) or original_stage(df, part)
    )
    for hour, ids_df in ((2, spark.range(600)), (1, spark.range(550, 1200))):
        batch_df = ids_df.selectExpr(
            "id", f"'v{hour}' AS name", f"TIMESTAMP_NTZ '{at(hour)}' AS changed"
        )
        assert source_history.merge(batch_df, f"batch {hour}", context()).succeeded
    assert len(writes) == 2
    assert max(table.read([part]).count() for part in table.parts()) <= 200
    expected = [(n, "v2", "Y") for n in range(600)] + [
        (n, "v1", "N" if n < 600 else "Y") for n in range(550, 1200)
    ]
    assert_rows_equal(table.read().select("id", "name", "sv_curr_vrsn_flg"), expected)


def test_snapshot_diff_uses_one_shuffle_by_key_and_no_join(spark, data_dir):
    plan = get_physical_plan(quality.detect_changes(spark, data_dir))
    assert plan.count("hashpartitioning(") == 1 and "Join" not in plan
    assert plan.count("EqualTo(extract_ts,") == 2


def test_batch_key_range_is_pushed_down_to_target_scan(spark, data_dir):
    batch_df = spark.range(5, 10).toDF("update_id")
    plan = get_physical_plan(
        filter_by_key_range(
            read_table(spark, data_dir, "po_line_updates"), batch_df, "update_id"
        )
    )
    assert "GreaterThanOrEqual(update_id,5),LessThanOrEqual(update_id,9)" in plan


def test_outlier_key_gets_separate_range_predicate(spark, data_dir):
    batch_df = spark.range(9_000, 9_010).union(spark.range(5, 6)).toDF("update_id")
    plan = get_physical_plan(
        filter_by_key_range(
            read_table(spark, data_dir, "po_line_updates"), batch_df, "update_id"
        )
    )
    for low, high in ((5, 5), (9_000, 9_009)):
        assert (
            f"GreaterThanOrEqual(update_id,{low}),LessThanOrEqual(update_id,{high})"
            in plan
        )


def test_as_of_join_scans_facts_three_times_with_hot_key(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts_df = (
        spark.range(20_000)
        .mapInArrow(count_rows, "id bigint")
        .selectExpr("id % 2 * id AS key", "id AS time")
    )
    lookup_df = spark.range(3).selectExpr(
        "0L AS key", "id * 10000 AS time", "id AS value"
    )
    counts_df = (
        as_of_join(facts_df, lookup_df, ["key"], "time", "value")
        .groupBy("value")
        .count()
    )
    assert_rows_equal(counts_df, [(None, 10_000), (0, 5_000), (1, 5_000)])
    assert rows_read.value == 3 * 20_000


def test_time_filters_are_pushed_down_and_columns_are_pruned(spark, data_dir):
    as_of_plan = get_physical_plan(
        history.as_of(read_table(spark, data_dir, "sku_silver"), at(0))
    )
    assert (
        "LessThanOrEqual(sv_start_stp" in as_of_plan
        and "GreaterThan(sv_end_stp" in as_of_plan
    )
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(operations.latest_watermark(spark, data_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "job_id",
        "target_object",
        "load_timestamp",
        "status",
    ]
