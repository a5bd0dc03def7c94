"""Tests for table appends, overwrites and table state after a failed write."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, get_physical_plan
from tierline.concurrency import parallel_map
from tierline.context import LoadResult
from tierline.folders import new_scratch_folder, temporary_folder
from tierline.frames import collect_control_rows, create_local_df
from tierline.sinks.tables import sanitize_name


def make_ids_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "id bigint")


def test_appends_match_columns_by_name(spark, warehouse):
    table = warehouse.table("main", "stock", "items")
    table.append(create_local_df(spark, [("a", "b")], "left string, right string"))
    assert_rows_equal(spark.table(table.identifier), [("a", "b")])
    table.append(create_local_df(spark, [("d", "c")], "RIGHT string, LEFT string"))
    with pytest.raises(ValueError, match="right"):
        table.append(create_local_df(spark, [("e",)], "left string"))
    assert_rows_equal(spark.table(table.identifier), [("a", "b"), ("c", "d")])


def test_concurrent_appends_preserve_all_rows_and_can_be_compacted(spark, warehouse):
    table = warehouse.table("main", "stock", "items")
    parallel_map(
        spark, lambda n: table.append(make_ids_df(spark, n)), range(8), workers=8
    )
    table.compact()
    assert_rows_equal(table.read(), [(n,) for n in range(8)])
    assert len(table.read().inputFiles()) == 1


def test_append_with_idempotency_key_is_applied_once(spark, warehouse):
    table = warehouse.table("main", "stock", "items").create(make_ids_df(spark).schema)
    for value in (1, 2):
        table.append_entry({table.schema.names[0]: value}, once="batch 7")
    assert_rows_equal(table.read(), [(1,)])


@pytest.mark.parametrize("kind", ["table", "partitioned_table"])
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, kind):
    table = getattr(warehouse, kind)("main", "stock", "items")
    assert table.replace(make_ids_df(spark, 1, 2)) == LoadResult(2, 2, "SUCCESS")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('lost'), id) AS id")
        )
    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert_rows_equal(spark.table(table.identifier), [(10,), (20,)])

    active_folders = {
        Path(file).parent.name
        for file in table.read()
        .selectExpr("input_file_name()")
        .toArrow()[0]
        .to_pylist()
    }
    retired_folders = {folder.name for folder in table.retired_folders()}
    assert len(retired_folders) == 2 and not retired_folders & active_folders


@pytest.mark.parametrize("kind", ["table", "partitioned_table"])
def test_tags_persist_across_overwrite_and_schema_change(spark, warehouse, kind):
    table = getattr(warehouse, kind)("main", "stock", "items").create(
        make_ids_df(spark).schema
    )
    table.set_tags({"owner": "first", "note": "it's a \\ test"})
    table.set_tags({"owner": "second"})
    table.replace(create_local_df(spark, [("x",)], "`count(a.b)` string"))
    assert table.tags() == {"owner": "second", "note": "it's a \\ test"}
    assert_rows_equal(table.create(make_ids_df(spark).schema).read(), [("x",)])


def test_put_overwrites_only_the_target_partition(spark, warehouse):
    table = warehouse.partitioned_table("main", "stock", "items")
    for partition, value in (("monday", 1), ("tuesday", 2), ("monday", 3)):
        table.put(make_ids_df(spark, value), partition)
    assert table.parts() == ["monday", "tuesday"]
    assert_rows_equal(table.read(), [(2,), (3,)])
    assert_rows_equal(table.read(["tuesday"]), [(2,)])
    assert "PartitionFilters" in get_physical_plan(table.read(["tuesday"]))


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    table = warehouse.partitioned_table("main", "stock", "items").create(
        make_ids_df(spark).schema
    )
    staged = table.stage(make_ids_df(spark, 1), "first")
    assert_rows_equal(table.read(), [])
    table.publish(staged)
    assert_rows_equal(table.read(), [(1,)])


def test_sanitized_names_are_distinct_and_path_safe():
    names = [
        sanitize_name(name)
        for name in ("a_b", "a b", "a-b", "../a", "_a", "", "é", "x" * 300)
    ]
    assert len(set(names)) == len(names)
    assert all(
        name == sanitize_name(name) and "/" not in name and not name.startswith("_")
        for name in names
    )
    assert sanitize_name("Items") == "items"


def test_collect_control_rows_raises_instead_of_truncating(spark):
    assert len(collect_control_rows(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_control_rows(spark.range(4), limit=3)


def test_scratch_folders_use_the_checkpoint_directory(spark):
    scratch_folder = new_scratch_folder(spark, "kept").create()
    with temporary_folder(spark, "passing") as temp_folder:
        temp_folder.create()
    assert scratch_folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder.exists() and not temp_folder.exists()
