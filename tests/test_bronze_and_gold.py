"""Test bronze and gold loads, including recovery from interrupted runs."""

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, at, context
from tierline.frames import create_local_df
from tierline.ledger.store import Run
from tierline.operators.layers import layer_schema
from tierline.plans.bronze import BronzeTable, load_pending_deliveries
from tierline.plans.gold import pending_changes
from tierline.plans.keyed import KeyedTable
from tierline.plans.silver import SilverTable
from tierline.sinks.tables import PartitionedTable

CHANGES_SCHEMA = "id int, changed timestamp_ntz"


def stop(*arguments, **options):
    raise KeyboardInterrupt


@pytest.fixture
def bronze(warehouse):
    return BronzeTable(warehouse.partitioned_table("bronze", "stock", "items"), ["id"])


def test_incremental_load_appends_only_rows_strictly_after_watermark(spark, bronze):
    first_rows = [(1, at(1)), (2, at(2.5001)), (3, None)]
    second_rows = [*first_rows, (4, at(2.5001)), (5, at(3))]
    batches = [
        create_local_df(spark, rows, CHANGES_SCHEMA)
        for rows in (first_rows, second_rows, second_rows)
    ]
    assert [
        bronze.append_new(batch, "Changed", context()).records_written
        for batch in batches
    ] == [2, 1, 0]
    assert_rows_equal(bronze.table.read().select("id"), [(1,), (2,), (5,)])
    assert bronze.watermark() == str(at(3))


def test_supports_integer_watermark_column(spark, bronze):
    for end in (9, 11):
        bronze.append_new(spark.range(-2, end), "id", context())
    assert_rows_equal(bronze.table.read().select("id"), [(n,) for n in range(-2, 11)])


def test_interruption_before_watermark_update_creates_no_duplicates(
    spark, bronze, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "set_properties", stop)
        bronze.append_new(
            create_local_df(spark, [(1, at(1))], CHANGES_SCHEMA),
            "changed",
            context("run_1"),
        )
    bronze.append_new(
        create_local_df(spark, [(1, at(1)), (2, at(2))], CHANGES_SCHEMA),
        "changed",
        context("run_2"),
    )
    assert_rows_equal(
        bronze.table.read().select("id", "bz_run_id"), [(1, "run_2"), (2, "run_2")]
    )


def test_incremental_load_resumes_after_snapshot(spark, bronze):
    bronze.append_new(
        create_local_df(spark, [(1, at(1))], CHANGES_SCHEMA), "changed", context()
    )
    bronze.replace(
        create_local_df(spark, [(1, at(1)), (2, at(2))], CHANGES_SCHEMA), context()
    )
    bronze.append_new(
        create_local_df(spark, [(1, at(1)), (2, at(2)), (3, at(3))], CHANGES_SCHEMA),
        "changed",
        context(),
    )
    assert_rows_equal(bronze.table.read().select("id"), [(1,), (2,), (3,)])


def test_compaction_preserves_rows_and_watermark(spark, bronze):
    for size in (2, 4):
        bronze.append_new(spark.range(size), "id", context(f"run_{size}"))
    bronze.compact()
    assert (len(bronze.table.parts()), bronze.watermark()) == (1, "3")
    assert_rows_equal(
        bronze.table.read().select("id", "bz_run_id"),
        [(0, "run_2"), (1, "run_2"), (2, "run_4"), (3, "run_4")],
    )


def test_rows_are_cast_to_table_schema_before_hashing(spark, bronze):
    bronze.table.create(
        layer_schema(
            StructType.fromDDL("id int, cost decimal(12,2), name string"), "bronze"
        )
    )
    bronze.replace(
        create_local_df(
            spark, [("Ann", 10.5, 1)], "name string, cost double, id bigint"
        ),
        context(),
    )
    assert_rows_equal(
        bronze.table.read().select("row_hash"), [("6633363322451915519",)]
    )


def test_reloads_delivery_written_but_not_recorded_in_ledger(
    spark, environment, bronze, monkeypatch
):
    deliveries_df = create_local_df(
        spark, [(1, at(0)), (1, at(0)), (2, at(24))], CHANGES_SCHEMA
    )
    ledger = environment.ledger
    with ledger.run(context("run_1"), "bronze") as run:
        load_pending_deliveries(
            bronze, deliveries_df.filter("id = 1"), "items", "changed", run
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Run, "record", stop)
        with ledger.run(context("run_2"), "bronze") as run:
            load_pending_deliveries(bronze, deliveries_df, "items", "changed", run)
    with ledger.run(context("run_3"), "bronze") as run:
        load_pending_deliveries(bronze, deliveries_df, "items", "changed", run)

    assert_rows_equal(
        bronze.table.read().select("id", "bz_run_id"),
        [(1, "run_1"), (1, "run_1"), (2, "run_3")],
    )
    expected_statuses = [
        ("run_1", "SUCCESS"),
        ("run_2", "STARTED"),
        ("run_3", "SUCCESS"),
    ]
    assert_rows_equal(ledger.runs().select("run_id", "status"), expected_statuses)


def test_gold_runs_full_load_then_incremental_loads(
    spark, warehouse, environment, monkeypatch
):
    silver = SilverTable(
        warehouse.partitioned_table("silver", "stock", "items"), ["id"]
    )
    gold = KeyedTable(warehouse.partitioned_table("gold", "stock", "items"), ["id"])
    control = environment.gold_control
    table_names_df = create_local_df(
        spark, [("ITEMS",), ("OTHER",)], "table_name string"
    )
    control.seed(table_names_df)

    def merge_snapshot(hour, *rows):
        snapshot_df = create_local_df(spark, rows, "id int, name string")
        silver.merge_versions(
            snapshot_df, context(f"run_{hour}", at(hour)), full_snapshot=True
        )
        return silver.table.read()

    control.load(
        gold,
        merge_snapshot(1, (1, "kept"), (None, "old"), (3, "gone")),
        context(instant=at(2)),
    )
    versions_df = merge_snapshot(3, (1, "kept"), (None, "new"), (4, "added"))
    expected_pending = [
        ("ITEMS", at(2), "INCREMENTAL", 2, 1),
        ("OTHER", None, "FULL", 3, 0),
    ]
    assert_rows_equal(
        pending_changes(table_names_df, control.read(), versions_df, ["id"]),
        expected_pending,
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "publish", stop)
        control.load(gold, versions_df, context(instant=at(4)))
    assert control.changes_wanted_since(gold.table) == at(1)

    control.load(gold, versions_df, context(instant=at(5)))
    control.seed(table_names_df)
    assert_rows_equal(
        gold.table.read(),
        [(1, "kept", "run_1"), (None, "new", "run_3"), (4, "added", "run_3")],
    )
    assert_rows_equal(control.read(), [("ITEMS", at(5), False), ("OTHER", None, True)])
