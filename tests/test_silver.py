"""Tests for SCD Type 2 merges and upserts into silver tables, and the underlying snapshot diffs."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import input_file_name, lit

from tests.helpers import (
    assert_rows_equal,
    at,
    context,
    get_physical_plan,
    collect_row_counts,
)
from tierline.context import LoadResult
from tierline.frames import create_local_df
from tierline.functions.times import OPEN_END
from tierline.operators import history
from tierline.operators.changes import SnapshotSeries, diff_snapshots, row_changes
from tierline.operators.layers import layer_schema, add_silver_audit_columns
from tierline.operators.merges import merge_versions, versions_from_updates
from tierline.plans.keyed import KeyedTable
from tierline.plans.silver import SilverTable
from tierline.plans.source_time import SourceTimeHistory
from tierline.sinks.tables import PartitionedTable

ITEMS = "id int, buyer string, planner string"
HISTORY_COLUMNS = (
    "id",
    "buyer",
    "planner",
    "sv_start_stp",
    "sv_end_stp",
    "sv_delt_flg",
    "sv_curr_vrsn_flg",
)


@pytest.fixture
def table(warehouse):
    return warehouse.partitioned_table("silver", "stock", "items")


@pytest.fixture(scope="module")
def nights():
    """Return four snapshots in which keys, including null, are inserted, updated, deleted and reinserted."""
    rng = random.Random(1)
    payloads = [("ann", None), (None, "ann"), ("Ann", None), (None, None)]
    return [
        [
            (key, *rng.choice(payloads))
            for key in [None, *range(40)]
            if rng.random() < 0.7
        ]
        for _ in range(4)
    ]


def make_snapshot_series(spark, snapshots):
    rows = [
        (at(hour), *row) for hour, snapshot in enumerate(snapshots) for row in snapshot
    ]
    return SnapshotSeries(
        create_local_df(spark, rows, f"taken timestamp_ntz, {ITEMS}"),
        "taken",
        ["id"],
        HISTORY_COLUMNS[1:3],
    )


def test_sequential_snapshot_merges_match_full_rebuild(spark, warehouse, table, nights):
    merged = SilverTable(table, ["ID"], rows_per_range=4)
    for hour, snapshot in enumerate(nights):
        batch_df = create_local_df(spark, snapshot, ITEMS)
        result = merged.merge_versions(
            batch_df, context(instant=at(hour)), full_snapshot=True
        )
        assert (result.status, result.active_rows) == ("SUCCESS", len(snapshot))
    rebuilt = SilverTable(
        warehouse.partitioned_table("silver", "stock", "rebuilt"), ["id"]
    )
    assert rebuilt.rebuild(make_snapshot_series(spark, nights), context()).succeeded

    versions_df = table.read()
    assert collect_row_counts(
        versions_df, *HISTORY_COLUMNS, "row_hash"
    ) == collect_row_counts(rebuilt.table.read(), *HISTORY_COLUMNS, "row_hash")
    assert (
        table.schema == rebuilt.table.schema == layer_schema(batch_df.schema, "silver")
    )
    assert_rows_equal(history.find_invalid_history_keys(versions_df, ["id"]), [])
    assert_rows_equal(history.find_hash_mismatches(versions_df, ["id"]), [])
    for hour, snapshot in enumerate(nights):
        assert_rows_equal(
            history.as_of(versions_df, at(hour)).select(*HISTORY_COLUMNS[:3]), snapshot
        )

    merged.roll_back(at(1))
    assert collect_row_counts(table.read(), *HISTORY_COLUMNS) == collect_row_counts(
        make_snapshot_series(spark, nights[:2]).versions()
    )
    assert_rows_equal(merged.live_rows().select(*HISTORY_COLUMNS[:3]), nights[1])


def test_source_time_history_is_independent_of_batching(spark, warehouse, table):
    rng = random.Random(2)
    schema = "id int, number int, name string, changed timestamp_ntz"
    keys = [None, *range(60)]
    updates = [
        (rng.choice(keys), n, rng.choice(["a", "b", None]), at(rng.randrange(9)))
        for n in range(450)
    ]
    update_log, null_timestamp_table = (
        warehouse.partitioned_table("bronze", "stock", name)
        for name in ("updates", "unstamped")
    )
    source_history = SourceTimeHistory(
        KeyedTable(table, ["id"]),
        update_log,
        null_timestamp_table,
        ["name"],
        "changed",
        ["number"],
    )
    for batch_index in (1, 2, 0):
        assert (
            source_history.merge(
                create_local_df(spark, updates[batch_index::3], schema),
                f"batch {batch_index}",
                context(),
            ).records_read
            == 150
        )

    expected_df = versions_from_updates(
        create_local_df(spark, updates, schema), ["id"], ["name"], "changed", ["number"]
    )
    compare_columns = expected_df.drop("changed").columns
    assert collect_row_counts(table.read(), *compare_columns) == collect_row_counts(
        expected_df, *compare_columns
    )


def test_replaying_change_feed_rebuilds_every_snapshot(spark, nights):
    changes = make_snapshot_series(spark, nights).change_feed().collect()
    state = {}
    for hour, snapshot in enumerate(nights):
        for _, change_type, key, *payload in (
            row for row in changes if row.taken == at(hour)
        ):
            assert (key in state) == (change_type != "INSERT")
            assert (state.pop(key, None) == payload) == (change_type == "DELETE")
            if change_type != "DELETE":
                state[key] = payload
        assert state == {key: payload for key, *payload in snapshot}


def test_value_swapped_with_null_is_update_despite_hash_collision(spark):
    series = make_snapshot_series(
        spark,
        [[(1, "ann", None), (2, "bo", None)], [(1, None, "ann"), (2, "cy", None)]],
    )
    diff_df = diff_snapshots(series.oldest(), series.newest(), ["id"], series.payload)
    assert_rows_equal(diff_df, [(1, "UPDATE", "buyer,planner"), (2, "UPDATE", "buyer")])
    assert_rows_equal(series.hash_blind_spots(), [(at(1), 1, "buyer,planner")])


def test_keyless_diff_counts_duplicate_rows(spark):
    old_df = create_local_df(spark, [(1, None, None)] * 3 + [(2, "", None)], ITEMS)
    new_df = create_local_df(
        spark, [(1, None, None), (2, "", None)] + [(2, None, None)] * 10_001, ITEMS
    )
    assert collect_row_counts(row_changes(old_df, new_df)) == Counter(
        {("DELETE", 1, None, None): 2, ("INSERT", 2, None, None): 10_001}
    )


def test_incremental_merge_preserves_absent_keys_and_is_idempotent(spark, table):
    silver = SilverTable(table, ["id"])
    silver.merge_versions(
        create_local_df(spark, [(1, "ann", None), (2, "bo", None)], ITEMS),
        context(instant=at(0)),
    )
    for hour in (1, 2):
        result = silver.merge_versions(
            create_local_df(spark, [(1, "cy", None)], ITEMS), context(instant=at(hour))
        )
        assert (result.status, result.active_rows) == ("SUCCESS", 1)
    expected = [
        (1, "ann", None, at(0), at(1), "N", "N"),
        (1, "cy", None, at(1), OPEN_END, "N", "Y"),
        (2, "bo", None, at(0), OPEN_END, "N", "Y"),
    ]
    assert_rows_equal(table.read().select(*HISTORY_COLUMNS), expected)


def test_upsert_ignores_late_rows_and_rewrites_only_affected_key_ranges(spark, table):
    silver = SilverTable(table, ["id"], ["seen"], rows_per_range=1)
    batches = [
        [(1, "a", 5), (2, "b", None), (50, "far", 1)],
        [(1, "late", 4), (2, "older", 1), (2, None, 2)],
    ]
    for batch in (*batches, batches[1]):
        batch_df = create_local_df(spark, batch, "id int, buyer string, seen int")
        result = silver.upsert(batch_df, context(), count_writes=True)
    assert result == LoadResult(3, 2, "SUCCESS", active_rows=2)
    assert_rows_equal(
        table.read().select("id", "buyer", "times_written"),
        [(1, "a", 1), (2, None, 2), (50, "far", 1)],
    )


def test_key_ranges_split_as_table_grows_without_rewriting_unaffected_files(
    spark, table
):
    silver = SilverTable(table, ["id"], rows_per_range=1_000)
    files_per_merge = []
    for hour, (start, end) in enumerate(((0, 6_000), (5_999, 9_000), (8_999, 9_001))):
        batch_df = spark.range(start, end).withColumn("seen", lit(hour))
        result = silver.merge_versions(batch_df, context(instant=at(hour)))
        files_per_merge.append(
            {
                row[0]
                for row in table.read()
                .filter("id < 4000")
                .select(input_file_name())
                .collect()
            }
        )
    assert (result.status, result.active_rows) == (
        "SUCCESS",
        2,
    ) and result.records_written < 2_000
    assert (
        files_per_merge[0] == files_per_merge[2]
        and sum(partition.startswith("live") for partition in table.parts()) >= 8
    )
    assert_rows_equal(
        silver.live_rows().groupBy("seen").count(), [(0, 5_999), (1, 3_000), (2, 2)]
    )


def test_reordering_key_columns_does_not_create_duplicates(spark, table):
    for key_columns, rows in (
        (["id", "planner"], [(1, "a", None), (50, "b", None), (99, "kept", None)]),
        (["planner", "id"], [(1, "c", None)]),
        (["id", "planner"], [(50, "d", None)]),
    ):
        SilverTable(table, key_columns, rows_per_range=1).upsert(
            create_local_df(spark, rows, ITEMS), context()
        )
    assert_rows_equal(
        table.read().select("id", "buyer"), [(1, "c"), (50, "d"), (99, "kept")]
    )


def test_scd2_merge_uses_one_join_with_one_shuffle_per_side(spark):
    active_df, incoming_df = (
        add_silver_audit_columns(
            spark.range(size).selectExpr("id", "id AS v"), context()
        )
        for size in (50, 60)
    )
    plan_tree = get_physical_plan(
        merge_versions(
            active_df, incoming_df, ["id"], ["v"], context(), full_snapshot=True
        )
    ).split("\n\n")[0]
    assert [plan_tree.count(node) for node in ("Join", "Exchange", "Range")] == [
        1,
        2,
        2,
    ]


def test_full_snapshot_upsert_soft_deletes_missing_keys_and_preserves_insert_timestamp(
    spark, table
):
    silver = SilverTable(table, ["id"])
    for hour, snapshot in enumerate(
        ([(1, "ann", None), (2, "bo", None)], [(1, "cy", None)])
    ):
        batch_df = create_local_df(spark, snapshot, ITEMS)
        assert silver.upsert(
            batch_df, context(instant=at(hour)), full_snapshot=True
        ).succeeded
    stored_df = table.read().select(
        "id", "buyer", "sv_add_stp", "sv_update_stp", "sv_delt_flg"
    )
    assert_rows_equal(
        stored_df, [(1, "cy", at(0), at(1), "N"), (2, "bo", at(0), at(1), "Y")]
    )


def test_merge_failure_before_publish_leaves_table_unchanged(spark, table, monkeypatch):
    silver = SilverTable(table, ["id"])
    empty_df = create_local_df(spark, [], ITEMS)
    silver.merge_versions(
        create_local_df(spark, [(1, "ann", None)], ITEMS), context(instant=at(0))
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "publish", lambda *args, **kwargs: 1 / 0)
        silver.merge_versions(empty_df, context(instant=at(1)), full_snapshot=True)
    assert_rows_equal(
        table.read().select(*HISTORY_COLUMNS),
        [(1, "ann", None, at(0), OPEN_END, "N", "Y")],
    )
    silver.merge_versions(empty_df, context(instant=at(1)), full_snapshot=True)
    assert_rows_equal(
        table.read().select(*HISTORY_COLUMNS),
        [(1, "ann", None, at(0), at(1), "Y", "N")],
    )


def test_change_detection_ignores_type_drift_and_map_entry_order(spark, table):
    silver = SilverTable(table, ["item id"])
    initial_df = spark.sql(
        "SELECT 1L AS `item id`, 10.50 AS `unit.cost`, map('a', 1, 'b', 2) AS sizes"
    )
    drifted_df = spark.sql(
        "SELECT map('b', 2, 'a', 1) AS SIZES, 10.5D AS `unit.cost`, 1 AS `Item Id`"
    )
    for hour, batch_df in enumerate((initial_df, drifted_df)):
        silver.merge_versions(batch_df, context(instant=at(hour)))
    assert_rows_equal(
        table.read().select("`unit.cost`", "sv_start_stp"), [(Decimal("10.50"), at(0))]
    )


def test_duplicate_active_rows_fail_count_reconciliation(spark, table):
    silver = SilverTable(table, ["id"])
    batch_df = create_local_df(spark, [(1, "ann", None)], ITEMS)
    silver.merge_versions(batch_df, context())
    silver.replace(table.read().union(table.read()))
    assert silver.merge_versions(batch_df, context(), full_snapshot=True) == LoadResult(
        1, 2, "FAILED", active_rows=2
    )


@pytest.mark.parametrize(("buyer", "since"), [("ann", 0), ("cy", 1)])
def test_merge_resolves_conflicting_active_rows_to_one_per_key(
    spark, table, buyer, since
):
    silver = SilverTable(table, ["id"])
    silver.merge_versions(
        create_local_df(spark, [(1, "ann", None)], ITEMS), context(instant=at(0))
    )
    silver.replace(table.read().union(table.read().withColumn("buyer", lit("bo"))))
    assert silver.merge_versions(
        create_local_df(spark, [(1, buyer, None)], ITEMS), context(instant=at(1))
    ).succeeded
    assert_rows_equal(
        silver.live_rows().select("buyer", "sv_start_stp"), [(buyer, at(since))]
    )


def test_merge_requires_key_columns_and_ordering_for_duplicate_keys(spark, table):
    with pytest.raises(ValueError, match="without a key"):
        SilverTable(table, [])
    with pytest.raises(ValueError, match="repeats keys"):
        SilverTable(table, ["id"]).upsert(
            spark.range(2).select(lit(1).alias("id")), context()
        )
    assert not table.exists()
