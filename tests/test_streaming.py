"""Streaming loads produce the same tables regardless of arrival order or micro-batch replay."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, at, context
from tierline import schemas
from tierline.frames import create_local_df
from tierline.functions.times import OPEN_END
from tierline.plans.bronze import BronzeTable
from tierline.plans.files import FileLoad
from tierline.plans.keyed import KeyedTable
from tierline.plans.silver import SilverTable
from tierline.plans.source_time import SourceTimeHistory
from tierline.sinks import tables
from tierline.streaming.loads import StreamLoader
from tierline.streaming.monitors import RunMonitor, start_hourly_load_monitor
from tierline.streaming.runner import StreamingConfig, read_folder_stream

CHANGES_SCHEMA = "change_id int, id int, name string, changed timestamp_ntz"
# The second batch contains a duplicate, a null timestamp, and a late-arriving change that splits a version.
FIRST_BATCH = [
    (1, 7, "a", at(1)),
    (3, 7, "a", at(3)),
    (3, 7, "a", at(3)),
    (5, 8, None, at(1)),
]
SECOND_BATCH = [(1, 7, "a", at(1)), (4, 7, "unstamped", None), (2, 7, "b", at(2))]


class FailOnceStreamStarter:
    """Starts streams that fail once, after writing the second micro-batch but before committing it."""

    def __init__(self, checkpoint):
        self.streaming = StreamingConfig(str(checkpoint))
        self.stored = itertools.count(1)

    def start(self, stream_df, write_batch, output_mode="append"):
        def write_and_fail_once(batch_df, batch_name):
            result = write_batch(batch_df, batch_name)
            if next(self.stored) == 2:
                raise RuntimeError("stopped for the test")
            return result

        return self.streaming.start(stream_df, write_and_fail_once, output_mode)


def make_file_stream(spark, folder, schema, *batches):
    folder.mkdir()
    batch_dfs = [create_local_df(spark, batch, schema) for batch in batches]
    for index, batch_df in enumerate(batch_dfs):
        pq.write_table(batch_df.toArrow(), folder / f"{index}.parquet")
    return read_folder_stream(
        spark, str(folder), batch_dfs[0].schema, files_per_batch=1
    )


def run_with_replay(start_query):
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def streaming(tmp_path):
    return FailOnceStreamStarter(tmp_path / "progress")


@pytest.fixture
def loader(environment, streaming):
    with environment.ledger.run(context(), "bronze") as run:
        yield StreamLoader("feed", streaming, run)


@pytest.fixture
def changes(spark, tmp_path):
    return make_file_stream(
        spark, tmp_path / "feed", CHANGES_SCHEMA, FIRST_BATCH, SECOND_BATCH
    )


@pytest.fixture
def table(warehouse):
    return lambda name: warehouse.partitioned_table("main", "stock", name)


def test_bronze_load_deduplicates_changes(loader, changes, table):
    bronze = BronzeTable(table("bronze"), ["id"])
    run_with_replay(lambda: loader.changes_to_bronze(changes, bronze, "change_id"))
    assert_rows_equal(
        bronze.table.read().select(*changes.columns), set(FIRST_BATCH + SECOND_BATCH)
    )
    assert_rows_equal(loader.run.ledger.loads().select("records_written"), [(3,), (2,)])


def test_bronze_load_compacts_partitions_and_still_deduplicates(
    spark, tmp_path, loader, table, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    batches = [
        [(change_id, 7, "a", at(1)), (0, 7, "a", at(1))] for change_id in range(9)
    ]
    bronze = BronzeTable(table("bronze"), ["id"])
    changes_df = make_file_stream(spark, tmp_path / "feed", CHANGES_SCHEMA, *batches)
    run_with_replay(lambda: loader.changes_to_bronze(changes_df, bronze, "change_id"))
    assert_rows_equal(
        bronze.table.read().select("change_id"),
        [(change_id,) for change_id in range(9)],
    )
    assert len(bronze.table.parts()) == 2


def test_upsert_keeps_latest_change(loader, changes, table):
    silver = SilverTable(table("silver"), ["id"], ["changed", "change_id"])
    run_with_replay(lambda: loader.upsert(changes, silver))
    assert_rows_equal(silver.table.read().select(*changes.columns), FIRST_BATCH[2:])


def test_history_orders_late_changes_by_event_time(loader, changes, table):
    versions = KeyedTable(table("versions"), ["id"], rows_per_range=1)
    history = SourceTimeHistory(
        versions,
        table("updates"),
        table("unstamped"),
        ["name"],
        "changed",
        ["change_id"],
    )
    run_with_replay(lambda: loader.keep_history(changes, history))
    expected = [
        (1, at(1), at(2), "N"),
        (2, at(2), at(3), "N"),
        (3, at(3), OPEN_END, "Y"),
        (5, at(1), OPEN_END, "Y"),
    ]
    assert_rows_equal(
        versions.table.read().select(
            "change_id", "sv_start_stp", "sv_end_stp", "sv_curr_vrsn_flg"
        ),
        expected,
    )
    assert_rows_equal(history.quarantine.read(), SECOND_BATCH[1:2])


def test_no_file_is_loaded_twice(spark, tmp_path, loader, table):
    schema = "file_path string, source_system string, src_delimiter string, file_bytes binary"
    batches = [("a", None, None, b"id\n1\n1\n"), ("b", None, None, None)], [
        ("c", "dock", ";", b"x;ID\n;2\n;two\n")
    ]
    files_df = make_file_stream(spark, tmp_path / "feed", schema, *batches)
    target = FileLoad(
        StructType.fromDDL("id int"),
        BronzeTable(table("bronze")),
        table("bad"),
        table("log"),
    )
    run_with_replay(lambda: loader.files_to_bronze(files_df, target))
    assert_rows_equal(
        target.bronze.table.read().select("id", "source_file"),
        [(1, "a"), (1, "a"), (2, "c")],
    )
    assert_rows_equal(
        target.quarantine.read().select("raw_record", "problem"),
        [(";two", "unfit value in id")],
    )
    assert_rows_equal(
        target.log.read().select("file_path", "status"),
        [("a", "SUCCESS"), ("b", "MISSING"), ("c", "SUCCESS")],
    )


def test_late_load_is_counted_in_its_event_time_window(
    spark, tmp_path, streaming, table
):
    def make_load(hour, layer, status):
        return {
            "load_timestamp": at(hour),
            "layer": layer,
            "status": status,
            "records_read": 5,
        }

    first_batch = [make_load(2, "Gold", "SUCCESS"), make_load(9000, None, "SUCCESS")]
    second_batch = [make_load(2.99, "gold", "failed")]
    loads_df = make_file_stream(
        spark, tmp_path / "feed", schemas.LOADS_SCHEMA, first_batch, second_batch
    )
    metrics = table("metrics")
    run_with_replay(lambda: start_hourly_load_monitor(loads_df, metrics, streaming))
    assert_rows_equal(
        metrics.read(), [(at(2), "gold", 2, 1, 10, 0), (at(9000), None, 1, 0, 5, 0)]
    )


def test_loads_join_to_runs_regardless_of_arrival_order(
    spark, tmp_path, streaming, table
):
    def make_load(audit_id, hour, status="SUCCESS"):
        return {
            "audit_id": audit_id,
            "load_timestamp": at(hour),
            "status": status,
            "records_written": 1,
        }

    def make_runs(*audit_ids):
        return [{"audit_id": audit_id, "start_ts": at(0)} for audit_id in audit_ids]

    first_batch = [
        make_load("late", 0),
        make_load("late", 0),
        make_load("late", 24.01),
        make_load("idle", -1),
        make_load("early", 1),
    ]
    second_batch = [
        make_load("early", 24, "Failed"),
        make_load("early", 25),
        make_load("unknown", 1),
    ]
    loads_df = make_file_stream(
        spark, tmp_path / "loads", schemas.LOADS_SCHEMA, first_batch, second_batch
    )
    runs_df = make_file_stream(
        spark,
        tmp_path / "runs",
        schemas.RUNS_SCHEMA,
        make_runs("early"),
        make_runs("late", "idle"),
    )
    monitor = RunMonitor(table("status"))
    run_with_replay(lambda: monitor.follow(runs_df, loads_df, streaming))
    expected = [
        ("early", 2, 1, 2, at(24), "FAILING"),
        ("late", 2, 0, 2, at(0), "OK"),
        ("idle", 0, 0, 0, None, "IDLE"),
    ]
    assert_rows_equal(monitor.status(), expected)
