"""Tests for mapping-driven jobs across runs: incremental loads, input validation and partial rewrites."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, at, context, collect_row_counts
from tests.plain_files import zipped
from tierline.folders import generate_unique_name
from tierline.frames import create_local_df
from tierline.mapping import TableMapping
from tierline.plans.jobs import JobRunner
from tierline.sources.database import Database
from tierline.sources.reader import SourceReader, Storage

ITEMS = "id int, name string, seen int"
INCREMENTAL_SETTINGS = {"load_type": "INCREMENTAL", "watermark_column": "seen"}


def mapping(source, target, **settings):
    identifiers = {
        "source_catalog": source,
        "source_table": "items",
        "target_catalog": target,
        "target_table": "items",
    }
    defaults = {
        "id": 1,
        "source_type": "table",
        "source_schema": "s",
        "target_schema": "s",
        "primary_key": "['id']",
    }
    return TableMapping(**(identifiers | defaults | settings))


class WarehouseHarness:
    """Test warehouse with a landing folder and a source database. Tables are named ``<catalog>.s.items``."""

    def __init__(self, environment, landing_dir):
        self.spark = environment.warehouse.spark
        self.warehouse = environment.warehouse
        self.ledger = environment.ledger
        self.landing = landing_dir
        self.database = f"jdbc:derby:memory:{generate_unique_name('erp')};create=true"
        storage = Storage(
            str(landing_dir),
            schemas={"items": StructType.fromDDL("id int, problem decimal(6,2)")},
        )
        reader = SourceReader(
            self.spark,
            self.warehouse,
            {"drop": storage, "erp": Database(self.database)},
        )
        self.runner = JobRunner(environment, reader, rows_per_range=200)

    def table(self, catalog):
        return self.warehouse.partitioned_table(catalog, "s", "items")

    def offer(self, catalog, *rows):
        self.table(catalog).replace(create_local_df(self.spark, rows, ITEMS))

    def land(self, relative_path, content):
        (self.landing / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (self.landing / relative_path).write_bytes(content)

    def run(self, layer, hour, *mappings):
        outcomes = self.runner.run_mappings(
            "items", mappings, layer, context(f"run_{hour}", at(hour))
        )
        return [
            outcome.result.records_written if outcome.result.succeeded else "FAILED"
            for outcome in outcomes
        ]


@pytest.fixture
def site(environment, tmp_path):
    return WarehouseHarness(environment, tmp_path / "landing")


def test_missing_or_invalid_master_file_fails_and_bad_rows_are_quarantined(site):
    file_mapping = mapping(None, "bz", source_type="file", connection_key="drop")
    site.land("items.csv", b"id,problem\n1,1.5\n2,12x\n")
    assert site.run("bronze", 0, file_mapping) == [1]
    assert site.run("bronze", 1, file_mapping) == ["FAILED"]
    for content in (b"", b"id,other\n3,4\n", b"id,problem\nx,y\n"):
        site.land("items.csv", content)
        assert site.run("bronze", 2, file_mapping) == ["FAILED"]

    assert_rows_equal(
        site.table("bz").read().select("id", "source_file"), [(1, "items.csv")]
    )
    assert len(list(site.landing.glob("archive/*/items.csv"))) == 1
    assert collect_row_counts(site.ledger.errors(), "level") == {
        ("ERROR",): 4,
        ("WARNING",): 1,
    }
    quarantine, log = (
        site.warehouse.partitioned_table("bz", "s", f"items_{suffix}")
        for suffix in ("quarantine", "files")
    )
    assert ('["2","12x"]',) in collect_row_counts(quarantine.read(), "raw_record")
    assert_rows_equal(
        log.read().select("status", "loaded_rows", "quarantined_rows"),
        [("SUCCESS", 1, 1)],
    )


def test_folder_of_empty_files_does_not_overwrite_bronze(site):
    site.land("items/part.json", b"")
    folder_mapping = mapping(
        None, "bz", source_type="blob", connection_key="drop", source_file_type="json"
    )
    assert site.run("bronze", 0, folder_mapping) == ["FAILED"]


def test_reused_file_name_with_new_content_is_loaded_once(site):
    folder_mapping = mapping(
        None, "bz", source_type="file", connection_key="drop", load_type="INCREMENTAL"
    )
    site.land("items/deep/_r.csv.zip", zipped({"r.csv": "id\n0\n"}))
    for run_number in (1, 2):
        site.land("items/r.csv", f"id\n{run_number}\n".encode())
        site.run("bronze", run_number, folder_mapping)
    assert site.run("bronze", 3, folder_mapping) == [0]
    assert_rows_equal(site.table("bz").read().select("id"), [(0,), (1,), (2,)])
    assert sorted(file.read_text() for file in site.landing.rglob("r.csv")) == [
        "id\n1\n",
        "id\n2\n",
    ]


def test_shared_target_tracks_watermark_per_source_regardless_of_mapping_id(site):
    east = mapping("east", "bz", **INCREMENTAL_SETTINGS)
    west = mapping("west", "bz", id=2, **INCREMENTAL_SETTINGS)
    site.offer("east", (1, "a", 50))
    site.offer("west", (2, "b", 10))
    assert site.run("bronze", 0, east, west, replace(east, id=3)) == [1, 1, 1]
    site.offer("west", (2, "b", 10), (3, "c", 20))
    assert site.run(
        "bronze", 1, replace(west, id=1), replace(east, id=2), replace(east, id=4)
    ) == [1, 0, 0]
    assert_rows_equal(site.table("bz").read().select("id"), [(1,), (1,), (2,), (3,)])


def test_late_arriving_jdbc_row_at_watermark_is_loaded_once(site):
    jdbc_mapping = mapping(
        None,
        "bz",
        source_type="jdbc",
        connection_key="erp",
        source_schema=None,
        **INCREMENTAL_SETTINGS,
    )
    write_counts = []
    for hour, rows in enumerate(([(1, at(1)), (2, at(2))], [(3, at(2))], [])):
        create_local_df(site.spark, rows, "id int, seen timestamp_ntz").write.jdbc(
            site.database, "items", "append"
        )
        write_counts += site.run("bronze", hour, jdbc_mapping)
    assert write_counts == [2, 1, 0]
    assert_rows_equal(site.table("bz").read().select("id"), [(1,), (2,), (3,)])


def test_silver_applies_pending_loads_in_order_and_rejects_writes_from_other_layers(
    site,
):
    to_bronze = mapping("erp", "bz", **INCREMENTAL_SETTINGS)
    to_silver = mapping("bz", "sv", scd="2", **INCREMENTAL_SETTINGS)
    for hour, name in enumerate("AB"):
        site.offer("erp", (1, name, hour))
        site.run("bronze", hour, to_bronze)
    assert site.run("silver", 5, to_silver) + site.run("silver", 6, to_silver) == [3, 0]
    assert (
        site.run("bronze", 7, mapping("erp", "sv"))
        == site.run("gold", 7, mapping("erp", "sv"))
        == ["FAILED"]
    )
    expected_history = [("A", at(0), "N"), ("B", at(1), "Y")]
    assert_rows_equal(
        site.table("sv").read().select("name", "sv_start_stp", "sv_curr_vrsn_flg"),
        expected_history,
    )

    assert site.runner.roll_back(to_silver, at(0), context()).records_written == 1
    site.run("silver", 8, to_silver)
    assert_rows_equal(
        site.table("sv").read().select("name", "sv_start_stp", "sv_curr_vrsn_flg"),
        expected_history,
    )


def test_same_named_gold_tables_track_silver_across_overlapping_runs_and_rollback(site):
    to_silver = mapping("erp", "sv", scd="2")
    sales = mapping("sv", "sales", load_type="INCREMENTAL")
    planning = mapping(
        None,
        "planning",
        id=2,
        load_type="INCREMENTAL",
        transformation_code="FROM sv.s.items SELECT *",
    )

    def run_gold_and_assert_names(hour, *expected_names):
        site.run("gold", hour, sales, planning)
        for catalog in ("sales", "planning"):
            assert_rows_equal(
                site.table(catalog).read().select("name"), zip(expected_names)
            )

    site.offer("erp", (1, "old", 0))
    site.run("silver", 1, to_silver)
    run_gold_and_assert_names(3, "old")
    # This silver run (hour 2) starts before the previous gold run (hour 3) but commits after it.
    site.offer("erp", (1, "bad", 0), (2, "added", 0))
    site.run("silver", 2, to_silver)
    run_gold_and_assert_names(4, "bad", "added")
    site.runner.roll_back(to_silver, at(1), context())
    run_gold_and_assert_names(5, "old")


def test_upserting_one_string_key_rewrites_one_range_partition_in_silver_and_gold(site):
    to_silver = mapping("erp", "sv", scd="1", **INCREMENTAL_SETTINGS)
    to_gold = mapping("sv", "gd", load_type="INCREMENTAL")
    rows_per_file, write_counts = [], []
    for hour, row_count in enumerate((2_000, 1, 0)):
        site.table("erp").replace(
            site.spark.range(row_count).selectExpr(
                "concat('k', id) AS id", f"{hour} AS seen"
            )
        )
        write_counts.append(
            site.run("silver", hour, to_silver) + site.run("gold", hour, to_gold)
        )
        rows_per_file.append(
            collect_row_counts(site.table("gd").read().select(input_file_name()))
        )
    assert (
        write_counts[0] == [2_000, 2_000]
        and max(write_counts[1]) < 250
        and write_counts[2] == [0, 0]
    )
    assert (rows_per_file[0] & rows_per_file[1]).total() == 2_000 - write_counts[1][
        1
    ] and rows_per_file[1] == rows_per_file[2]
    assert_rows_equal(
        site.table("gd").read().groupBy("seen").count(), [(0, 1_999), (1, 1)]
    )
