"""Tests for export round trips, safe overwrites and receiver-specific layouts."""

import gzip
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, at
from tierline.context import LoadResult
from tierline.frames import create_local_df
from tierline.operators.changes import SnapshotSeries
from tierline.plans.deliveries import deliver, export_feed
from tierline.sinks.exports import FileFormat, export_files
from tierline.sinks.layouts import Delimited, FixedWidth, JsonEvents
from tierline.supply.mapped_jobs import RECEIVER_LAYOUTS

FORMATS = {
    "csv": FileFormat("csv", "|"),
    "zip": FileFormat("csv", zipped=True),
    "json": FileFormat("json"),
    "orc": FileFormat("orc"),
}
EDGE_CASE_TEXTS = [None, "", " ", " a ", "null", "#a", '"', '""', "a\\", '\\"', "a|b,c"]
EDGE_CASE_TEXTS += ["\n", "\r", "a\r\nb", "倉庫😀", "x" * 50_000]


def read_output_lines(folder):
    return sorted(
        line for path in folder.glob("part-*") for line in path.read_text().splitlines()
    )


@pytest.mark.parametrize("kind", FORMATS)
@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@example(texts=EDGE_CASE_TEXTS)
@given(
    texts=st.lists(
        st.text('a ,|"\\\r\n\t#é', max_size=6), min_size=60, max_size=60, unique=True
    )
)
def test_exports_round_trip(spark, tmp_path_factory, kind, texts):
    path = str(tmp_path_factory.mktemp("export") / "notes")
    file_format = FORMATS[kind]
    typed_values = (
        Decimal("-0.10"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        True,
    )
    rows = [(text, *typed_values, text) for text in texts] + [(None,) * 6]
    df = create_local_df(
        spark,
        rows,
        "a string, b decimal(12,2), c date, d timestamp_ntz, e boolean, `f,g` string",
    )
    assert export_files(df, path, file_format) == LoadResult(
        len(rows), len(rows), "SUCCESS"
    )
    if file_format.zipped:
        rows = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_rows_equal(file_format.read(spark, path, df.schema), rows)


@pytest.mark.parametrize("kind", ["csv", "zip"])
@pytest.mark.parametrize(
    "values", [[], [(None,), (1,)]], ids=["no rows", "a lone null"]
)
def test_empty_exports_and_null_rows_round_trip(spark, tmp_path, kind, values):
    df = create_local_df(spark, values, "id int")
    assert export_files(df, str(tmp_path / "ids"), FORMATS[kind]).succeeded
    assert_rows_equal(
        FORMATS[kind].read(spark, str(tmp_path / "ids"), df.schema), values
    )


def test_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    df = create_local_df(
        spark, [(None, "", 'a|"b', " c\\")], "w string, x string, y string, z string"
    )
    export_files(df, str(tmp_path / "out"), FORMATS["csv"])
    assert read_output_lines(tmp_path / "out") == ["w|x|y|z", '|""|"a|""b"| c\\']


def test_rerun_overwrites_archives_only_on_success(spark, tmp_path):
    path = tmp_path / "ids"
    export_files(spark.range(0, 100, numPartitions=4), str(path), FORMATS["zip"])
    export_files(spark.range(0, 4, numPartitions=2), str(path), FORMATS["zip"])
    with pytest.raises(PySparkException):
        export_files(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id"),
            str(path),
            FORMATS["zip"],
        )
    archives = {file.name: zipfile.ZipFile(file) for file in path.iterdir()}
    assert {
        name: [archive.read(member) for member in archive.namelist()]
        for name, archive in archives.items()
    } == {
        "part-00000.csv.zip": [b"id\n0\n1\n"],
        "part-00001.csv.zip": [b"id\n2\n3\n"],
    }


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_files(spark.range(1), str(tmp_path), FORMATS["csv"])
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_zipped_export_round_trips_record_larger_than_block_size(spark, tmp_path):
    rows = [(1, "short"), (2, 'a,"\n' * (5 << 20)), (3, None)]
    df = create_local_df(spark, rows, "id int, note string")
    assert export_files(df, str(tmp_path / "notes"), FORMATS["zip"]).succeeded
    assert (
        sorted(FORMATS["zip"].read(spark, str(tmp_path / "notes"), df.schema).collect())
        == rows
    )


def test_change_feed_has_one_partition_per_snapshot_even_without_changes(
    spark, tmp_path
):
    snapshots = [(at(0), 1, "a"), (at(24), 1, ""), (at(48), 1, "")]
    df = create_local_df(spark, snapshots, "taken timestamp_ntz, id int, name string")
    series = SnapshotSeries(df, "taken", ["id"], ["name"])
    path = tmp_path / "feed"
    for _ in range(2):
        export_feed(series, str(path), FORMATS["csv"])
    assert {file.parent.name for file in path.glob("*/part-*")} == {
        f"snapshot=2024031{day}000000" for day in range(3)
    }
    feed_df = FORMATS["csv"].read(spark, str(path), series.feed_schema())
    assert_rows_equal(feed_df, [(at(0), "INSERT", 1, "a"), (at(24), "UPDATE", 1, "")])


@pytest.mark.parametrize(
    ("layout", "full", "changes"),
    [
        (
            Delimited(";"),
            ["1;a b;20240310023000", "3;;", "ID;NAME;SEEN"],
            ["ACTION;ID;NAME;SEEN", "D;2;b;", "I;3;;", "U;1;a b;20240310023000"],
        ),
        (
            FixedWidth({"ID": 3, "name": 4}),
            ["  1a b ", "  3    "],
            ["D  2b   ", "I  3    ", "U  1a b "],
        ),
        (
            JsonEvents(),
            [
                '{"op":"LOAD","data":{"id":1,"name":"a\\nb","seen":"2024-03-10 02:30:00.000000"}}',
                '{"op":"LOAD","data":{"id":3}}',
            ],
            [
                '{"op":"DELETE","data":{"id":2,"name":"b"}}',
                '{"op":"INSERT","data":{"id":3}}',
                '{"op":"UPDATE","data":{"id":1,"name":"a\\nb","seen":"2024-03-10 02:30:00.000000"}}',
            ],
        ),
    ],
    ids=["delimited", "fixed width", "events"],
)
def test_full_extract_and_changes_use_receiver_layout(
    spark, warehouse, tmp_path, layout, full, changes
):
    state_table = warehouse.partitioned_table("out", "stock", "delivered")
    path = tmp_path / "receiver"
    for rows in (
        [(1, "a", None), (2, "b", None)],
        [(1, "a\nb", at(2.5)), (3, None, None)],
    ):
        df = create_local_df(
            spark, rows, "id int, name string, seen timestamp_ntz"
        ).coalesce(1)
        delivery = deliver(df, str(path), layout, state_table, ["id"])
    assert (
        delivery.number,
        delivery.full.records_written,
        delivery.changes.records_written,
    ) == (2, 2, 3)
    assert (
        read_output_lines(path / "full"),
        read_output_lines(path / "changes/000002"),
    ) == (full, changes)


def test_gzipped_json_events_are_smaller_and_lossless(spark, warehouse, tmp_path):
    for name, layout in {
        "plain": JsonEvents(),
        "packed": RECEIVER_LAYOUTS["table"],
    }.items():
        state_table = warehouse.partitioned_table("out", "stock", name)
        for start_id in (0, 1000, 1000):
            ids_df = spark.range(start_id, start_id + 4000, numPartitions=2)
            df = ids_df.selectExpr(
                "id DIV 2 AS po_id", "IF(id % 3 = 0, NULL, '倉庫\\n1') AS site_code"
            )
            assert deliver(
                df, str(tmp_path / name), layout, state_table
            ).result == LoadResult(4000, 4000, "SUCCESS")

    for folder in ("full", "changes/000002"):
        plain = read_output_lines(tmp_path / "plain" / folder)
        compressed = [
            path.read_bytes() for path in (tmp_path / "packed" / folder).glob("part-*")
        ]
        assert 4 * sum(map(len, compressed)) < sum(map(len, plain))
        assert (
            sorted(
                line
                for data in compressed
                for line in gzip.decompress(data).decode().splitlines()
            )
            == plain
        )
    [empty_changes_file] = (tmp_path / "packed/changes/000003").glob("part-*.json.gz")
    assert gzip.decompress(empty_changes_file.read_bytes()) == b""


def test_non_json_formats_reject_gzip():
    with pytest.raises(ValueError, match="Only JSON"):
        FileFormat("csv", zipped=True, gzipped=True)


def test_missing_key_column_fails_on_first_delivery(spark, warehouse, tmp_path):
    state_table = warehouse.partitioned_table("out", "stock", "delivered")
    with pytest.raises(ValueError, match="lot_code"):
        deliver(
            spark.range(1),
            str(tmp_path / "receiver"),
            JsonEvents(),
            state_table,
            ["lot_code"],
        )


def test_fixed_width_overflow_fails_delivery(spark, warehouse, tmp_path):
    state_table = warehouse.partitioned_table("out", "stock", "delivered")
    with pytest.raises(PySparkException, match="longer than 1"):
        deliver(
            spark.range(9, 11),
            str(tmp_path / "receiver"),
            FixedWidth({"id": 1}),
            state_table,
        )
    assert not state_table.exists() and not (tmp_path / "receiver/full").exists()
