"""Tests for validating, parsing, loading and archiving landing zone files. The corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import get

from tests import plain_files
from tests.helpers import assert_rows_equal, bag, context, collect_row_counts
from tests.plain_files import zipped
from tierline.frames import create_local_df
from tierline.plans import files as file_plans
from tierline.plans.bronze import BronzeTable
from tierline.plans.files import FileLoad
from tierline.sinks.archive import move_to_archive
from tierline.sources import inspection
from tierline.sources.blocks import blocks_from_bytes, blocks_from_folder
from tierline.sources.landing import Landing, list_folder, validate_paths
from tierline.sources.records import parse_csv_records, parse_json_records
from tierline.sources.zipped import CORRUPT_ARCHIVE_ERRORS, StorageError, StoredFile
from tierline.supply.model import RECEIPT_SCHEMA

LONG_REMARK = '"' + 'a,""b' * 20_000 + '"'
EDGE_CASE_FILES = {
    "a/marked.csv": (
        "|",
        '\ufeff\r\nREMARK|dock|Receipt_Id\r\n"x|""y"""|4|1\r\n\r\n padded ||2\r\nshort|3\r\n',
    ),
    "a/_values + more%20.csv": (
        None,
        "quantity,unit_price,received_at\n+1,-2.675,2024-03-10 02:30:00\n 1,,\n,1e10,\n,,2024-02-30 00:00:00\n"
        'quantity,unit_price,received_at\n,,\n"7","",\n \n2147483648,,',
    ),
    "b/long.csv": (None, f'remark,po_id\n{LONG_REMARK},1\n12" roll 倉庫,2\n'),
    "b/tabs.csv": ("\t", "po_id\tremark\n\t\n5\ta,b\n"),
    "b/carets.csv": ("^", 'po_id^remark\n6^"a^b"\n7^c\n'),
    "b/header only.csv": (None, "po_id\n"),
}


def land(spark, root, files):
    """Write each file whose content is not ``None`` and return a manifest DataFrame listing all the files."""
    rows = []
    for path, file_spec in files.items():
        delimiter, data = (
            file_spec if isinstance(file_spec, tuple) else (None, file_spec)
        )
        data = data.encode() if isinstance(data, str) else data
        if data is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(data)
        rows.append((path, "dock", delimiter, data))
    return create_local_df(
        spark,
        rows,
        "file_path string, source_system string, src_delimiter string, file_bytes binary",
    )


def read_files_recursively(root):
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def receipts(warehouse):
    bronze, quarantine, log = (
        warehouse.partitioned_table("bronze", "dock", name)
        for name in ("rows", "bad", "log")
    )
    return FileLoad(
        RECEIPT_SCHEMA, BronzeTable(bronze, ["receipt_id"]), quarantine, log
    )


def test_validate_paths_requires_single_non_empty_entry(spark, tmp_path):
    land(
        spark,
        tmp_path,
        {
            "in/one/a": "abc",
            "in/two/a": "a",
            "in/two/_b": "",
            "in/deep/er/a": "a",
            "outside": "a",
        },
    )
    expected = [
        ("one/a", 1, 3, "OK"),
        ("one", 1, 3, "OK"),
        ("two", 2, None, "INVALID_PATH"),
        ("two/_b", 1, 0, "EMPTY"),
        ("deep", 1, 0, "EMPTY"),
        ("one/A", 0, None, "MISSING"),
        ("one/a/below", 0, None, "MISSING"),
        ("../outside", 0, None, "MISSING"),
    ]
    paths_df = create_local_df(spark, [row[:1] for row in expected], "file_path string")
    root = str(tmp_path / "in")
    assert_rows_equal(validate_paths(paths_df, root), expected)
    assert_rows_equal(
        validate_paths(paths_df.filter("file_path = 'one'"), root, strict=True),
        expected[1:2],
    )
    with pytest.raises(ValueError, match="6 paths"):
        validate_paths(paths_df, root, strict=True)


@pytest.mark.parametrize("is_zipped", [False, True], ids=["plain", "zipped"])
@pytest.mark.parametrize("origin", ["folder", "bytes"])
def test_csv_parsing_uses_per_file_header_and_delimiter(
    spark, tmp_path, origin, is_zipped
):
    file_specs = {
        path: (sep, zipped({"r.csv": text}) if is_zipped else text)
        for path, (sep, text) in EDGE_CASE_FILES.items()
    }
    files_df = land(spark, tmp_path, file_specs)
    if origin == "folder":
        blocks_df = blocks_from_folder(
            files_df.drop("file_bytes"), str(tmp_path), zipped=is_zipped
        )
    else:
        blocks_df = blocks_from_bytes(files_df, zipped=is_zipped, block_lines=2)
    records = parse_csv_records(blocks_df, RECEIPT_SCHEMA).collect()
    for path, (delimiter, text) in EDGE_CASE_FILES.items():
        expected_records, expected_invalid_count = plain_files.parse_csv_receipts(
            text.encode(), delimiter
        )
        file_rows = [row for row in records if row.file_path == path]
        assert file_rows, "even a file without records has a row"
        assert bag(
            row.record for row in file_rows if row.is_record and not row.problem
        ) == bag(expected_records)
        assert (
            sum(row.raw_record is not None for row in file_rows)
            == expected_invalid_count
        )


@pytest.mark.parametrize(
    ("block_bytes", "is_zipped"), [(1, False), (7, False), (64, False), (7, True)]
)
def test_block_splitting_does_not_drop_or_duplicate_lines(
    spark, tmp_path, block_bytes, is_zipped
):
    rng = random.Random(block_bytes)
    lines = [f"{i}{'é' * rng.randrange(12)}" for i in range(40)]
    text = (
        "a long header\r\n"
        + "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines).rstrip()
    )
    manifest_df = land(
        spark, tmp_path, {"f": zipped({"f.csv": text}) if is_zipped else text}
    ).drop("file_bytes")
    blocks = blocks_from_folder(
        manifest_df, str(tmp_path), zipped=is_zipped, block_bytes=block_bytes
    ).collect()
    assert len(blocks) > 5 and {block.header for block in blocks} == {"a long header"}
    assert sorted(line for block in blocks for line in block.lines) == sorted(lines)


def test_zip_read_returns_first_top_level_csv_or_error_status(spark, tmp_path):
    valid_zip = zipped(
        {
            "b.csv": "h\nsecond",
            "B.csv": "h\nfirst",
            "A/a.csv": "h\nnested",
            "A.txt": "h\ntext",
        }
    )
    archives = {
        "several": valid_zip,
        "cut": valid_zip[:40],
        "corrupt": valid_zip.replace(b"first", b"frist"),
        "nested": zipped({"data/a.csv": "h\n1"}),
        "empty": b"",
        "missing": None,
    }
    blocks_df = blocks_from_bytes(land(spark, tmp_path, archives), zipped=True)
    rejected_rows = zip(
        list(archives)[1:],
        ["UNREADABLE", "UNREADABLE", "NO_CSV_MEMBER", "EMPTY", "MISSING"],
        [None] * 5,
    )
    assert_rows_equal(
        blocks_df.select("file_path", "file_status", get("lines", 0)),
        [("several", "OK", "first"), *rejected_rows],
    )


def test_corrupt_bzip2_member_is_rejected_but_storage_error_propagates(spark, tmp_path):
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_BZIP2) as archive:
        archive.writestr("a.csv", "h\nfirst")
    archives = {
        "intact": zip_buffer.getvalue(),
        "corrupt": zip_buffer.getvalue().replace(b"1AY&SY", b"broken"),
    }
    blocks_df = blocks_from_folder(
        land(spark, tmp_path, archives).drop("file_bytes"), str(tmp_path), zipped=True
    )
    assert_rows_equal(
        blocks_df.select("file_path", "file_status"),
        [("intact", "OK"), ("corrupt", "UNREADABLE")],
    )

    class FailingStream(io.BytesIO):
        def read(self, *args):
            raise OSError("lost for the test")

        readinto = read

    with pytest.raises(StorageError) as exc_info:
        zipfile.ZipFile(StoredFile(FailingStream(zip_buffer.getvalue())))
    assert not isinstance(exc_info.value, CORRUPT_ARCHIVE_ERRORS)


def test_json_lines_must_be_single_objects_matching_schema(spark, tmp_path):
    valid_lines = [
        '{"unit_price": 1.005, "received_at": "2024-03-10 02:30:00", "remark": "", "dock": 1}',
        '{"PO_ID": 1}',
    ]
    invalid_lines = [
        '{"unit_price": "1.5"}',
        '{"quantity": 1.5}',
        '{"line_no": 2147483648}',
        '{"received_at": "2024-01-01"}',
    ]
    invalid_lines += [
        '{"po_id": 1',
        '[{"po_id": 1}]',
        "{} {}",
        "{},{}",
        "{} x",
        "null",
        '{"quantity": true}',
    ]
    land(
        spark,
        tmp_path,
        {
            "a b/_c+d%.json": "\r\n".join(
                [*valid_lines, " ", *invalid_lines, '{"po_id": null}']
            )
        },
    )
    files_df = list_folder(spark, Landing(str(tmp_path)))
    records_df = parse_json_records(
        blocks_from_folder(files_df, str(tmp_path), headed=False, block_bytes=50),
        RECEIPT_SCHEMA,
    )
    first_record = (
        None,
        None,
        None,
        None,
        Decimal("1.01"),
        datetime(2024, 3, 10, 2, 30),
        "",
    )
    assert_rows_equal(
        records_df.filter("is_record AND problem IS NULL").select("record.*"),
        [first_record, (None,) * 7, (None,) * 7],
    )
    assert_rows_equal(
        records_df.select("file_path", "raw_record").dropna(),
        [("a b/_c+d%.json", line) for line in invalid_lines],
    )


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    values_by_type = {
        "int": ["+1", ""],
        "bigint": ["1", "2147483648"],
        "double": ["1e3", "9223372036854775808"],
        "date": ["2024-02-29", "2024-03-01"],
        "timestamp": ["2024-03-10 02:30:00", ""],
        "boolean": ["TRUE", "false"],
        "string": ["2024-01-01", "2024-01-01 00:00:00"],
    }
    text = "\n".join(
        ",".join(line) for line in (values_by_type, *zip(*values_by_type.values()))
    )
    inferred_df = inspection.infer_column_types(
        blocks_from_bytes(land(spark, tmp_path, {"f": text}))
    )
    assert_rows_equal(
        inferred_df.select("column_name", "inferred_type"),
        [(name, name) for name in values_by_type],
    )


def test_header_drift_ignores_case_and_quotes_but_not_order_or_padding(spark, tmp_path):
    headers = {
        "same": '\ufeff\r\n\n"A",b\r\n1,2',
        "swapped": (";", "b;a;b"),
        "padded": "a, b",
        "none": "",
    }
    files_df = land(
        spark, tmp_path, headers | {"blank": "\n\r\n", "quoted": 'a,b,"c,""d"""'}
    )
    expected = [
        ("swapped", "", "", True),
        ("padded", "b", " b", False),
        ("blank", "a,b", "", False),
    ]
    drift_df = inspection.detect_header_drift(files_df, ["a", "b"]).drop(
        "source_system"
    )
    assert_rows_equal(drift_df, [*expected, ("quoted", "", 'c,"d"', False)])


def test_archiving_is_idempotent_and_never_overwrites_or_loses_files(spark, tmp_path):
    root = tmp_path / "root"
    land(spark, root, {"done/taken": "earlier"})
    files_df = land(
        spark,
        root,
        {
            "a/one": "1",
            "a/twin": "2",
            "b/twin": "3",
            "b/one": None,
            "a/taken": "4",
            "bare": "",
        },
    )
    expected = [
        ("a/one", "done/one", "MOVED", False, 1),
        ("bare", "done/bare", "MOVED", False, 0),
        ("b/one", "done/one", "MISSING", False, None),
        *[
            (path, f"done/{path[2:]}", "CONFLICT", True, None)
            for path in ("a/twin", "b/twin", "a/taken")
        ],
    ]
    for _ in range(2):
        assert_rows_equal(
            move_to_archive(
                files_df, str(root), "done//", journal=str(tmp_path / "journal")
            ),
            expected,
        )
    archived = {"done/taken": "earlier", "done/one": "1", "done/bare": ""}
    assert read_files_recursively(root) == archived | {
        "a/twin": "2",
        "b/twin": "3",
        "a/taken": "4",
    }


def test_interrupted_load_resumes_on_retry(
    spark, tmp_path, environment, receipts, monkeypatch
):
    root = tmp_path / "landing"
    manifest_df = land(spark, root, {"a/r.csv": "receipt_id\n1\nx\n", "b/r.csv": None})

    def run_load(fail_at=None):
        with monkeypatch.context() as patch, environment.ledger.run(
            context(), "bronze"
        ) as run:
            if fail_at:
                patch.setattr(*fail_at, lambda *args, **kwargs: 1 / 0)
            return receipts.append_files(manifest_df, Landing(str(root)), run)

    for step in ((receipts.log, "publish"), (file_plans, "move_to_archive")):
        with pytest.raises(ZeroDivisionError):
            run_load(step)
        assert list(read_files_recursively(root)) == ["a/r.csv"]
    land(spark, root, {"b/r.csv": "receipt_id\n2\n"})
    assert run_load().records_written == 1

    assert_rows_equal(
        receipts.bronze.table.read().select("receipt_id", "source_file"),
        [(1, "a/r.csv"), (2, "b/r.csv")],
    )
    assert_rows_equal(
        receipts.quarantine.read().select("source_file", "raw_record"),
        [("a/r.csv", "x")],
    )
    expected_log = [
        ("a/r.csv", "SUCCESS", 1, 1),
        ("b/r.csv", "MISSING", 0, 0),
        ("b/r.csv", "SUCCESS", 1, 0),
    ]
    assert_rows_equal(
        receipts.log.read().select(
            "file_path", "status", "loaded_rows", "quarantined_rows"
        ),
        expected_log,
    )
    assert sorted(path.split("/", 2)[::2] for path in read_files_recursively(root)) == [
        ["archive", f"{folder}/r.csv"] for folder in "ab"
    ]
    assert ("File b/r.csv was refused: MISSING",) in collect_row_counts(
        environment.ledger.errors(), "error_message"
    )
