"""Test WARC writing, normalisation and indexed reads, using Python's gzip module as the reference."""

import gzip
import hashlib
import json
import random
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tierline.folders import Folder
from tierline.frames import create_local_df
from tierline.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6)


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nX-Note: folded\r\n over\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def members(archive_uri):
    """Decompress each gzip member listed in the archive's index independently."""
    path = Path(archive_uri.removeprefix("file:"))
    data = path.read_bytes()
    entries = map(
        json.loads, Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines()
    )
    return [
        gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
        for entry in entries
    ]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    # The second payload imitates a record boundary, and the URLs of odd page IDs attempt header injection.
    html_100_bytes = "é" * 50
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
    large_html = "<p>\x00😀" * 700_000
    html_by_id = {
        7: html_100_bytes,
        -3: html_100_bytes,
        9: html_100_bytes,
        1: fake_boundary,
        2: "x" * 99,
        3: "x" * 99,
        4: None,
        5: "",
        6: large_html,
    }
    rows = [
        (
            page_id,
            f"http://a.test/{page_id}\r\nWARC-Type: x" if page_id % 2 else None,
            html,
        )
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[0], (None, "http://a.test/ü", html_100_bytes)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA)
    ).coalesce(2)
    archives_df = warc.write_pages(
        pages_df, str(tmp_path / "whole"), CAPTURE_TIME, archive_bytes=1_000
    )
    assert archives_df.count() > 2
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    assert normalised_df.agg(F.sum("records"), F.max("error")).first() == (11, None)

    records_df = warc.read_records(
        warc.read_index(Folder(spark, str(tmp_path / "seekable"))), split_bytes=300
    )
    id_cols = [
        warc.extract_page_id(col("headers")[name])
        for name in ("warc-record-id", "warc-refers-to")
    ]
    result_df = records_df.select(
        *id_cols,
        *(col("headers")[name] for name in ("warc-type", "warc-payload-digest")),
        "payload",
    )

    def build_expected_row(page_id, payload):
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        return (
            (page_id, -3, "revisit", digest, b"")
            if page_id in (7, 9)
            else (page_id, None, "response", digest, payload)
        )

    assert_rows_equal(
        result_df,
        [
            build_expected_row(page_id, (html or "").encode())
            for page_id, _, html in rows
        ],
    )


def test_normalisation_preserves_record_bytes_up_to_first_error_in_each_archive(
    spark, tmp_path
):
    records = [
        record(0, b""),
        record(1, b"WARC/1.0\r\n\r\n"),
        record(2, random.Random(0).randbytes(3_000_000)),
    ]
    stream = gzip.compress(b"".join(records), 1)
    # The last four files are deliberately corrupt or empty.
    files = {
        "one/crawl.warc.gz": (stream, records, False),
        "two/crawl.warc.gz": (
            gzip.compress(records[1][:9]) + gzip.compress(records[1][9:]),
            records[1:2],
            False,
        ),
        "_cut short.gz": (stream[:-9_000], records[:2], True),
        "unfinished.gz": (
            gzip.compress(records[0] + records[1][:-9]),
            records[:1],
            True,
        ),
        "plain.gz": (b"no gzip at all", [], True),
        "empty.gz": (b"", [], False),
    }
    for name, (data, _, _) in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    paths_df = create_local_df(
        spark,
        [(None,), *[(f"file:{tmp_path / name}",) for name in files] * 2],
        "path string",
    )
    results = warc.normalise_archives(paths_df, str(tmp_path / "out")).collect()
    actual = {
        row.path: (members(row.archive), row.error is not None) for row in results
    }
    assert actual == {
        f"file:{tmp_path / name}": (valid_records, is_corrupt)
        for name, (_, valid_records, is_corrupt) in files.items()
    }

    assert_rows_equal(warc.normalise_archives(paths_df, str(tmp_path / "out")), results)
    index_df = warc.read_index(Folder(spark, str(tmp_path / "out")))
    selected_df = warc.read_records(
        index_df.filter("record_id = '<urn:x:1>'")
    ).selectExpr("headers['x-note']", "payload")
    assert_rows_equal(selected_df, [("folded over", b"WARC/1.0\r\n\r\n")] * 3)


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives_df = warc.write_pages(
        create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path / "whole"), CAPTURE_TIME
    )
    assert warc.normalise_archives(archives_df, str(tmp_path / "out")).isEmpty()
    assert warc.read_records(
        warc.read_index(Folder(spark, str(tmp_path / "out")))
    ).isEmpty()
