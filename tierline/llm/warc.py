"""Web archives (WARC, ISO 28500): write pages, make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalise_archives`` does that once, enabling random access to records and parallel reads of each archive.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
)

from tierline.folders import Folder
from tierline.frames import materialize, repartition_across_cores
from tierline.llm.batches import CHUNK_BYTES, chunks
from tierline.llm.joins import GroupSummary, broadcast_if_small
from tierline.tasks import Batches, Record, flat_map_files, locate

INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"
INDEX_SUFFIX = ".index.jsonl"
RECORDS_SCHEMA = "archive string, offset long, headers map<string,string>, http_headers map<string,string>, payload binary"

_PAGE_URN = "urn:tierline:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_BUFFER_BYTES = 1 << 20


class CorruptArchiveError(Exception):
    """Raised when an archive contains a malformed or truncated record."""


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return each archive's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response record and the rest as revisit records. Each archive is a single gzip stream, capped at roughly
    ``archive_bytes`` uncompressed. Use only the returned paths, because a failed task can leave an orphan file.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. A row with a null id is written
    as a response with a random record id. Duplicate rows are all written, other columns are ignored, and empty
    input produces no files.
    """
    root_uri = Folder(pages.sparkSession, folder).create().uri
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    dedup_candidates = records.filter(
        (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    digests = materialize(
        dedup_candidates.select("page_id", unhex("digest").alias("key"))
    ).rows
    digest_groups = digests.groupBy("key").agg(
        F.min("page_id").alias("first_id"), count("*").alias("members")
    )
    duplicates = GroupSummary.store(
        digest_groups.filter(col("members") > 1), ["key"]
    ).attach(digests, ["page_id"])
    revisits = broadcast_if_small(
        materialize(duplicates.filter(col("page_id") > col("first_id")).distinct())
    )

    def write_partition(batches: Batches) -> Batches:
        page_iter = (
            page
            for batch in batches
            for chunk in chunks(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for first_page in page_iter:
            path = f"{root_uri}/pages-{uuid.uuid4().hex}.warc.gz"
            with (
                _open_atomic(path) as file,
                gzip.GzipFile("", "wb", compression_level, file, mtime=0) as stream,
            ):
                for page in chain([first_page], page_iter):
                    stream.write(_build_page_record(page, captured_at))
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    records = (
        records.withColumn("key", unhex("digest"))
        .join(revisits, ["page_id", "key"], "left")
        .drop("key")
    )
    return materialize(records.mapInArrow(write_partition, "path string")).rows


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Recompress the archives at the URIs in ``path`` with one gzip member per record and a sidecar offset index.

    Each archive is decompressed once, by a single task that streams it a megabyte at a time. Record bytes are
    preserved. Returns ``path``, the new ``archive``, its ``records`` count, and an ``error`` if it is corrupt,
    in which case the index covers the records before the corruption. Null and duplicate paths are skipped.
    Files are written atomically under names derived from their source, so retries are idempotent.
    """
    root_uri = Folder(archives.sparkSession, folder).create().uri

    def rewrite_archive(row: Record) -> Iterator[Record]:
        stem = (
            row["path"]
            .rpartition("/")[2]
            .removesuffix(".gz")
            .removesuffix(".warc")
            .lstrip("._")
        )
        archive_name = f"{quote(stem[:100])}-{uuid.uuid5(uuid.NAMESPACE_URL, row['path']).hex}.warc.gz"
        record_count, error = 0, None
        file_system, path = locate(row["path"])
        with (
            file_system.open_input_stream(path, None, _BUFFER_BYTES) as source,
            _open_atomic(f"{root_uri}/{archive_name}{INDEX_SUFFIX}") as index_file,
            _open_atomic(f"{root_uri}/{archive_name}") as target,
        ):
            try:
                for record_count, entry in enumerate(
                    _recompress_records(
                        gzip.GzipFile(fileobj=source), target, compression_level
                    ),
                    1,
                ):
                    index_file.write(
                        json.dumps({"archive": archive_name, **entry}).encode() + b"\n"
                    )
            except (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as exc:
                error = str(exc)
        yield {
            "archive": f"{root_uri}/{archive_name}",
            "records": record_count,
            "error": error,
        }

    paths = repartition_across_cores(archives.select("path").dropna().distinct())
    return materialize(
        flat_map_files(
            paths, rewrite_archive, "archive string, records long, error string"
        )
    ).rows


def read_index(folder: Folder) -> DataFrame:
    """Read the ``INDEX_SCHEMA`` entries of all normalised archives in a folder. Filter them to read a subset of records."""
    entries = folder.spark.read.json(
        folder.path, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn("archive", concat(lit(f"{folder.uri}/"), "archive"))


def read_records(index: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Read the indexed records as ``RECORDS_SCHEMA`` rows, distributed across tasks in splits of ``split_bytes``.

    Header names are lowercased. The payload is the record's content block, excluding any HTTP start line and headers.
    """

    def read_partition(batches: Batches) -> Batches:
        headers_type = pa.map_(pa.string(), pa.string())
        field_types = {
            "archive": pa.string(),
            "offset": pa.int64(),
            "headers": headers_type,
            "http_headers": headers_type,
        }
        schema = pa.schema({**field_types, "payload": pa.binary()})
        buffer = []
        buffered_bytes = 0
        index_entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, entries in groupby(index_entries, lambda entry: entry["archive"]):
            file_system, path = locate(archive)
            with file_system.open_input_file(path) as file:
                for entry in entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    buffer.append(entry | _parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    byte_ranges = repartition_across_cores(
        index.select("archive", "offset", "length"),
        "archive",
        floor(col("offset") / split_bytes),
    )
    return byte_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_pages``. Returns null if it contains none."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _build_page_record(page: Record, captured_at: datetime) -> bytes:
    is_revisit = page["first_id"] is not None
    payload_size = len(page["payload"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page["page_id"] is None
            else f"<{_PAGE_URN}{page['page_id']}>"
        ),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{page['first_id']}>",
        }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _recompress_records(
    source: BinaryIO, target: BinaryIO, compression_level: int
) -> Iterator[Record]:
    """Compress each record in ``source`` as a separate gzip member, yielding its index entry once fully written."""
    while version_line := source.readline(_BUFFER_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {version_line[:20]!r}")
        raw_headers, headers = _read_headers(source)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no length")
        offset = target.tell()
        remaining_bytes = int(headers["content-length"])
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        target.write(compressor.compress(version_line + raw_headers))
        while remaining_bytes:
            if not (chunk := source.read(min(remaining_bytes, _BUFFER_BYTES))):
                raise CorruptArchiveError("The last record is cut short")
            target.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        target.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        header_names = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "target_uri": "warc-target-uri",
        }
        yield {
            "offset": offset,
            "length": target.tell() - offset,
            **{key: headers.get(header_names[key]) for key in header_names},
        }


def _read_headers(source: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read through the next empty line and return the raw bytes and parsed headers. Repeated headers are comma-joined."""
    lines, headers, name = [], {}, None
    for line in source:
        lines.append(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name is not None:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    return b"".join(lines), headers


def _parse_record(record: bytes) -> Record:
    stream, http_headers = io.BytesIO(record), {}
    stream.readline()
    _, headers = _read_headers(stream)
    block = io.BytesIO(stream.read(int(headers["content-length"])))
    if headers.get("content-type", "").lower().startswith("application/http"):
        block.readline()
        _, http_headers = _read_headers(block)
    return {"headers": headers, "http_headers": http_headers, "payload": block.read()}


@contextmanager
def _open_atomic(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    file_system, path = locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, path)
