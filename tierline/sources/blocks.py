"""Read landed files as blocks of lines, each tagged with its file's header.

Spark's CSV reader applies one header and one delimiter to all files, skips empty files silently
and cannot open archives. A manifest-driven read avoids these limits and needs no directory listing.
Large files are split into multiple blocks so that a single file does not cause a straggler task.

Every file yields at least one row: its manifest columns, ``file_status``, ``file_size_bytes``
(uncompressed), ``header`` and the non-empty ``lines``. Multiline records are not supported.
"""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    sequence,
    split,
    transform,
    when,
)

from tierline.folders import Folder
from tierline.frames import repartition_across_cores
from tierline.functions.delimited import decode_file, decode_text
from tierline.sources.landing import EMPTY, INVALID_PATH, MISSING, OK, validate_paths
from tierline.sources.zipped import CORRUPT_ARCHIVE_ERRORS, StoredFile, csv_members
from tierline.tasks import Record, flat_map_files, locate

UNREADABLE = "UNREADABLE"
NO_CSV_MEMBER = "NO_CSV_MEMBER"

BLOCK_BYTES = 4 << 20
BLOCK_LINES = 20_000

_RAW_BLOCK_SCHEMA = (
    "file_status string, file_size_bytes bigint, header binary, body binary"
)


def blocks_from_folder(
    manifest: DataFrame,
    root: str,
    *,
    zipped: bool = False,
    headed: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the files listed in ``manifest.file_path``, relative to ``root``, as blocks.

    Paths are validated unless the manifest already has a ``verdict`` column. If ``headed`` is
    false, the first line of an uncompressed file is treated as a record.
    """
    base_uri = Folder(manifest.sparkSession, root).uri
    files_df = (
        manifest if "verdict" in manifest.columns else validate_paths(manifest, root)
    )
    if zipped:
        files_df = repartition_across_cores(files_df, "file_path")
    else:
        last_byte = greatest(col("size_bytes") - 1, lit(0))
        offsets = explode(sequence(lit(0), last_byte, lit(block_bytes)))
        files_df = repartition_across_cores(
            files_df.withColumn("offset", offsets), "file_path", "offset"
        )

    def read_blocks(row: Record) -> Iterator[Record]:
        file_system, path = locate(f"{base_uri}/{row['file_path']}")
        if row["verdict"] != OK:
            yield {"file_status": row["verdict"], "file_size_bytes": row["size_bytes"]}
        elif not file_system.get_file_info(path).is_file:
            yield {"file_status": INVALID_PATH}
        else:
            with StoredFile(file_system.open_input_file(path)) as stream:
                if zipped:
                    yield from _read_archive_blocks(stream, block_bytes)
                else:
                    yield _read_block_at(stream, row["offset"], block_bytes, headed) | {
                        "file_size_bytes": row["size_bytes"]
                    }

    raw_df = flat_map_files(
        files_df,
        read_blocks,
        _RAW_BLOCK_SCHEMA,
        drops=("entries", "size_bytes", "verdict", "offset"),
    )
    return _decode_blocks(repartition_across_cores(raw_df) if zipped else raw_df)


def blocks_from_bytes(
    files_df: DataFrame, *, zipped: bool = False, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Split the whole-file contents in ``file_bytes`` into blocks. A null value means the file is missing."""
    file_bytes = col("file_bytes")
    if zipped:

        def unzip_blocks(row: Record) -> Iterator[Record]:
            if row["file_bytes"]:
                yield from _read_archive_blocks(
                    io.BytesIO(row["file_bytes"]), BLOCK_BYTES
                )
            else:
                yield {"file_status": MISSING if row["file_bytes"] is None else EMPTY}

        return _decode_blocks(
            repartition_across_cores(
                flat_map_files(
                    files_df, unzip_blocks, _RAW_BLOCK_SCHEMA, drops=["file_bytes"]
                )
            )
        )

    lines = col("_lines")
    block_starts = sequence(lit(2), greatest(F.size(lines), lit(2)), lit(block_lines))
    blocks_df = files_df.withColumn("_lines", _lines(decode_file(file_bytes))).select(
        *files_df.drop("file_bytes").columns,
        when(file_bytes.isNull(), MISSING)
        .when(length(file_bytes) == 0, EMPTY)
        .otherwise(OK)
        .alias("file_status"),
        length(file_bytes).cast("bigint").alias("file_size_bytes"),
        get(lines, 0).alias("header"),
        transform(block_starts, lambda start: F.slice(lines, start, block_lines)).alias(
            "lines"
        ),
    )
    return repartition_across_cores(
        blocks_df.withColumn("lines", explode_outer("lines"))
    )


def _decode_blocks(raw_df: DataFrame) -> DataFrame:
    decoded_cols = {
        "header": decode_text(col("header")),
        "lines": _lines(decode_text(col("body"))),
    }
    return raw_df.withColumns(decoded_cols).drop("body")


def _lines(text: Column) -> Column:
    return array_remove(split(text, "\n"), "")


def _read_header(stream: BinaryIO) -> bytes:
    """Read the first non-empty line, stripping the byte-order mark and line ending."""
    line = stream.readline().removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
    return line.removesuffix(b"\r\n").removesuffix(b"\n")


def _read_whole_lines(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    return data + stream.readline() if data and not data.endswith(b"\n") else data


def _read_block_at(
    stream: BinaryIO, offset: int, block_bytes: int, has_header: bool
) -> Record:
    """Read the records that start within ``block_bytes`` bytes from ``offset``."""
    header = _read_header(stream) if has_header else None
    if offset > stream.tell():
        stream.seek(offset - 1)
        stream.readline()
    return {
        "file_status": OK,
        "header": header,
        "body": _read_whole_lines(stream, offset + block_bytes - stream.tell()),
    }


def _read_archive_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[Record]:
    """Verify the integrity of an archive's first CSV member, then yield its blocks."""
    try:
        archive = zipfile.ZipFile(stream)
        member = next(iter(csv_members(archive)), None)
        if member is None:
            yield {"file_status": NO_CSV_MEMBER}
            return
        with archive.open(member) as member_stream:
            while member_stream.read(block_bytes):
                pass
    except CORRUPT_ARCHIVE_ERRORS:
        yield {"file_status": UNREADABLE}
        return
    with archive.open(member) as member_stream:
        metadata = {
            "file_status": OK,
            "file_size_bytes": member.file_size,
            "header": _read_header(member_stream),
        }
        yield metadata | {"body": _read_whole_lines(member_stream, block_bytes)}
        while body := _read_whole_lines(member_stream, block_bytes):
            yield metadata | {"body": body}
