"""Read zipped CSV files that share one layout. Spark's CSV reader cannot open zip archives."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.operators.conform import conform
from tierline.operators.inference import infer_schema
from tierline.sources.quoted import list_files, read_files_as_strings

# Raised by zipfile and its decompressors for a truncated, corrupt, encrypted or unsupported archive.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failure that does not imply the file is corrupt. The task fails and is retried."""


class StoredFile(io.BufferedReader):
    """A reader that raises read errors as ``StorageError`` so they are not caught as ``CORRUPT_ARCHIVE_ERRORS``."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


def csv_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the top-level ``.csv`` members, sorted by name in code point order."""
    members = [
        m
        for m in archive.infolist()
        if m.filename.endswith(".csv") and "/" not in m.filename
    ]
    return sorted(members, key=lambda member: member.filename)


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    delimiter: str = ",",
    *,
    all_members: bool = False,
) -> DataFrame:
    """Read an archive, or all ``.zip`` files in a folder, into one DataFrame.

    A value that cannot be cast fails the read. Without a ``schema``, types are inferred in an extra pass.
    """
    raw_df = read_zipped_csv_as_strings(
        spark,
        path,
        delimiter,
        schema.names if schema else None,
        all_members=all_members,
    )
    return conform(raw_df, schema or infer_schema(raw_df))


def read_zipped_csv_as_strings(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    column_names: list[str] | None = None,
    *,
    all_members: bool = False,
) -> DataFrame:
    """Read zipped CSV files as string columns. ``column_names`` defaults to the union of all headers.

    Archives are streamed on the executors, so their size is not limited by memory. Only the first
    CSV member of each is read unless ``all_members`` is set; an archive with none fails the read.
    Header matching is case-insensitive, empty fields are null, and fields may span lines.
    """

    def open_csv_members(file: BinaryIO, uri: str) -> Iterator[BinaryIO]:
        with zipfile.ZipFile(file) as archive:
            members = csv_members(archive)
            if not members:
                raise FileNotFoundError(f"{uri} holds no top-level .csv member")
            yield from map(archive.open, members if all_members else members[:1])

    return read_files_as_strings(
        list_files(spark, path, "*.zip"), open_csv_members, delimiter, column_names
    )
