"""Parse CSV with multiline quoted fields on the executors using Arrow.

Used where Spark's reader is unsuitable: for files inside archives, and for spreadsheet exports,
where Spark would normalize the line endings within fields.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct
from pyspark.sql.types import StringType, StructField, StructType

from tierline.frames import (
    collect_control_rows,
    repartition_across_cores,
    get_target_parallelism,
)
from tierline.tasks import Batches, Record, flat_map_files, locate

# Takes an open file and its URI, and returns the CSV streams it contains.
Unpack = Callable[[BinaryIO, str], Iterable[BinaryIO]]

BLOCK_BYTES = 4 << 20


def list_files(
    spark: SparkSession, path: str, pattern: str = "*", *, recursive: bool = False
) -> DataFrame:
    """List the paths of non-empty files at ``path`` whose names match ``pattern``. No content is read."""
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=recursive
    ).select("path")


def read_files_as_strings(
    files_df: DataFrame,
    unpack: Unpack,
    delimiter: str,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read all files as string columns, matched case-insensitively against each file's header.

    Missing columns and empty fields are null. ``column_names`` defaults to the union of all headers.
    """
    output_cols = list(
        column_names or _collect_header_names(files_df, unpack, delimiter)
    )

    def parse_files(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for stream in _open_streams(uri, unpack):
                yield from _read_record_batches(stream, output_cols, delimiter)

    # Range partitioning balances files across tasks; random assignment would give some several files and others none.
    partitioned_df = files_df.repartitionByRange(
        get_target_parallelism(files_df.sparkSession), "path"
    )
    return partitioned_df.mapInArrow(
        parse_files,
        StructType([StructField(name, StringType()) for name in output_cols]),
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a spreadsheet's CSV export without trimming or type inference, so stored SQL is preserved exactly."""
    return read_files_as_strings(list_files(spark, path), lambda file, uri: [file], ",")


def _open_streams(uri: str, unpack: Unpack) -> Iterator[io.BufferedReader]:
    file_system, path = locate(uri)
    with file_system.open_input_file(path) as file:
        yield from map(io.BufferedReader, unpack(file, uri))


def _read_header_names(stream: BinaryIO, delimiter: str) -> list[str]:
    return next(
        csv.reader([stream.readline().decode("utf-8-sig")], delimiter=delimiter)
    )


def _collect_header_names(
    files_df: DataFrame, unpack: Unpack, delimiter: str
) -> list[str]:
    """Collect the distinct column names from all headers, keeping the case and order of first occurrence."""

    def read_headers(row: Record) -> Iterator[Record]:
        names = (
            name
            for stream in _open_streams(row["path"], unpack)
            for name in _read_header_names(stream, delimiter)
        )
        yield from (
            {"place": position, "name": name} for position, name in enumerate(names)
        )

    grouped_names = flat_map_files(
        repartition_across_cores(files_df), read_headers, "place int, name string"
    ).groupBy(lower("name"))
    first_occurrences = collect_control_rows(
        grouped_names.agg(F.min(struct("path", "place", "name")).alias("first")).select(
            "first.*"
        )
    )
    if not first_occurrences:
        raise FileNotFoundError("There is no file to take the column names from")
    return [occurrence.name for occurrence in sorted(first_occurrences)]


def _read_record_batches(
    stream: io.BufferedReader, column_names: list[str], delimiter: str
) -> Batches:
    canonical_names = {name.lower(): name for name in column_names}
    header = [
        canonical_names.get(name.lower(), name)
        for name in _read_header_names(stream, delimiter)
    ]
    parse_options = arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(column_names, pa.string()),
        include_columns=column_names,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
    )
    for block in _read_record_aligned_blocks(stream, delimiter):
        # Prepend an empty line so Arrow does not mistake the start of a value for a byte-order mark.
        read_options = arrow_csv.ReadOptions(
            column_names=header, block_size=len(block) + 2, use_threads=False
        )
        yield from arrow_csv.read_csv(
            pa.py_buffer(b"\n" + block), read_options, parse_options, convert_options
        ).to_batches()


def _read_record_aligned_blocks(
    stream: io.BufferedReader, delimiter: str
) -> Iterator[bytes]:
    """Yield blocks that end on a record boundary, extending any block that would end inside a quoted field."""
    # Match unquoted text, a complete quoted field, or a mid-field quote, which is a literal character.
    field_char = rf"[^{re.escape(delimiter)}\r\n]"
    balanced_quotes = re.compile(
        rf'(?:[^"]++|(?<!{field_char})"[^"]*+(?:""[^"]*+)*+"|(?<={field_char})")*+'.encode()
    )
    while block := stream.read(BLOCK_BYTES) + stream.readline():
        scan_offset = 0
        while (scan_offset := balanced_quotes.match(block, scan_offset).end()) < len(
            block
        ) and stream.peek(1):
            block += stream.read(len(block) - scan_offset) + stream.readline()
        yield block
