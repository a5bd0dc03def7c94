"""File operations with no native Spark operator, run on the executors for each manifest row."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tierline

# Serialize task functions by value, so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(tierline)

_BATCH_ROWS = 1_000
_BATCH_BYTES = 4 << 20
_FILE_SYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}

Record = dict[str, Any]
Batches = Iterator[pa.RecordBatch]


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style (unescaped) URI to a file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    if root_uri not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _FILE_SYSTEM_CACHE[root_uri]
    return file_system, base_path.rstrip("/") + path


def flat_map_files(
    files_df: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    added_columns_ddl: str,
    drops: Iterable[str] = (),
) -> DataFrame:
    """Apply ``func`` to each input row and emit one output row per record it yields.

    The output schema is the input columns except ``drops``, followed by those in ``added_columns_ddl``.
    Batches are flushed by row count or byte size to limit task memory usage when values are large.
    """
    output_schema = StructType(
        [
            *files_df.drop(*drops).schema.fields,
            *StructType.fromDDL(added_columns_ddl).fields,
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        buffered_rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for added_fields in func(row):
                buffered_rows.append(row | added_fields)
                buffered_bytes += sum(
                    len(value)
                    for value in added_fields.values()
                    if isinstance(value, bytes)
                )
                if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return files_df.mapInArrow(process_partition, output_schema)
