"""Export DataFrames to files, validating them before they are published to consumers."""

from __future__ import annotations

import csv
import io
import itertools
import re
import uuid
import zipfile
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, count, lit, struct, to_csv
from pyspark.sql.types import StructType

from tierline.context import LoadResult
from tierline.folders import Folder, generate_unique_name
from tierline.frames import create_local_df
from tierline.functions.columns import columns
from tierline.sources.zipped import read_zipped_csv
from tierline.tasks import Batches, locate

FILE_TYPES = ("csv", "json", "parquet", "orc", "text")

# Matches part files, success markers, checksums and partition folders.
_EXPORTED_NAME_PATTERN = re.compile(r"\.?(part-|_SUCCESS)|\w+=")

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# The default compression level takes over twice as long for only slightly smaller files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


@dataclass(frozen=True)
class FileFormat:
    """File format settings for writing a DataFrame and reading it back unchanged.

    CSV has a header and quotes fields containing the delimiter, a quote or a line break, doubling
    embedded quotes. Nulls are written as empty fields and empty strings as ``""``. Zipped and
    single-column CSV read both back as null. ``text`` writes a single string column verbatim.
    ``gzipped`` files end in ``.gz`` and decompress to the same bytes as the uncompressed output.
    """

    file_type: str
    delimiter: str = ","
    zipped: bool = False
    gzipped: bool = False

    def __post_init__(self) -> None:
        if self.file_type not in FILE_TYPES:
            raise ValueError(
                f"Unknown export file type {self.file_type!r}; choose from {FILE_TYPES}"
            )
        if self.zipped and self.file_type != "csv":
            raise ValueError("Only CSV files can be zipped")
        if self.gzipped and self.file_type != "json":
            raise ValueError("Only JSON files can be gzipped")

    def write(
        self, df: DataFrame, folder: Folder, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        if self.zipped:
            if partition_by:
                raise ValueError("Zipped exports cannot be partitioned")
            _write_archives(df, folder, name, self._write_options(df.schema))
        else:
            writer = df.write.partitionBy(*partition_by).options(
                **self._write_options(df.schema)
            )
            writer.save(folder.path, self.file_type)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        if self.zipped:
            return read_zipped_csv(spark, path, schema, self.delimiter)
        options = self._shared_options()
        if self.file_type == "csv":
            # The reader also parses "" as null unless nullValue is a sentinel that never occurs in the data.
            null_sentinel = uuid.uuid4().hex if len(schema) > 1 else ""
            options |= {
                "multiLine": "true",
                "nullValue": null_sentinel,
                "emptyValue": "",
            }
        return spark.read.load(
            path, self.file_type, schema, mode="FAILFAST", **options
        ).select(*columns(schema.names))

    def _shared_options(self) -> dict[str, str]:
        if self.file_type != "csv":
            return dict(_TIMESTAMP_FORMAT_OPTIONS) if self.file_type == "json" else {}
        return _TIMESTAMP_FORMAT_OPTIONS | {
            "header": "true",
            "sep": self.delimiter,
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def _write_options(self, schema: StructType) -> dict[str, str]:
        # A null in a single-column CSV would be written as an empty line, which readers skip.
        is_single_column_csv = self.file_type == "csv" and len(schema) == 1
        return (
            self._shared_options()
            | ({"nullValue": '""'} if is_single_column_csv else {})
            | (_GZIP_OPTIONS if self.gzipped else {})
        )


def export_files(
    df: DataFrame,
    path: str,
    file_format: FileFormat,
    partition_by: Sequence[str] = (),
    required_partitions: Iterable[str] = (),
) -> LoadResult:
    """Replace the contents of the folder ``path`` with ``df``, writing one file per task.

    Files are staged next to the target, read back, and renamed into place only if the row counts
    match. Any previous export is moved to the sibling ``_superseded`` folder rather than deleted.
    Partition folders listed in ``required_partitions`` get a file even if they have no rows.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    if target.exists() and not all(
        _EXPORTED_NAME_PATTERN.match(name) for name in target.names()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    staging = target.parent / "_staging" / generate_unique_name("export")
    observation = Observation()
    file_format.write(
        df.observe(observation, count("*").alias("rows")),
        staging,
        target.name,
        partition_by,
    )
    for folder in (staging / name for name in required_partitions):
        if not folder.exists():
            file_format.write(
                create_local_df(spark, [], df.drop(*partition_by).schema),
                folder,
                target.name,
            )
    result = LoadResult.reconciled(
        observation.get["rows"],
        file_format.read(spark, staging.path, df.schema).count(),
    )
    if result.succeeded:
        if target.exists():
            target.rename_to(
                target.parent / "_superseded" / generate_unique_name(target.name)
            )
        staging.rename_to(target)
    return result


def _write_archives(
    df: DataFrame, folder: Folder, name: str, options: dict[str, str]
) -> None:
    """Write one ZIP archive per partition. The JVM serialises rows to CSV; Python only compresses them.

    Each task writes a temporary file outside ``folder`` and renames it to a name derived only from
    the partition ID, so a retry cannot leave a partial or duplicate archive.
    """
    output_uri = folder.create().uri
    attempts_uri = (folder.parent / "attempts").create().uri
    header = io.StringIO()
    csv.writer(header, delimiter=options["sep"], lineterminator="\n").writerow(
        df.columns
    )
    header_bytes = header.getvalue().encode()

    def compress_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        partition_id = TaskContext.get().partitionId()
        if first_batch is None and partition_id > 0:
            return
        member_name = f"{name}-{partition_id:05d}.csv"
        file_system, attempt_path = locate(f"{attempts_uri}/{uuid.uuid4().hex}")
        with (
            file_system.open_output_stream(attempt_path) as stream,
            zipfile.ZipFile(
                stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3
            ) as archive,
            archive.open(member_name, "w", force_zip64=True) as csv_file,
        ):
            csv_file.write(header_bytes)
            for batch in itertools.chain(
                [] if first_batch is None else [first_batch], batches
            ):
                lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
                csv_file.write(
                    pc.binary_join(lines, pa.scalar(b"", lines.type.value_type))[
                        0
                    ].as_py()
                )
        file_system.move(
            attempt_path, locate(f"{output_uri}/part-{partition_id:05d}.csv.zip")[1]
        )
        yield pa.record_batch({"member": [member_name]})

    csv_line = concat(to_csv(struct(*columns(df.columns)), options), lit("\n")).cast(
        "binary"
    )
    archives_df = df.select(csv_line.alias("line")).mapInArrow(
        compress_partition, "member string"
    )
    archives_df.write.save(format="noop", mode="append")
