"""List a landing folder and validate manifest paths on the executors."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from tierline.folders import Folder
from tierline.frames import create_local_df, materialize, repartition_across_cores
from tierline.tasks import Record, flat_map_files, locate

OK = "OK"
MISSING = "MISSING"
EMPTY = "EMPTY"
INVALID_PATH = "INVALID_PATH"


@dataclass(frozen=True)
class Landing:
    """A landing folder with subfolders for loaded and rejected files. If a subfolder is unset, those files are not moved."""

    root: str
    archive: str | None = "archive"
    refused: str | None = None


def list_folder(spark: SparkSession, landing: Landing, folder: str = ".") -> DataFrame:
    """Recursively list each ``file_path`` under a landing folder, skipping archived and rejected files.

    Unlike Spark's own listing, this includes empty files and those whose names start with ``_`` or ``.``.
    """
    base_uri = Folder(spark, landing.root).uri
    excluded_dirs = {
        posixpath.normpath(subfolder)
        for subfolder in (landing.archive, landing.refused)
        if subfolder
    }

    def walk(row: Record) -> Iterator[Record]:
        pending_dirs = [row["folder"]]
        while pending_dirs:
            file_system, path = locate(
                f"{base_uri}/{(current_dir := pending_dirs.pop())}".removesuffix("/.")
            )
            for entry in file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                relative_path = posixpath.normpath(f"{current_dir}/{entry.base_name}")
                if entry.is_file:
                    yield {"file_path": relative_path}
                elif relative_path not in excluded_dirs:
                    pending_dirs.append(relative_path)

    return flat_map_files(
        create_local_df(spark, [(folder,)], "folder string"),
        walk,
        "file_path string",
        drops=["folder"],
    )


def validate_paths(
    paths_df: DataFrame,
    root: str,
    path_col: str = "file_path",
    *,
    strict: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Add ``entries``, ``size_bytes`` and a ``verdict`` for each path under ``root``.

    A path is ``OK`` if its listing has exactly one entry of non-zero size, so a folder containing a
    single file passes. With ``strict``, any other verdict raises. ``dated`` also adds ``delivery``,
    the entry's size and modification time, which distinguishes deliveries to the same path.
    """
    base_uri = Folder(paths_df.sparkSession, root).uri

    def stat_path(row: Record) -> Iterator[Record]:
        match (
            _list_entries(*locate(f"{base_uri}/{row[path_col]}"))
            if is_safe_relative_path(row[path_col])
            else []
        ):
            case [entry]:
                yield {
                    "entries": 1,
                    "size_bytes": entry.size or 0,
                    "delivery": f"{entry.size}@{entry.mtime_ns}",
                }
            case entries:
                yield {"entries": len(entries)}

    status = (
        when(col("entries") == 0, MISSING)
        .when(col("entries") > 1, INVALID_PATH)
        .when(col("size_bytes") == 0, EMPTY)
        .otherwise(OK)
    )
    listing_df = flat_map_files(
        repartition_across_cores(paths_df, path_col),
        stat_path,
        "entries bigint, size_bytes bigint, delivery string",
    )
    validated_df = (listing_df if dated else listing_df.drop("delivery")).withColumn(
        "verdict", status
    )
    if not strict:
        return validated_df
    error_message = when(col("verdict") != OK, concat_ws(" is ", path_col, "verdict"))
    validated_df, metrics = materialize(
        validated_df, refused=count(error_message), example=F.min(error_message)
    )
    if metrics["refused"]:
        raise ValueError(
            f"{metrics['refused']} paths below {root} failed validation: {metrics['example']}"
        )
    return validated_df


def is_safe_relative_path(relative_path: str) -> bool:
    """Return whether an untrusted relative path is free of ``..`` segments (path traversal)."""
    return ".." not in relative_path.split("/")


def _list_entries(file_system: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    entry = file_system.get_file_info(path)
    if entry.type == fs.FileType.Directory:
        return file_system.get_file_info(fs.FileSelector(path))
    return [entry] if entry.is_file else []
