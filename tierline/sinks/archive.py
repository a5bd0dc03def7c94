"""Archive landed files on the executors without overwriting or losing any."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, when

from tierline.folders import Folder, new_scratch_folder
from tierline.frames import materialize, repartition_across_cores
from tierline.functions.paths import base_name
from tierline.operators.keys import join_on_keys
from tierline.sources.landing import MISSING, is_safe_relative_path
from tierline.tasks import Record, flat_map_files, locate

MOVED, CONFLICT = "MOVED", "CONFLICT"

_ARCHIVE_PLAN_SCHEMA = "file_path string, archive_path string, status string"


def move_to_archive(
    files_df: DataFrame,
    root: str,
    archive_dir: str | Column,
    *,
    keep_folders: bool = False,
    journal: str | None = None,
    within: Folder | None = None,
) -> DataFrame:
    """Move each distinct ``file_path`` into ``archive_dir``; both are relative to ``root``.

    Files are archived under their base name, or their full relative path with ``keep_folders``.
    ``status`` is ``MISSING`` if the source file does not exist, and ``CONFLICT`` if the target
    already exists or another file maps to it. Conflicting files are not moved. ``at_source`` and
    ``archived_bytes`` reflect the state after the move.

    The plan is persisted before the first move, so a retried task replays it instead of reporting
    its files as missing. Pass a ``journal`` folder to make reruns of the whole call idempotent too.
    Other scratch data, including the result, is stored under ``within`` if provided.
    """
    spark = files_df.sparkSession
    root_uri = Folder(spark, root).uri
    within = within or new_scratch_folder(spark, "archive")
    plan_folder = Folder(spark, journal) if journal else within / "plan"
    archive_dir_col = (
        lit(archive_dir.rstrip("/")) if isinstance(archive_dir, str) else archive_dir
    )
    if not (plan_folder / "_SUCCESS").exists():
        _plan_archive_moves(
            files_df, root_uri, archive_dir_col, keep_folders, within
        ).write.parquet(plan_folder.path, mode="append")

    def move_file(row: Record) -> Iterator[Record]:
        if row["status"] == MISSING:
            yield {"at_source": False}
            return
        file_system, source = locate(f"{root_uri}/{row['file_path']}")
        _, target = locate(f"{root_uri}/{row['archive_path']}")
        if (
            row["status"] == MOVED
            and _is_path_available(file_system, target)
            and _is_file(file_system, source)
        ):
            file_system.create_dir(posixpath.dirname(target))
            file_system.move(source, target)
        target_info = file_system.get_file_info(target)
        if _is_file(file_system, source):
            yield {"status": CONFLICT, "at_source": True}
        elif row["status"] == MOVED and target_info.is_file:
            yield {"at_source": False, "archived_bytes": target_info.size}
        else:
            yield {"status": MISSING, "at_source": False}

    plan_df = repartition_across_cores(
        spark.read.schema(_ARCHIVE_PLAN_SCHEMA).parquet(plan_folder.path), "file_path"
    ).dropDuplicates(["file_path"])
    return materialize(
        flat_map_files(plan_df, move_file, "at_source boolean, archived_bytes bigint"),
        within,
    ).rows


def _plan_archive_moves(
    files_df: DataFrame,
    root_uri: str,
    archive_dir: Column,
    keep_folders: bool,
    within: Folder,
) -> DataFrame:
    def check_paths(row: Record) -> Iterator[Record]:
        yield {
            "present": is_safe_relative_path(row["file_path"])
            and _is_file(*locate(f"{root_uri}/{row['file_path']}")),
            "free": _is_path_available(*locate(f"{root_uri}/{row['archive_path']}")),
        }

    file_path = col("file_path")
    archive_path = concat(
        archive_dir, lit("/"), file_path if keep_folders else base_name(file_path)
    )
    moves_df = repartition_across_cores(
        files_df.select(file_path, archive_path.alias("archive_path")), "file_path"
    ).distinct()
    checked_df = flat_map_files(moves_df, check_paths, "present boolean, free boolean")
    has_conflict = ~col("free")
    if not keep_folders:
        checked_df = materialize(checked_df, within).rows
        target_counts_df = checked_df.groupBy("archive_path").agg(
            count_if("present").alias("claims")
        )
        checked_df = join_on_keys(
            checked_df, target_counts_df.filter("claims > 1"), ["archive_path"], "left"
        )
        has_conflict |= col("claims").isNotNull()
    status = (
        when(~col("present"), MISSING).when(has_conflict, CONFLICT).otherwise(MOVED)
    )
    return checked_df.select("file_path", "archive_path", status.alias("status"))


def _is_file(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).is_file


def _is_path_available(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type == fs.FileType.NotFound
