"""Folder operations and shared scratch space on any file system configured in Spark."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API using the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._hadoop_path.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every executor."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """List the names of the files and subfolders in this folder."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        ]

    def subfolders(self) -> list[Folder]:
        entries = self._file_system.listStatus(self._hadoop_path)
        return [
            self / name
            for name in sorted(
                e.getPath().getName() for e in entries if e.isDirectory()
            )
        ]

    def rename_to(self, target: Folder) -> None:
        """Move this folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small new file to a temporary path, then rename it to ``name`` once complete."""
        temp_file = self / generate_unique_name("_partial")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self / name)

    @cached_property
    def _hadoop_path(self):
        # Looking up the fully qualified class name takes one JVM call instead of one per package.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def generate_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / generate_unique_name(label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch_folder(folder)


def rotate_scratch_folders(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a new scratch folder per iteration, deleting all but the latest two.

    Each iteration may read only the previous iteration's output.
    """
    previous, current = None, None
    while True:
        if previous:
            _remove_scratch_folder(previous)
        previous = current
        current = new_scratch_folder(spark, label)
        yield current


def _remove_scratch_folder(folder: Folder) -> None:
    """Recursively delete a scratch folder. The library only ever deletes scratch folders it has just allocated."""
    folder._file_system.delete(folder._hadoop_path, True)
