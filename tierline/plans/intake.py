"""Bronze ingestion: select the load strategy for a mapping from its source type and watermark settings."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit

from tierline.context import LoadResult
from tierline.functions.text import TIMESTAMP_PATTERN
from tierline.ledger.store import Run
from tierline.mapping import TableMapping
from tierline.plans.bronze import BronzeTable
from tierline.plans.files import FileLoad
from tierline.sinks.tables import Warehouse
from tierline.sources.landing import list_folder
from tierline.sources.reader import SourceReader

# File suffixes to load from a drop folder, by source file type.
SUFFIXES = {"csv": (".csv", ".csv.zip"), "json": (".json",)}


@dataclass(frozen=True)
class Ingestion:
    """The bronze load for a single mapping within a run.

    If set, ``ledger_watermark`` is the start of an incremental load and overrides the watermark derived
    from previously loaded data. ``announced`` lists the ``file_path`` of each file expected in a drop folder.
    """

    mapping: TableMapping
    warehouse: Warehouse
    reader: SourceReader
    run: Run
    ledger_watermark: datetime | None = None
    announced: DataFrame | None = None

    def load(self) -> LoadResult:
        mapping = self.mapping
        source_type = self.reader.source_type(self.mapping)
        if (
            source_type in ("file", "blob")
            and mapping.is_incremental
            and not mapping.watermark_column
        ):
            return self._empty_drop_folder()
        if source_type == "file":
            return self._load_named_file()
        return self._write(
            lambda since: self.reader.read(mapping, self.run.context, since)
        )

    def _write(self, read_source: Callable[[datetime | None], DataFrame]) -> LoadResult:
        """Write the result of ``read_source(since)`` to bronze. The callback may omit rows changed before ``since``."""
        mapping, context = self.mapping, self.run.context
        bronze = BronzeTable(
            self.warehouse.partitioned_table(*mapping.target),
            mapping.keys,
            mapping.feed,
        )
        if mapping.is_series:
            return bronze.append(
                read_source(None), context, f"{mapping.feed}_{context.run_id}"
            )
        if not mapping.is_incremental:
            return bronze.replace(read_source(None), context)
        if not mapping.watermark_column:
            raise ValueError("An incremental load needs a watermark column")
        if start_time := self.ledger_watermark:
            return bronze.append_since(
                read_source(start_time), mapping.watermark_column, start_time, context
            )
        inclusive = self.reader.source_type(mapping) == "jdbc"
        source_df = read_source(_watermark_to_datetime(bronze.watermark()))
        return bronze.append_new(
            source_df, mapping.watermark_column, context, inclusive=inclusive
        )

    def _load_named_file(self) -> LoadResult:
        mapping = self.mapping
        storage = self.reader.storage(self.mapping)
        return self._files().load_file(
            storage.file_of(mapping),
            storage.landing,
            self.run,
            read_texts=lambda: self.reader.read_file_texts(mapping),
            write=lambda df: self._write(lambda since: df),
            source_system=storage.sender_of(mapping),
        )

    def _empty_drop_folder(self) -> LoadResult:
        """Append all existing or expected files of the mapping's file type under its folder, recursively."""
        mapping = self.mapping
        storage = self.reader.storage(self.mapping)
        file_load = self._files()
        file_type = (mapping.source_file_type or "csv").lower()
        if file_type not in SUFFIXES:
            raise ValueError(
                f"An incremental load needs a watermark column, or files of type {list(SUFFIXES)}"
            )
        if file_load.schema is None:
            raise ValueError(
                f"The connection must declare the columns of {mapping.source_table!r}"
            )
        folder = storage.relative_path(mapping.source_file_path or mapping.source_table)
        path_col = col("file_path")
        paths_df = list_folder(self.warehouse.spark, storage.landing, folder)
        if self.announced is not None:
            paths_df = paths_df.union(
                self.announced.select(path_col).filter(
                    path_col.startswith(f"{folder}/")
                )
            ).distinct()
        source_metadata = {
            "source_system": storage.sender_of(mapping),
            "src_delimiter": mapping.src_delimiter,
        }
        manifest_df = paths_df.filter(
            exists(
                lit(list(SUFFIXES[file_type])), lambda suffix: path_col.endswith(suffix)
            )
        )
        manifest_df = manifest_df.withColumns(
            {name: lit(value).cast("string") for name, value in source_metadata.items()}
        )
        return file_load.append_files(manifest_df, storage.landing, self.run, file_type)

    def _files(self) -> FileLoad:
        schema = self.reader.storage(self.mapping).schemas.get(
            self.mapping.source_table
        )
        return FileLoad.into(
            self.warehouse, self.mapping.target, schema, self.mapping.keys
        )


def _watermark_to_datetime(watermark: str | None) -> datetime | None:
    """Parse a stored timestamp watermark. Return ``None`` if it is unset, a counter or a date."""
    return (
        datetime.fromisoformat(watermark)
        if watermark and re.match(TIMESTAMP_PATTERN, watermark)
        else None
    )
