"""Read the source of a table mapping into a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tierline.context import RunContext
from tierline.functions.columns import quote
from tierline.mapping import TableMapping
from tierline.operators.layers import add_lineage
from tierline.sinks.tables import Table, Warehouse
from tierline.sources.database import Database, table_query
from tierline.sources.files import read_csv, read_csv_as_strings, read_folder
from tierline.sources.landing import Landing, is_safe_relative_path
from tierline.sources.quoted import list_files
from tierline.sources.stored_sql import run_query, find_referenced_tables
from tierline.sources.zipped import read_zipped_csv, read_zipped_csv_as_strings


@dataclass(frozen=True)
class Storage:
    """A storage location where a source system delivers files.

    ``schemas`` provides explicit schemas for some source tables, which skips schema inference.
    ``options`` are passed to Spark's reader for folders and plain CSV files. A job moves loaded files to
    the ``archive`` subfolder and rejected files to ``refused``; if either is ``None``, those files are not moved.
    """

    base_path: str
    source_system: str | None = None
    zipped: bool = False
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    archive: str | None = "archive"
    refused: str | None = None

    @property
    def landing(self) -> Landing:
        return Landing(self.base_path, self.archive, self.refused)

    def relative_path(self, *segments: str | None) -> str:
        path = "/".join(segment.strip("/") for segment in segments if segment)
        if not segments[-1] or not is_safe_relative_path(path):
            raise ValueError(f"{path!r} names nothing below {self.base_path}")
        return path

    def path(self, *segments: str | None) -> str:
        """Join ``segments`` onto the base path."""
        return f"{self.base_path.rstrip('/')}/{self.relative_path(*segments)}"

    def file_of(self, mapping: TableMapping) -> str:
        """Return the relative path of the mapping's CSV file or archive."""
        stem = self.relative_path(
            mapping.source_file_path, mapping.source_file_name or mapping.source_table
        )
        return (
            f"{stem}.csv.zip"
            if self.zipped or mapping.zip_details is not None
            else f"{stem}.csv"
        )

    def sender_of(self, mapping: TableMapping) -> str | None:
        return self.source_system or mapping.source_system_name


Connection = TypeVar("Connection", Storage, Database)


@dataclass(frozen=True)
class SourceReader:
    """Reads sources of type ``table``, ``blob``, ``file`` and ``jdbc``.

    ``connections`` holds the settings for each ``connection_key``. ``source_types`` maps
    deployment-specific lowercase aliases to those four types.
    """

    spark: SparkSession
    warehouse: Warehouse
    connections: Mapping[str, Storage | Database] = field(default_factory=dict)
    source_types: Mapping[str, str] = field(default_factory=dict)

    def source_type(self, mapping: TableMapping) -> str:
        type_name = (mapping.source_type or "").lower()
        return self.source_types.get(type_name, type_name)

    def storage(self, mapping: TableMapping) -> Storage:
        return self._connection(mapping, Storage)

    def read(
        self,
        mapping: TableMapping,
        context: RunContext,
        watermark: datetime | None = None,
    ) -> DataFrame:
        """Read the mapping's source. JDBC reads fetch only rows changed at or after ``watermark``."""
        match self.source_type(mapping):
            case "table":
                return self.read_table(mapping)
            case "blob":
                return self._read_folder(mapping)
            case "file":
                return self._read_file(mapping, context)
            case "jdbc":
                return self._read_database(mapping, watermark)
        raise ValueError(f"Unknown source type {mapping.source_type!r}")

    def read_table(self, mapping: TableMapping) -> DataFrame:
        """Run the mapping's stored SQL, or read its source table if it has none.

        The table name is resolved in the warehouse first, then in another catalog configured
        in the session, and finally as a view by its unqualified name.
        """
        if mapping.query:
            return run_query(self.spark, mapping.query, self.warehouse)
        if not mapping.source_table:
            raise ValueError("The mapping has neither a source table nor stored SQL")
        name_parts = (
            mapping.source_catalog,
            mapping.source_schema,
            mapping.source_table,
        )
        warehouse_table = self.warehouse.table(*name_parts)
        if warehouse_table.exists():
            return self.warehouse.spark.table(warehouse_table.identifier)
        in_other_catalog = all(name_parts) and self.spark.conf.get(
            f"spark.sql.catalog.{name_parts[0]}", None
        )
        return self.spark.table(
            ".".join(map(quote, name_parts if in_other_catalog else name_parts[-1:]))
        )

    def tables_read_by(self, mapping: TableMapping) -> list[Table]:
        """Return the warehouse tables that ``read_table`` would read. They are not guaranteed to exist."""
        if mapping.query:
            return find_referenced_tables(mapping.query, self.warehouse)
        name_parts = (
            mapping.source_catalog,
            mapping.source_schema,
            mapping.source_table,
        )
        return [self.warehouse.table(*name_parts)] if mapping.source_table else []

    def read_file_texts(self, mapping: TableMapping) -> DataFrame:
        """Read the mapping's CSV file as raw strings, without lineage columns."""
        storage = self.storage(mapping)
        delimiter = mapping.src_delimiter or ","
        if (path := storage.path(storage.file_of(mapping))).endswith(".zip"):
            return read_zipped_csv_as_strings(self.spark, path, delimiter)
        return read_csv_as_strings(self.spark, path, delimiter, **storage.options)

    def _read_folder(self, mapping: TableMapping) -> DataFrame:
        storage = self.storage(mapping)
        path = storage.path(mapping.source_file_path, mapping.source_table)
        schema = storage.schemas.get(mapping.source_table)
        df = read_folder(
            self.spark, path, mapping.source_file_type, schema, **storage.options
        )
        if list_files(self.spark, path, recursive=True).isEmpty():
            raise ValueError(f"{path} holds no file that is not empty")
        return df

    def _read_file(self, mapping: TableMapping, context: RunContext) -> DataFrame:
        storage = self.storage(mapping)
        path = storage.path(storage.file_of(mapping))
        read_fn = (
            read_zipped_csv
            if path.endswith(".zip")
            else partial(read_csv, **storage.options)
        )
        df = read_fn(
            self.spark,
            path,
            storage.schemas.get(mapping.source_table),
            mapping.src_delimiter or ",",
        )
        return add_lineage(df, context, lit(storage.sender_of(mapping)), lit(path))

    def _read_database(
        self, mapping: TableMapping, watermark: datetime | None
    ) -> DataFrame:
        query = mapping.query or table_query(
            mapping.source_table, mapping.source_schema
        )
        changed_since = (mapping.watermark_column, watermark) if watermark else None
        return self._connection(mapping, Database).read_query(
            self.spark, query, mapping.keys, changed_since
        )

    def _connection(
        self, mapping: TableMapping, connection_type: type[Connection]
    ) -> Connection:
        connection = self.connections.get(mapping.connection_key)
        if not isinstance(connection, connection_type):
            raise ValueError(
                f"No {connection_type.__name__.lower()} connection is named {mapping.connection_key!r}"
            )
        return connection
