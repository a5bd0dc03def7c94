"""Parquet tables in the Spark catalog, updated using the write-audit-publish pattern.

New rows are staged in a new folder and their count is validated. A single catalog statement then
publishes them, so a load that fails at any point leaves the previous contents readable. Files are
never overwritten or deleted; ``retired_folders`` lists what a retention job may remove.
Appends to a ``Table`` may run concurrently. All other writes assume a single writer per table.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tierline.context import LoadResult
from tierline.folders import Folder, generate_unique_name
from tierline.frames import collect_control_rows
from tierline.functions.columns import quote
from tierline.operators.conform import align

COMPRESSION = "zstd"
_PARTITION_COLUMN = "stored_part"
_TAG_PREFIX = "tag."
PARTS_PER_FOLD = 8


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet published.

    ``rows_sent`` and ``metrics`` are observed during the write. ``stored`` holds the row count of
    each part, read back from the written files, and ``folders`` maps each part to its location.
    """

    folder: Folder
    schema: StructType
    rows_sent: int
    metrics: dict[str, Any]
    stored: dict[str, int]
    folders: dict[str, Folder]

    @property
    def rows_stored(self) -> int:
        return sum(self.stored.values())

    @property
    def result(self) -> LoadResult:
        return LoadResult.reconciled(self.rows_sent, self.rows_stored)

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )


class Warehouse:
    """Maps ``catalog.schema.table`` names to the session catalog and to folders under ``root``.

    The session catalog has a single-level namespace, so catalog and schema share one database
    name, ``catalog__schema``. A ``prefix`` isolates multiple warehouses within one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).uri)
        self.prefix = prefix

    def database(self, catalog: str | None, schema: str | None) -> str:
        return self.prefix + sanitize_name(
            "__".join(filter(None, (catalog, schema))) or "default"
        )

    def create_database(self, catalog: str | None, schema: str | None) -> str:
        """Create the database for a catalog and schema if it does not exist, and return its name."""
        name = self.database(catalog, schema)
        if not self.spark.catalog.databaseExists(quote(name)):
            location = _sql_string_literal((self.root / name).path)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {location}"
            )
        return name

    def table(self, catalog: str | None, schema: str | None, name: str) -> Table:
        return Table(self, catalog, schema, name)

    def partitioned_table(
        self, catalog: str | None, schema: str | None, name: str
    ) -> PartitionedTable:
        return PartitionedTable(self, catalog, schema, name)


class CatalogEntry:
    """A named table or view in a warehouse, with its tags and properties."""

    _kind = "TABLE"

    def __init__(
        self, warehouse: Warehouse, catalog: str | None, schema: str | None, name: str
    ):
        self.spark = warehouse.spark
        self.name = ".".join(filter(None, (catalog, schema, name)))
        self.short_name = name
        self._database = warehouse.database(catalog, schema)
        self._create_database = partial(warehouse.create_database, catalog, schema)
        self.identifier = f"{quote(self._database)}.{quote(sanitize_name(name))}"
        self.folder = warehouse.root / self._database / sanitize_name(name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def is_view(self) -> bool:
        return "view_text" in self._describe()

    @property
    def schema(self) -> StructType:
        return self.spark.table(self.identifier).schema

    def properties(self) -> dict[str, str]:
        return self._describe().get("table_properties", {})

    def set_properties(self, properties: Mapping[str, str]) -> None:
        assignments = ", ".join(
            f"{_sql_string_literal(name)} = {_sql_string_literal(value)}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"ALTER {self._kind} {self.identifier} SET TBLPROPERTIES ({assignments})"
        )

    def tags(self) -> dict[str, str]:
        properties = self.properties().items()
        return {
            name.removeprefix(_TAG_PREFIX): value
            for name, value in properties
            if name.startswith(_TAG_PREFIX)
        }

    def set_tags(self, tags: Mapping[str, str]) -> None:
        self.set_properties({_TAG_PREFIX + name: value for name, value in tags.items()})

    def _describe(self) -> dict[str, Any]:
        if not self.exists():
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").collect()[0][
                0
            ]
        )

    def _stage(
        self, rows: DataFrame, part: str | Column, metrics: Mapping[str, Column]
    ) -> StagedWrite:
        folder = self.folder / generate_unique_name("write")
        observation = Observation()
        metric_cols = [value.alias(name) for name, value in metrics.items()]
        observed_df = rows.observe(
            observation, count("*").alias("rows_sent"), *metric_cols
        )
        if isinstance(part, str):
            observed_df.write.parquet(folder.path, compression=COMPRESSION)
            row_counts = {
                part: self.spark.read.schema(rows.schema).parquet(folder.path).count()
            }
            folders = {part: folder}
        else:
            observed_df.withColumn(_PARTITION_COLUMN, part).write.parquet(
                folder.path, partitionBy=_PARTITION_COLUMN, compression=COMPRESSION
            )
            partitioned_schema = StructType(
                [*rows.schema.fields, StructField(_PARTITION_COLUMN, StringType())]
            )
            written_df = self.spark.read.schema(partitioned_schema).parquet(folder.path)
            row_counts = dict(
                collect_control_rows(written_df.groupBy(_PARTITION_COLUMN).count())
            )
            folders = {
                name: folder / f"{_PARTITION_COLUMN}={name}" for name in row_counts
            }
        metric_values = observation.get
        return StagedWrite(
            folder,
            rows.schema,
            metric_values.pop("rows_sent"),
            metric_values,
            row_counts,
            folders,
        )


class Table(CatalogEntry):
    """A table that supports appends and full overwrites, used for control tables, the ledger and exports."""

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist. Safe if another writer creates it concurrently."""
        if not self.exists():
            self._register((self.folder / "initial").create(), schema)
        return self

    def reset(self, schema: StructType) -> None:
        """Replace the table with an empty one that has the given schema."""
        self._point_at((self.folder / generate_unique_name("write")).create(), schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid after the table has been replaced."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self._location().path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name.

        Each append uses its own subfolder because concurrent jobs committing to the same folder
        delete each other's temporary files.
        """
        aligned_df = align(rows, self.create(rows.schema).schema)
        aligned_df.write.parquet(
            (self._location() / generate_unique_name("append")).path,
            compression=COMPRESSION,
        )
        self.spark.catalog.refreshTable(self.identifier)

    def append_entry(self, entry: Mapping[str, Any], once: str | None = None) -> None:
        """Append a single row without the overhead of a Spark job.

        ``once`` is an optional idempotency key: the row is skipped if that key is already stored.
        """
        folder = self._location()
        file_name = (
            f"once_{sanitize_name(once)}.parquet"
            if once
            else f"{generate_unique_name('row')}.parquet"
        )
        if not (once and (folder / file_name).exists()):
            buffer = io.BytesIO()
            pq.write_table(
                pa.Table.from_pylist([entry], to_arrow_schema(self.schema)), buffer
            )
            folder.add_file(file_name, buffer.getvalue())
            self.spark.catalog.refreshTable(self.identifier)

    def replace(self, rows: DataFrame) -> LoadResult:
        """Replace the contents if the row counts reconcile. ``rows`` may be derived from this table."""
        staged = self._stage(rows, "all", {})
        if staged.result.succeeded:
            self._point_at(staged.folders["all"], rows.schema)
        return staged.result

    def compact(self) -> LoadResult:
        """Compact small appended files into fewer files. Must not run concurrently with other writes."""
        return self.replace(self.read().hint("rebalance"))

    def retired_folders(self) -> list[Folder]:
        """Return the folders of superseded snapshots and unpublished writes."""
        current_name = self._location().name
        return [
            folder for folder in self.folder.subfolders() if folder.name != current_name
        ]

    def _location(self) -> Folder:
        return Folder(self.spark, self._describe()["location"])

    def _point_at(self, folder: Folder, schema: StructType) -> None:
        if not self.exists():
            self._register(folder, schema)
        elif _schema_to_ddl(self.schema) == _schema_to_ddl(schema):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET LOCATION {_sql_string_literal(folder.path)}"
            )
        else:
            # The catalog cannot change the schema in place. The table is external, so DROP deletes no files.
            tags = self.tags()
            self.spark.sql(f"DROP TABLE {self.identifier}")
            self._register(folder, schema)
            if tags:
                self.set_tags(tags)

    def _register(self, folder: Folder, schema: StructType) -> None:
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_schema_to_ddl(schema)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {_sql_string_literal(folder.path)}"
        )


class PartitionedTable(CatalogEntry):
    """A table updated by logical partition ("part"): bronze by load, silver and gold by key range.

    Readers query a view over the published partitions of an insert-only table, so multiple parts
    can change atomically. Republishing a part replaces it, which makes loads idempotent as long
    as part names are stable across retries.
    """

    _kind = "VIEW"

    def create(self, schema: StructType) -> PartitionedTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._create_storage(schema)
            self._show(schema, [])
        return self

    def parts(self) -> list[str]:
        """Return the sorted names of the published parts."""
        return sorted(self._partitions())

    def version(self) -> str:
        """Return a version token that changes whenever a part is published."""
        return _digest(" ".join(sorted(self._partitions().values())))

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the published rows, optionally restricted to ``parts``."""
        if parts is None:
            return self.spark.table(self.identifier)
        selected_partitions = [
            partition for part, partition in self._partitions().items() if part in parts
        ]
        return self.spark.sql(self._selection(self.schema, selected_partitions))

    def stage(
        self, rows: DataFrame, part: str | Column, **metrics: Column
    ) -> StagedWrite:
        """Write ``rows`` without publishing them, as one named part or partitioned by an expression.

        Part names consist of lower-case letters, digits and underscores; see ``sanitize_name``.
        """
        return self._stage(rows, part, metrics)

    def publish(self, staged: StagedWrite, retire: Collection[str] = ()) -> None:
        """Publish the staged parts, replacing parts with the same names and those listed in ``retire``."""
        if invalid_names := [
            part for part in staged.folders if part != sanitize_name(part)
        ]:
            raise ValueError(f"Not usable as part names: {invalid_names}")
        replaced_parts = {*retire, *staged.folders}
        retained_partitions = [
            partition
            for part, partition in self._partitions().items()
            if part not in replaced_parts
        ]
        if retained_partitions and _schema_to_ddl(self.schema) != _schema_to_ddl(
            staged.schema
        ):
            raise ValueError(
                f"The columns of {self.name} can change only when all of it is replaced"
            )
        new_partitions = {
            f"{part}@{_digest(folder.path)}": folder
            for part, folder in staged.folders.items()
        }
        self._create_storage(staged.schema)
        if new_partitions:
            clauses = " ".join(
                f"PARTITION ({_PARTITION_COLUMN} = {_sql_string_literal(partition)}) LOCATION {_sql_string_literal(folder.path)}"
                for partition, folder in new_partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self._storage(staged.schema)} ADD IF NOT EXISTS {clauses}"
            )
        self._show(staged.schema, [*retained_partitions, *new_partitions])

    def put(self, rows: DataFrame, part: str) -> LoadResult:
        """Add or replace one part, matching columns by name, if the row counts reconcile."""
        staged = self.stage(
            align(rows, self.schema) if self.exists() else rows, sanitize_name(part)
        )
        if staged.result.succeeded:
            self.publish(staged)
        return staged.result

    def replace(self, rows: DataFrame, part: str | Column = "all") -> LoadResult:
        """Replace all parts with ``rows`` if the row counts reconcile."""
        staged = self.stage(rows, part)
        if staged.result.succeeded:
            self.publish(staged, retire=self.parts())
        return staged.result

    def fold(self, immutable_parts: Collection[str]) -> None:
        """Compact small parts into one once there are at least ``PARTS_PER_FOLD`` of them.

        Pass only parts that will not be written again. Compaction is tiered: that many compacted
        parts at one level are merged into one at the next. After n puts there are about log(n)
        parts, and each row has been rewritten at most about log(n) times.
        """
        level = 1
        if len(immutable_parts) >= PARTS_PER_FOLD:
            self.forget_retired()
        while len(immutable_parts) >= PARTS_PER_FOLD:
            staged = self.stage(
                self.read(immutable_parts), generate_unique_name(f"fold{level}")
            )
            if not staged.result.succeeded:
                return
            self.publish(staged, retire=immutable_parts)
            immutable_parts, level = [
                part for part in self.parts() if part.startswith(f"fold{level}_")
            ], level + 1

    def forget_retired(self) -> None:
        """Drop superseded partitions from the catalog.

        Their files remain, but queries planned before the drop will no longer see their rows.
        """
        storage_table = self._storage(self.schema)
        published_partitions = set(self._partitions().values())
        registered_partitions = (
            unquote(row[0].partition("=")[2])
            for row in self.spark.sql(f"SHOW PARTITIONS {storage_table}").collect()
        )
        if clauses := [
            f"PARTITION ({_PARTITION_COLUMN} = {_sql_string_literal(name)})"
            for name in registered_partitions
            if name not in published_partitions
        ]:
            self.spark.sql(
                f"ALTER TABLE {storage_table} DROP IF EXISTS {', '.join(clauses)}"
            )

    def retired_folders(self) -> list[Folder]:
        """Return the folders of superseded parts and unpublished writes."""
        published_digests = {
            partition.partition("@")[2] for partition in self._partitions().values()
        }
        folders = [
            part_folder
            for write_folder in self.folder.subfolders()
            for part_folder in write_folder.subfolders() or [write_folder]
        ]
        return [
            folder
            for folder in folders
            if _digest(folder.path) not in published_digests
        ]

    def _partitions(self) -> dict[str, str]:
        """Map each published part to its storage partition by parsing the view definition."""
        matches = re.findall(
            r"'((\w+)@[0-9a-f]+)'", self._describe().get("view_text", "")
        )
        return {part: partition for partition, part in matches}

    def _storage(self, schema: StructType) -> str:
        """Return the backing table's identifier. Each schema has its own table, so the view can switch schemas."""
        name = f"{sanitize_name(self.short_name)}__{_digest(_schema_to_ddl(schema))}"
        return f"{quote(self._database)}.{quote(name)}"

    def _create_storage(self, schema: StructType) -> None:
        storage_table = self._storage(schema)
        if not self.spark.catalog.tableExists(storage_table):
            self._create_database()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {storage_table} ({_schema_to_ddl(schema)}, {_PARTITION_COLUMN} STRING) "
                f"USING parquet PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {_sql_string_literal(self.folder.create().path)}"
            )

    def _selection(self, schema: StructType, partitions: Collection[str]) -> str:
        partition_literals = ", ".join(map(_sql_string_literal, sorted(partitions)))
        condition = (
            f"{_PARTITION_COLUMN} IN ({partition_literals})" if partitions else "false"
        )
        return f"SELECT {', '.join(map(quote, schema.names))} FROM {self._storage(schema)} WHERE {condition}"

    def _show(self, schema: StructType, partitions: Collection[str]) -> None:
        ddl_command = "ALTER" if self.exists() else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {self.identifier} AS {self._selection(schema, partitions)}"
        )


def sanitize_name(name: str) -> str:
    """Convert ``name`` to a valid catalog and folder name. Names that differ by more than case stay distinct."""
    lowercased = name.lower()
    sanitized = re.sub(r"[^a-z0-9_]", "_", lowercased).lstrip("_")
    if sanitized == lowercased and 0 < len(sanitized) <= 100:
        return sanitized
    return f"{sanitized[:80] or 'n'}_{_digest(lowercased)}"


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=6).hexdigest()


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    """Return column names and types as DDL, omitting nullability and comments, which Parquet does not preserve."""
    return (
        StructType([StructField(field.name, field.dataType) for field in schema])
        .toNullable()
        .toDDL()
    )
