"""Source-to-target mappings. Each row of the mapping table defines one load's source, processing and target."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierline.context import INCREMENTAL, SNAPSHOT_SERIES
from tierline.frames import collect_control_rows
from tierline.functions.columns import parse_names


@dataclass(frozen=True)
class TableMapping:
    """Configuration for one load, with fields named after the mapping table's columns.

    Lists are parsed lazily, so a malformed list fails only its own load. ``copy_no`` is not a table
    column: it distinguishes mappings that load the same source into the same target.
    """

    id: int
    job_id: int | None = None
    source_type: str | None = None
    source_system_name: str | None = None
    connection_key: str | None = None
    source_catalog: str | None = None
    source_schema: str | None = None
    source_table: str | None = None
    source_file_type: str | None = None
    source_file_path: str | None = None
    source_file_name: str | None = None
    src_delimiter: str | None = None
    transformation_code: str | None = None
    primary_key: str | None = None
    watermark_column: str | None = None
    load_type: str | None = None
    scd: str | None = None
    usecase: str | None = None
    target_catalog: str | None = None
    target_schema: str | None = None
    target_table: str | None = None
    target_exclusions: str | None = None
    export_file_type: str | None = None
    export_file_path: str | None = None
    export_file_name: str | None = None
    export_catalog: str | None = None
    export_schema: str | None = None
    export_table_name: str | None = None
    trg_delimiter: str | None = None
    zip_details: str | None = None
    copy_no: int = 0

    @property
    def query(self) -> str | None:
        """The transformation SQL, or ``None`` (read the source table) if it is null, blank or the string ``null``."""
        sql = self.transformation_code or ""
        return sql if sql.strip() and sql.lower() != "null" else None

    @property
    def keys(self) -> list[str]:
        return parse_names(self.primary_key)

    @property
    def exclusions(self) -> list[str]:
        return parse_names(self.target_exclusions)

    @property
    def is_incremental(self) -> bool:
        return (self.load_type or "").upper() == INCREMENTAL

    @property
    def is_series(self) -> bool:
        """Whether each load is a full snapshot retained alongside earlier snapshots."""
        return (self.load_type or "").upper() == SNAPSHOT_SERIES

    @property
    def feed(self) -> str:
        """The id of this job and source in the target. Stable if mappings are renumbered, but not if the SQL changes."""
        source = (
            self.connection_key,
            self.source_name,
            self.source_file_path,
            self.source_file_name,
        )
        key_parts = self.job_id, *source, (self.query or "").split(), self.copy_no
        return f"feed{hashlib.blake2b(repr(key_parts).encode(), digest_size=6).hexdigest()}"

    @property
    def source_name(self) -> str | None:
        return (
            ".".join(
                filter(
                    None, (self.source_catalog, self.source_schema, self.source_table)
                )
            )
            or None
        )

    @property
    def target(self) -> tuple[str | None, str | None, str]:
        """The target catalog, schema and table. The table name defaults to ``mapping_<id>``."""
        return (
            self.target_catalog,
            self.target_schema,
            self.target_table or f"mapping_{self.id}",
        )

    @property
    def target_name(self) -> str:
        return ".".join(filter(None, self.target))


def collect_mappings(mappings: DataFrame) -> list[TableMapping]:
    """Collect a full or filtered mapping table as ``TableMapping`` objects, sorted by id."""
    rows = collect_control_rows(
        mappings.select(
            *[field.name for field in fields(TableMapping) if field.name != "copy_no"]
        )
    )
    return sorted(
        (TableMapping(**row.asDict()) for row in rows), key=lambda mapping: mapping.id
    )


def number_duplicate_mappings(
    mappings: Iterable[TableMapping],
) -> Iterator[TableMapping]:
    """Yield the mappings with ``copy_no`` assigned so that ``feed`` is unique per target."""
    occurrences: Counter[tuple[str, str]] = Counter()
    for mapping in mappings:
        key = mapping.feed, mapping.target_name.lower()
        yield replace(mapping, copy_no=occurrences[key])
        occurrences[key] += 1


def get_job_mappings(
    mappings: DataFrame, jobs: DataFrame, job_name: str
) -> list[TableMapping]:
    """Return the job's active mappings. Duplicate rows in the job table do not duplicate the results."""
    job_ids = jobs.filter(col("job_name") == job_name).select("job_id")
    return collect_mappings(
        mappings.filter("active_flag").join(job_ids, "job_id", "left_semi")
    )
