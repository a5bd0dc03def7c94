"""Ingest landing zone files into bronze, with quarantine for invalid records, a file log, and archiving."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    format_string,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from tierline.concurrency import parallel_map
from tierline.context import FAILED, SNAPSHOT, SUCCESS, LoadResult, RunContext
from tierline.folders import temporary_folder, generate_unique_name
from tierline.frames import create_local_df, materialize
from tierline.functions.columns import total
from tierline.functions.paths import base_name
from tierline.functions.times import instant
from tierline.ledger.store import Run
from tierline.operators.conform import align, to_string_schema
from tierline.operators.inference import infer_schema
from tierline.operators.layers import add_lineage
from tierline.plans.bronze import BronzeTable
from tierline.schemas import LINEAGE_COLUMNS
from tierline.sinks.archive import CONFLICT, move_to_archive
from tierline.sinks.tables import PartitionedTable, Warehouse
from tierline.sources.blocks import blocks_from_folder
from tierline.sources.landing import MISSING, OK, Landing, validate_paths
from tierline.sources.records import parse_csv_records, parse_json_records, cast_records

_DELIVERY_KEY = ["file_path", "delivery"]


def describe_files(
    blocks: DataFrame, target_table: str, context: RunContext
) -> DataFrame:
    """Return a log entry with the size and record count of each readable file, without parsing records."""
    readable_blocks = blocks.filter(col("file_status") == OK)
    return _build_log_entries(
        readable_blocks, target_table, context, record_count=total(array_size("lines"))
    )


@dataclass(frozen=True)
class FileLoad:
    """The target tables for one file feed, and the ``schema`` its records must match.

    A delivery is identified by file path, size and timestamp, so new content at an existing path is a new delivery.
    Deliveries already logged as loaded are only archived, so an interrupted load can be resumed by rerunning it.
    """

    schema: StructType | None
    bronze: BronzeTable
    quarantine: PartitionedTable
    log: PartitionedTable

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        target: tuple[str | None, ...],
        schema: StructType | None,
        keys: Sequence[str] = (),
    ) -> FileLoad:
        """Create a load for the bronze table ``target`` and its ``<table>_quarantine`` and ``<table>_files`` tables."""
        *namespace, table_name = target
        bronze, *auxiliary_tables = (
            warehouse.partitioned_table(*namespace, table_name + suffix)
            for suffix in ("", "_quarantine", "_files")
        )
        return cls(schema, BronzeTable(bronze, keys), *auxiliary_tables)

    def append_files(
        self, manifest: DataFrame, landing: Landing, run: Run, file_type: str = "csv"
    ) -> LoadResult:
        """Append line-delimited ``json`` or ``csv`` files. CSV files ending in ``.zip`` are decompressed.

        ``manifest`` has one row per ``file_path``, with ``source_system`` and ``src_delimiter``. Missing,
        empty or unreadable files are logged as errors and do not block the other files.
        """

        def parse_and_store(files: DataFrame, load_name: str) -> LoadResult:
            if file_type == "json":
                records = parse_json_records(
                    blocks_from_folder(files, landing.root, headed=False), self.schema
                )
            else:
                is_zipped = col("file_path").endswith(".zip")
                zipped_blocks = blocks_from_folder(
                    files.filter(is_zipped), landing.root, zipped=True
                )
                plain_blocks = blocks_from_folder(
                    files.filter(~is_zipped), landing.root
                )
                records = parse_csv_records(
                    plain_blocks.unionByName(zipped_blocks), self.schema
                )
            return self.store(records, load_name, run.context, run)

        expected_files = manifest.select("file_path", "source_system", "src_delimiter")
        return self._take_in(
            validate_paths(expected_files, landing.root, dated=True),
            landing,
            run,
            parse_and_store,
        )

    def load_file(
        self,
        path: str,
        landing: Landing,
        run: Run,
        read_texts: Callable[[], DataFrame],
        write: Callable[[DataFrame], LoadResult],
        source_system: str | None = None,
    ) -> LoadResult:
        """Load a single-file source and pass its valid rows to ``write``.

        Raises before modifying bronze if the file is missing, is empty, lacks the schema's columns, or
        contains only invalid records. If there is no schema, the types are inferred.
        """

        def parse_and_store(files: DataFrame, load_name: str) -> LoadResult:
            file_info, raw_df = files.first(), read_texts()
            schema = self.schema or infer_schema(raw_df)
            metadata = {
                "file_path": path,
                "delivery": file_info.delivery,
                "source_system": source_system,
                "file_status": OK,
            }
            records = cast_records(
                align(raw_df, to_string_schema(schema)), schema
            ).withColumns(
                {"file_size_bytes": lit(file_info.size_bytes).cast("bigint")}
                | {name: lit(value).cast("string") for name, value in metadata.items()}
            )

            def validate_and_write(
                valid_df: DataFrame, counts: dict[str, int]
            ) -> LoadResult:
                if counts["bad"] and not counts["good"]:
                    raise ValueError(f"All {counts['bad']} records of {path} are bad")
                return write(valid_df)

            return self.store(records, load_name, run.context, run, validate_and_write)

        expected_files = create_local_df(self.log.spark, [(path,)], "file_path string")
        return self._take_in(
            validate_paths(expected_files, landing.root, strict=True, dated=True),
            landing,
            run,
            parse_and_store,
        )

    def store(
        self,
        records: DataFrame,
        load_name: str,
        context: RunContext,
        run: Run,
        write: Callable[[DataFrame, dict[str, int]], LoadResult] | None = None,
    ) -> LoadResult:
        """Write valid records to bronze and invalid records to quarantine, and log their source files.

        Files are parsed once. The load reconciles if every record is written to one of the two tables. Reusing
        a ``load_name`` overwrites the previous attempt in all tables. Valid rows are appended by default; if
        ``write`` is provided, it receives them instead, along with the ``good`` and ``bad`` record counts.
        """
        spark = self.log.spark
        is_invalid = col("problem").isNotNull()
        is_valid = col("is_record") & ~is_invalid
        is_rejected = col("file_status") != OK
        with temporary_folder(spark, "records") as temp_dir:
            parsed_df, counts = materialize(
                records,
                temp_dir,
                good=count_if(is_valid),
                bad=count_if(is_invalid),
                refused=count_if(is_rejected),
            )
            lineage_df = add_lineage(
                parsed_df, context, col("source_system"), col("file_path")
            )
            valid_df = lineage_df.filter(is_valid).select("record.*", *LINEAGE_COLUMNS)
            invalid_df = lineage_df.filter(is_invalid).select(
                *LINEAGE_COLUMNS, "problem", "raw_record"
            )
            log_entries = _build_log_entries(
                parsed_df,
                self.bronze.table.short_name,
                context,
                record_count=count_if("is_record"),
                loaded_rows=count_if(is_valid),
                quarantined_rows=count_if(is_invalid),
                delivery=(
                    F.max("delivery")
                    if "delivery" in parsed_df.columns
                    else lit(None).cast("string")
                ),
                run_id=lit(context.run_id),
            )
            write_tasks = [
                lambda: (
                    write(valid_df, counts)
                    if write
                    else self.bronze.append(valid_df, context, load_name)
                ),
                lambda: self.quarantine.put(invalid_df.hint("rebalance"), load_name),
                lambda: self.log.stage(log_entries, load_name),
            ]
            bronze_result, quarantine_result, staged_log = parallel_map(
                spark, lambda task: task(), write_tasks, workers=len(write_tasks)
            )
        if not (
            bronze_result.succeeded
            and staged_log.result.succeeded
            and quarantine_result.records_written == counts["bad"]
        ):
            return LoadResult(counts["good"], bronze_result.records_written, FAILED)
        if counts["refused"]:
            _log_file_errors(
                run,
                staged_log.read().filter(col("status") != SUCCESS),
                "File %s was refused: %s",
                "status",
            )
        if counts["bad"]:
            files_with_errors = staged_log.read().filter("quarantined_rows > 0")
            _log_file_errors(
                run,
                files_with_errors,
                "File %s had %d records quarantined",
                "quarantined_rows",
                "WARNING",
            )
        self.log.publish(staged_log)
        return bronze_result

    def _take_in(
        self,
        validated_files: DataFrame,
        landing: Landing,
        run: Run,
        store: Callable[[DataFrame, str], LoadResult],
    ) -> LoadResult:
        """Ingest deliveries that have not been loaded yet, then archive the processed files."""
        is_new = col("loaded").isNull()
        result = LoadResult(0, 0, SUCCESS)
        with temporary_folder(self.log.spark, "files") as temp_dir:
            files, counts = materialize(
                self._with_loaded(validated_files), temp_dir, new=count_if(is_new)
            )
            if counts["new"]:
                # The log is published last, so retries reuse this name and overwrite the previous attempt.
                result = store(
                    files.filter(is_new).drop("loaded"), f"after_{self.log.version()}"
                )
            if result.succeeded and counts["row_count"]:
                existing_files = self._with_loaded(files.drop("loaded")).filter(
                    col("verdict") != MISSING
                )
                _archive_files(existing_files, landing, run)
        return result

    def _with_loaded(self, files: DataFrame) -> DataFrame:
        if not self.log.exists():
            return files.withColumn("loaded", lit(None).cast("boolean"))
        loaded_files = (
            self.log.read()
            .filter(col("status") == SUCCESS)
            .select(*_DELIVERY_KEY, lit(True).alias("loaded"))
        )
        return files.join(loaded_files, _DELIVERY_KEY, "left")


def _archive_files(files: DataFrame, landing: Landing, run: Run) -> None:
    """Move loaded and rejected files to their respective folders, using a unique subfolder to avoid name collisions."""
    base_dir = (
        when(col("loaded"), lit(landing.archive))
        .otherwise(lit(landing.refused))
        .cast("string")
    )
    target_dir = concat(
        base_dir,
        lit(f"/{generate_unique_name(f'{run.context.instant:%Y%m%d_%H%M%S}')}"),
    )
    with temporary_folder(files.sparkSession, "archive") as temp_dir:
        move_results = move_to_archive(
            files.filter(base_dir.isNotNull()),
            landing.root,
            target_dir,
            keep_folders=True,
            within=temp_dir,
        )
        if not (conflicts := move_results.filter(col("status") == CONFLICT)).isEmpty():
            _log_file_errors(
                run, conflicts, "File %s could not be moved to %s", "archive_path"
            )


def _log_file_errors(
    run: Run, files: DataFrame, template: str, detail_col: str, level: str = "ERROR"
) -> None:
    run.log_errors(
        files.select(
            format_string(template, "file_path", detail_col).alias("error_message")
        ),
        level,
    )


def _build_log_entries(
    rows: DataFrame, target_table: str, context: RunContext, **aggregates: Column
) -> DataFrame:
    file_stats = rows.groupBy(
        "file_path", "source_system", "file_size_bytes", "file_status"
    ).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return file_stats.select(
        instant(context.instant).alias("load_timestamp"),
        regexp_replace(
            base_name(col("file_path")), r"\.(csv|csv\.zip|json)\z", ""
        ).alias("source_table"),
        lit(target_table).alias("target_table"),
        "source_system",
        lit(SNAPSHOT).alias("load_type"),
        "file_path",
        "file_size_bytes",
        when(col("file_status") == OK, SUCCESS)
        .otherwise(col("file_status"))
        .alias("status"),
        *aggregates,
    )
