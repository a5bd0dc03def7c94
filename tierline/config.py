"""Environment configuration loaded from a JSON file. See the README for the format."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierline.context import Layer
from tierline.plans.environment import Environment, LayerTable
from tierline.plans.jobs import JobRunner
from tierline.plans.keyed import ROWS_PER_RANGE
from tierline.sinks.layouts import Delimited, FixedWidth, JsonEvents
from tierline.sinks.tables import Warehouse
from tierline.sources.database import Database
from tierline.sources.reader import SourceReader, Storage
from tierline.sources.stored_sql import run_query

Section = Mapping[str, Any]


@dataclass(frozen=True)
class Config:
    """Top-level settings from the config file. Unknown keys raise an error to catch typos."""

    environment: str
    warehouse: str
    export_root: str | None = None
    workers: int = 1
    rows_per_range: int = ROWS_PER_RANGE
    ledger_watermarks: bool = False
    announced_files: str | None = None
    spark: Mapping[str, str] = field(default_factory=dict)
    connections: Mapping[str, Section] = field(default_factory=dict)
    source_types: Mapping[str, str] = field(default_factory=dict)
    layouts: Mapping[str, Section] = field(default_factory=dict)
    layer_tables: Sequence[Section] = ()
    database_prefix: str = ""

    @classmethod
    def load(cls, path: str) -> Config:
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def open_environment(
        self, spark: SparkSession, connection: str | None = None
    ) -> Environment:
        """Return the environment, using the default control tables unless ``connection`` overrides them."""
        if connection and connection not in self.connections:
            raise ValueError(f"No connection is named {connection!r}")
        control_tables = (
            self.connections[connection].get("control_tables") if connection else None
        )
        return Environment(
            Warehouse(spark, self.warehouse, self.database_prefix),
            self.environment,
            control_tables,
        )

    def job_runner(
        self, spark: SparkSession, connection: str | None = None
    ) -> JobRunner:
        environment = self.open_environment(spark, connection)
        connections = {
            key: _build(section, _CONNECTION_BUILDERS)
            for key, section in self.connections.items()
        }
        return JobRunner(
            environment,
            SourceReader(spark, environment.warehouse, connections, self.source_types),
            self.export_root,
            {
                usecase.lower(): _build(section, _LAYOUTS)
                for usecase, section in self.layouts.items()
            },
            self.workers,
            self.rows_per_range,
            self.ledger_watermarks,
            (
                run_query(spark, self.announced_files, environment.warehouse)
                if self.announced_files
                else None
            ),
        )

    def listed_tables(self) -> list[LayerTable]:
        return [
            LayerTable(
                **{
                    **table,
                    "layer": Layer(table["layer"]),
                    "columns": StructType.fromDDL(table["columns"]),
                }
            )
            for table in self.layer_tables
        ]


def _database(
    options: Section | None = None,
    options_from_env: Section | None = None,
    **settings: Any,
) -> Database:
    """Build a database source.

    ``options_from_env`` maps option names to environment variables, keeping secrets out of the config file.
    """
    secrets = {
        option: os.environ[env_var]
        for option, env_var in (options_from_env or {}).items()
    }
    return Database(options={**(options or {}), **secrets}, **settings)


def _storage(schemas: Section | None = None, **settings: Any) -> Storage:
    return Storage(
        schemas={
            table: StructType.fromDDL(ddl) for table, ddl in (schemas or {}).items()
        },
        **settings,
    )


_CONNECTION_BUILDERS = {
    "database": _database,
    "storage": _storage,
    "tables": lambda: None,
}
_LAYOUTS = {
    "delimited": Delimited,
    "fixed_width": FixedWidth,
    "json_events": JsonEvents,
}


def _build(section: Section, builders: Mapping[str, Any]) -> Any:
    settings = {
        name: value for name, value in section.items() if name != "control_tables"
    }
    type_name = settings.pop("type", None)
    if type_name not in builders:
        raise ValueError(f"Unknown type {type_name!r}; choose from {list(builders)}")
    return builders[type_name](**settings)
