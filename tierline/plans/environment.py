"""An environment's control tables and their setup from the mapping and job metadata sheets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum, auto

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_user,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructType

from tierline import schemas
from tierline.context import Layer, LoadResult
from tierline.functions.columns import exclude_names
from tierline.functions.text import ENVIRONMENTS, rewrite_environment
from tierline.ledger.store import Ledger
from tierline.operators.conform import conform
from tierline.operators.layers import layer_schema
from tierline.plans.gold import GoldControl, gold_table_names
from tierline.sinks.tables import PartitionedTable, Table, Warehouse
from tierline.sources.quoted import read_sheet

# Values for the medallion_layer tag, and the mapping columns that contain an environment name.
LAYER_CODES = {Layer.BRONZE: "bz", Layer.SILVER: "sv", Layer.GOLD: "gd"}
ENVIRONMENT_COLUMNS = ("source_catalog", "target_catalog", "transformation_code")

CONTROL_TABLES = {
    "mappings": "config.table_mtdt",
    "jobs": "config.job_mtdt",
    "gold_control": "config.gold_control_tbl",
    "run_events": "events.job_run_events",
    "runs": "events.job_run_stats",
    "loads": "events.object_run_stats",
    "errors": "events.error_log",
}


class SetupStep(StrEnum):
    """Setup steps that can be enabled individually."""

    RUN_LEDGER = auto()
    LOAD_LEDGER = auto()
    ERROR_LOG = auto()
    BRONZE_TABLES = auto()
    SILVER_TABLES = auto()
    GOLD_TABLES = auto()
    BRONZE_TAGS = auto()
    SILVER_TAGS = auto()
    GOLD_TAGS = auto()
    GOLD_CONTROL = auto()


@dataclass(frozen=True)
class LayerTable:
    """A table to provision, defined by its layer, name, business columns and classification tags.

    If ``from_files`` is set, the table also includes the lineage columns.
    """

    layer: Layer
    catalog: str | None
    schema: str | None
    name: str
    columns: StructType = field(default_factory=StructType)
    tags: Mapping[str, str] = field(default_factory=dict)
    from_files: bool = False

    def within(self, warehouse: Warehouse) -> PartitionedTable:
        return warehouse.partitioned_table(self.catalog, self.schema, self.name)

    def create(self, warehouse: Warehouse) -> PartitionedTable:
        """Create an empty table with its layer's audit columns, unless it already exists."""
        source_schema = StructType(
            [*self.columns, *(schemas.LINEAGE_SCHEMA if self.from_files else ())]
        )
        return self.within(warehouse).create(layer_schema(source_schema, self.layer))

    def tag(self, warehouse: Warehouse) -> None:
        self.within(warehouse).set_tags(
            {"medallion_layer": LAYER_CODES[self.layer], **self.tags}
        )


def promote_mappings(
    sheet: DataFrame, environment: str, known_environments: Sequence[str] = ENVIRONMENTS
) -> DataFrame:
    """Convert the mapping sheet to the typed mapping table for ``environment``.

    Rows are renumbered from 1, ordered by their original IDs and then by their position in the sheet.
    If the ``created_by`` column is missing, it defaults to the current user.
    """
    defaults = {"id": lit(None), "created_by": current_user()}
    filled_df = sheet.withColumns(
        {name: defaults[name] for name in exclude_names(defaults, sheet.columns)}
    )
    typed_df = conform(filled_df, schemas.MAPPINGS_SCHEMA).withColumn(
        "_line", monotonically_increasing_id()
    )
    # An unpartitioned window is fine here: the input is a hand-edited sheet in a non-splittable file.
    renumbered_cols = {
        "id": row_number()
        .over(Window.orderBy(asc_nulls_last("id"), "_line"))
        .cast("bigint")
    }
    rewritten_cols = {
        name: rewrite_environment(col(name), environment, known_environments)
        for name in ENVIRONMENT_COLUMNS
    }
    return typed_df.withColumns(renumbered_cols | rewritten_cols).drop("_line")


class Environment:
    """The control tables and ledger for one environment.

    Tables default to the ``<name>_operations`` catalog. ``control_tables`` overrides the table name for any
    role in ``CONTROL_TABLES``, as ``schema.table`` or ``catalog.schema.table``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        control_tables: Mapping[str, str] | None = None,
    ):
        table_names = CONTROL_TABLES | dict(control_tables or {})
        if unknown_roles := table_names.keys() - CONTROL_TABLES.keys():
            raise ValueError(
                f"Unknown control tables {sorted(unknown_roles)}; choose from {list(CONTROL_TABLES)}"
            )

        def resolve_table(role: str) -> Table:
            if table_names[role].count(".") not in (1, 2):
                raise ValueError(
                    f"Not the name of a table in a schema: {table_names[role]!r}"
                )
            return warehouse.table(
                *f"{name}_operations.{table_names[role]}".split(".")[-3:]
            )

        self.warehouse = warehouse
        self.name = name
        self.mappings = resolve_table("mappings")
        self.jobs = resolve_table("jobs")
        self.gold_control = GoldControl(resolve_table("gold_control"))
        self.ledger = Ledger(
            resolve_table("run_events"),
            resolve_table("runs"),
            resolve_table("loads"),
            resolve_table("errors"),
        )

    def load_mapping_sheet(self, path: str) -> LoadResult:
        """Overwrite the mapping table with the sheet at ``path``, rewritten to reference this environment."""
        return self.mappings.replace(
            promote_mappings(read_sheet(self.warehouse.spark, path), self.name)
        )

    def load_job_sheet(self, path: str) -> LoadResult:
        """Overwrite the job table with the sheet at ``path``. Extra columns are dropped."""
        return self.jobs.replace(
            conform(read_sheet(self.warehouse.spark, path), schemas.JOBS_SCHEMA)
        )

    def set_up(
        self,
        mapping_sheet: str | None = None,
        job_sheet: str | None = None,
        layer_tables: Sequence[LayerTable] = (),
        steps: Collection[SetupStep] = frozenset(SetupStep),
        *,
        reset: bool = False,
    ) -> None:
        """Load any provided sheets and run the selected ``steps``.

        Safe to rerun: the ledger, gold control and layer tables keep their rows. With ``reset``,
        the ledger and gold control tables selected by ``steps`` are truncated.
        """
        if mapping_sheet:
            self.load_mapping_sheet(mapping_sheet)
        if job_sheet:
            self.load_job_sheet(job_sheet)
        state_tables = {
            SetupStep.RUN_LEDGER: (self.ledger.run_events, schemas.RUNS_SCHEMA),
            SetupStep.LOAD_LEDGER: (self.ledger.load_table, schemas.LOADS_SCHEMA),
            SetupStep.ERROR_LOG: (self.ledger.error_table, schemas.ERRORS_SCHEMA),
            SetupStep.GOLD_CONTROL: (self.gold_control.table, schemas.GOLD_CONTROL),
        }
        for step, (table, schema) in state_tables.items():
            if step in steps and reset:
                table.reset(schema)
            elif step in steps:
                table.create(schema)
        if SetupStep.RUN_LEDGER in steps:
            self.ledger.create_run_view()
        for layer_table in layer_tables:
            if SetupStep(f"{layer_table.layer}_tables") in steps:
                layer_table.create(self.warehouse)
            if SetupStep(f"{layer_table.layer}_tags") in steps:
                layer_table.tag(self.warehouse)
        if SetupStep.GOLD_CONTROL in steps and self.mappings.exists():
            self.gold_control.seed(gold_table_names(self.mappings.read()))

    def control_tables(self) -> dict[str, DataFrame]:
        """Return the current contents of the six control tables, keyed by name."""
        return {
            "table_mtdt": self.mappings.create(schemas.MAPPINGS_SCHEMA).read(),
            "job_mtdt": self.jobs.create(schemas.JOBS_SCHEMA).read(),
            "job_run_stats": self.ledger.runs(),
            "object_run_stats": self.ledger.loads(),
            "error_log": self.ledger.errors(),
            "gold_control_tbl": self.gold_control.read(),
        }
