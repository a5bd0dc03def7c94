"""An isolated, empty warehouse for a single job, with a fixed clock for reproducible results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import SparkSession

from tierline.context import Layer, RunContext
from tierline.folders import new_scratch_folder
from tierline.ledger.store import Run
from tierline.mapping import TableMapping
from tierline.plans.bronze import BronzeTable
from tierline.plans.environment import LAYER_CODES, Environment
from tierline.plans.files import FileLoad
from tierline.plans.silver import SilverTable
from tierline.session import create_isolated_session
from tierline.sinks.tables import PartitionedTable, Warehouse
from tierline.supply.model import (
    ITEM_KEY,
    ITEM_ORDER,
    ITEM_PAYLOAD,
    LINE_KEY,
    LINE_ORDER,
    RECEIPT_SCHEMA,
    read_table,
)

FIXED_RUN_TIME = datetime(2025, 1, 1)
SCHEMA = "supply"


def run_context(
    run_id: str = "run_1", environment: str = "dev", clock: datetime = FIXED_RUN_TIME
) -> RunContext:
    return RunContext(
        run_id, environment, user="svc_loader", instant=clock, clock=lambda: clock
    )


class Workspace:
    """An environment in a new subdirectory of the shared scratch space, with unique database names."""

    def __init__(self, spark: SparkSession, environment: str = "dev"):
        self.spark = spark
        self.folder = new_scratch_folder(spark, SCHEMA)
        self.warehouse = Warehouse(
            spark, (self.folder / "tables").path, prefix=f"{self.folder.name}_"
        )
        self.environment = Environment(self.warehouse, environment)
        self.ledger = self.environment.ledger

    def run(self, layer: Layer, run_id: str = "run_1") -> AbstractContextManager[Run]:
        return self.ledger.run(
            run_context(run_id, self.environment.name), layer, f"{SCHEMA}_{layer}"
        )

    def catalog(self, layer: Layer) -> str:
        return f"{self.environment.name}_{LAYER_CODES.get(layer, 'out')}_main"

    def partitioned(self, layer: Layer, table_name: str) -> PartitionedTable:
        return self.warehouse.partitioned_table(self.catalog(layer), SCHEMA, table_name)

    def bronze(self, table_name: str, keys: Sequence[str] = ()) -> BronzeTable:
        return BronzeTable(self.partitioned(Layer.BRONZE, table_name), keys)

    def item_silver(self) -> SilverTable:
        return SilverTable(
            self.partitioned(Layer.SILVER, "sku_master"),
            ITEM_KEY,
            ITEM_ORDER,
            ITEM_PAYLOAD,
        )

    def line_silver(self, payload: Sequence[str] | None = None) -> SilverTable:
        return SilverTable(
            self.partitioned(Layer.SILVER, "po_line"), LINE_KEY, LINE_ORDER, payload
        )

    def gold(self, table_name: str) -> PartitionedTable:
        return self.partitioned(Layer.GOLD, table_name)

    def receipt_load(self) -> FileLoad:
        target = self.catalog(Layer.BRONZE), SCHEMA, "goods_receipt"
        return FileLoad.into(self.warehouse, target, RECEIPT_SCHEMA, ["receipt_id"])

    def item_mapping(
        self, mapping_id: int, source: Layer | None, target: Layer, **settings: str
    ) -> TableMapping:
        """Build an item master mapping between layers, or from the sku_master source table if `source` is None."""
        identifiers = {
            "source_catalog": source and self.catalog(source),
            "source_schema": source and SCHEMA,
            "source_table": "sku_master",
            "target_catalog": self.catalog(target),
            "target_schema": SCHEMA,
            "target_table": "sku_master",
        }
        defaults = {"source_type": "table", "primary_key": str(list(ITEM_KEY))}
        return TableMapping(
            mapping_id, job_id=mapping_id, **(identifiers | defaults | settings)
        )

    def source_session(self, data_dir: str, table_names: Iterable[str]) -> SparkSession:
        """Create an isolated session where stored SQL can resolve only the given tables by unqualified name."""
        session = create_isolated_session(self.spark)
        session.conf.set("spark.sql.runSQLOnFiles", "false")
        session.catalog.setCurrentDatabase(
            self.warehouse.create_database(None, "sources")
        )
        for table_name in table_names:
            read_table(session, data_dir, table_name).createTempView(table_name)
        return session
