"""Jobs that create, tag and register the tables in the supply schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.context import Layer
from tierline.frames import collect_control_rows, create_local_df
from tierline.functions.text import isin_ignore_case
from tierline.plans.environment import LAYER_CODES, LayerTable
from tierline.plans.gold import gold_table_names
from tierline.supply.model import RAW_SOURCES, read_table
from tierline.supply.workspace import SCHEMA, Workspace

CLASSIFICATION = {
    "data_classification": "Internal",
    "regulated_classification": "Internal",
}


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table per source and layer, and return the column definitions from the catalog."""
    workspace = Workspace(spark)
    column_definitions = []
    for source in RAW_SOURCES:
        source_schema = read_table(spark, data_dir, source).schema
        for layer in LAYER_CODES:
            layer_table = LayerTable(
                layer, workspace.catalog(layer), SCHEMA, source, source_schema
            )
            table_schema = layer_table.create(workspace.warehouse).schema
            column_definitions += [
                (
                    source,
                    layer.value,
                    position,
                    field.name,
                    field.dataType.simpleString(),
                )
                for position, field in enumerate(table_schema, start=1)
            ]
    return create_local_df(
        spark,
        column_definitions,
        "source_table string, layer string, column_no int, column_name string, data_type string",
    )


def tag_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the schema's bronze and gold tables with layer and classification, and read the tags back."""
    workspace, tags = Workspace(spark), []
    target_filter = (col("target_schema") == SCHEMA) & isin_ignore_case(
        "flow_type", Layer.BRONZE, Layer.GOLD
    )
    targets = (
        read_table(spark, data_dir, "table_mtdt")
        .filter(target_filter)
        .select("flow_type", "target_table")
        .dropna()
    )
    for layer, name in sorted(
        {
            (Layer(flow_type), name.lower())
            for flow_type, name in collect_control_rows(targets)
        }
    ):
        layer_table = LayerTable(
            layer, workspace.catalog(layer), SCHEMA, name, tags=CLASSIFICATION
        )
        table = layer_table.create(workspace.warehouse)
        layer_table.tag(workspace.warehouse)
        tags += [(layer.value, name, *tag) for tag in table.tags().items()]
    return create_local_df(
        spark,
        tags,
        "layer string, target_table string, tag_name string, tag_value string",
    )


def seed_gold_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a full-load control row for each unregistered gold table, and return the gold control table."""
    control = Workspace(spark).environment.gold_control
    control.table.append(read_table(spark, data_dir, "gold_control_tbl"))
    control.seed(gold_table_names(read_table(spark, data_dir, "table_mtdt")))
    return control.read()
