"""Run and profile the SQL queries stored in the mapping table."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierline.concurrency import parallel_map
from tierline.context import FAILED
from tierline.operators.profile import null_counts
from tierline.sinks.tables import Table, Warehouse

logger = logging.getLogger(__name__)

QUERY_PROFILE_SCHEMA = """
    mapping_id bigint, column_no int, column_name string, row_count bigint, null_count bigint, status string
"""
# Matches either text to skip (string literals and comments) or the catalog and schema of a three-part name.
_SKIPPED_OR_NAMESPACE = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/
        | (?<![\w.`]) `?(?P<catalog>\w+)`? \. `?(?P<schema>\w+)`? (?=\.(?P<table>\w+|`[^`]*`))""",
    re.VERBOSE | re.DOTALL,
)


def as_subquery(query: str) -> str:
    """Wrap a query in parentheses as a subquery, so that DDL and DML statements fail to parse."""
    return f"(\n{query.rstrip().rstrip(';')}\n)"


def run_query(
    spark: SparkSession, query: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a read-only Spark SQL query, which may reference ``warehouse`` tables by three-part name."""

    def resolve_namespace(match: re.Match) -> str:
        database = match["catalog"] and warehouse.database(
            match["catalog"], match["schema"]
        )
        return (
            database
            if database and spark.catalog.databaseExists(database)
            else match[0]
        )

    resolved_query = (
        _SKIPPED_OR_NAMESPACE.sub(resolve_namespace, query) if warehouse else query
    )
    return spark.sql(f"SELECT * FROM {as_subquery(resolved_query)}")


def find_referenced_tables(query: str, warehouse: Warehouse) -> list[Table]:
    """Map the three-part names in a query to ``warehouse`` tables, which may not exist."""
    matches = (
        match for match in _SKIPPED_OR_NAMESPACE.finditer(query) if match["catalog"]
    )
    return [
        warehouse.table(match["catalog"], match["schema"], match["table"].strip("`"))
        for match in matches
    ]


def profile_queries(
    spark: SparkSession, queries: Mapping[int, str], max_workers: int = 8
) -> list[dict]:
    """Run each query in full and return its row count and per-column null counts, without writing the result.

    Entries follow ``QUERY_PROFILE_SCHEMA``. A query that fails produces a single
    ``FAILED`` entry. Identical queries run only once.
    """

    def profile_query(query: str) -> list[dict]:
        try:
            return [
                row.asDict() | {"status": "OK"}
                for row in null_counts(run_query(spark, query)).collect()
            ]
        except Exception as error:
            logger.info("A stored query cannot be evaluated: %s", error)
            return [{"column_no": 0, "status": FAILED}]

    unique_queries = list(dict.fromkeys(queries.values()))
    profiles = dict(
        zip(
            unique_queries,
            parallel_map(spark, profile_query, unique_queries, max_workers),
        )
    )
    return [
        entry | {"mapping_id": mapping_id}
        for mapping_id, query in queries.items()
        for entry in profiles[query]
    ]
