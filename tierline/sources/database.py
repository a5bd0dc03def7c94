"""Parallel JDBC reads from relational source databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tierline.functions.columns import resolve_column_names
from tierline.sources.stored_sql import as_subquery

_PARTITIONABLE_TYPES = (IntegralType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``options`` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def at(
        cls, subprotocol: str, host: str, port: int, name: str, **options: str
    ) -> Database:
        """Create connection settings for ``jdbc:subprotocol://host:port/name``."""
        return cls(f"jdbc:{subprotocol}://{host}:{port}/{name}", options)

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        schema: str | None = None,
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read every row of a table exactly once. See ``read_query`` for ``split_by``."""
        return self.read_query(spark, table_query(table, schema), split_by)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        split_by: Sequence[str] = (),
        changed_since: tuple[str, datetime] | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read the result.

        ``changed_since`` is a column name and a watermark; only rows at or after the watermark are
        fetched. The read is range-partitioned on the first integer, date or timestamp column,
        preferring those in ``split_by``, using the min and max of the matching rows. The outer ranges
        are unbounded and the first one includes nulls, so no row is lost.
        """
        relation = f"{as_subquery(query)} stored"
        df = self._reader(spark, relation).load()
        if changed_since:
            watermark_col, watermark = changed_since
            quoted_col = self._quote(spark, *resolve_column_names(df, [watermark_col]))
            relation = f"(SELECT * FROM {relation} WHERE {quoted_col} >= {_jdbc_literal(watermark)}) changed"
        candidate_cols = (*resolve_column_names(df, split_by), *df.columns)
        partitionable_cols = [
            name
            for name in candidate_cols
            if isinstance(df.schema[name].dataType, _PARTITIONABLE_TYPES)
        ]
        predicates = (
            self._ranges(spark, relation, partitionable_cols[0])
            if partitionable_cols
            else None
        )
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._options()
        )

    def _ranges(
        self, spark: SparkSession, relation: str, partition_col: str
    ) -> list[str] | None:
        quoted_col = self._quote(spark, partition_col)
        num_partitions = self.max_connections
        bounds_query = f"(SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {relation}) bounds"
        [(min_value, max_value)] = self._reader(spark, bounds_query).load().collect()
        if min_value is None or num_partitions < 2:
            return None
        boundaries = list(
            map(
                _jdbc_literal,
                sorted(
                    {
                        min_value + (max_value - min_value) * i // num_partitions
                        for i in range(1, num_partitions)
                    }
                ),
            )
        )
        inner_predicates = (
            f"{quoted_col} >= {low} AND {quoted_col} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{quoted_col} < {boundaries[0]} OR {quoted_col} IS NULL",
            *inner_predicates,
            f"{quoted_col} >= {boundaries[-1]}",
        ]

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self._options(), url=self.url, dbtable=relation
        )

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}

    def _quote(self, spark: SparkSession, name: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)


def table_query(table: str, schema: str | None = None) -> str:
    """Build a ``SELECT *`` query for a table, optionally schema-qualified."""
    return f"SELECT * FROM {schema}.{table}" if schema else f"SELECT * FROM {table}"


def _jdbc_literal(value: int | date | datetime) -> str:
    """Format a value as a portable SQL literal, using JDBC escape syntax for dates and timestamps."""
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return str(value)
