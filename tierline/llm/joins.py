"""Join helpers that handle key skew and broadcast only tables with a known, bounded row count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierline.folders import Folder
from tierline.frames import Materialized, materialize

MAX_BROADCAST_IDS = 1_000_000
BROADCAST_GROUPS = 50_000
LEAST_ROWS_PER_SALT = 200


def broadcast_if_small(ids: Materialized) -> DataFrame:
    """Broadcast a narrow materialized table of up to ``MAX_BROADCAST_IDS`` rows; larger ones are left to shuffle."""
    return (
        broadcast(ids.rows)
        if ids.metrics["row_count"] <= MAX_BROADCAST_IDS
        else ids.rows
    )


def sample_ids(rows: DataFrame, count: int) -> DataFrame:
    """Sample and broadcast the ``count`` narrow rows with the lowest doc_id hash, independent of partitioning."""
    return broadcast(rows.orderBy(xxhash64("doc_id"), *rows.columns).limit(count))


@dataclass(frozen=True)
class GroupSummary:
    """A materialized aggregate with one row per key and that key's row count in the ``members`` column."""

    rows: DataFrame
    keys: list[str]
    metrics: dict[str, Any]

    @classmethod
    def store(
        cls,
        summary: DataFrame,
        keys: Sequence[str],
        within: Folder | None = None,
        **metrics: Column,
    ) -> GroupSummary:
        materialized = materialize(summary, within, members=F.sum("members"), **metrics)
        return cls(materialized.rows, list(keys), materialized.metrics)

    def __len__(self) -> int:
        return self.metrics["row_count"]

    def attach(
        self, rows: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the summary columns, except ``members``, onto ``rows``. Join keys must not be null.

        Small summaries are broadcast. Otherwise skewed keys are salted by hashing ``salt_columns``. The target
        rows per salt is at least ``1 / BROADCAST_GROUPS`` of all rows, which bounds the number of skewed keys.
        """
        if len(self) <= BROADCAST_GROUPS:
            return rows.join(broadcast(self.rows.drop("members")), self.keys, how)
        rows_per_salt = max(
            LEAST_ROWS_PER_SALT, self.metrics["members"] / BROADCAST_GROUPS
        )
        num_salts = ceil(col("members") / rows_per_salt)
        skewed_keys = broadcast(
            self.rows.filter(num_salts > 1).select(*self.keys, num_salts.alias("salts"))
        )
        salt = coalesce(pmod(xxhash64(*salt_columns), "salts"), lit(0))
        salted = rows.join(skewed_keys, self.keys, "left").withColumn("salt", salt)
        replicated = self.rows.withColumn(
            "salt", explode(sequence(lit(0), greatest(num_salts - 1, lit(0))))
        )
        return salted.join(replicated.drop("members"), [*self.keys, "salt"], how).drop(
            "salts", "salt"
        )
