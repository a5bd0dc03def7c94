"""A multi-index Hamming join over signatures of b-bit symbols (based on Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, lit, xxhash64

from tierline.folders import Folder
from tierline.frames import materialize, repartition_across_cores
from tierline.llm.joins import GroupSummary
from tierline.llm.tiles import Test, find_spanning_edges

BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class HammingIndex:
    """Splits signatures into ``chunks`` of ``width`` symbols and probes each, allowing ``errors`` mismatches.

    The Hamming distance is the number of positions where two signatures differ. If every chunk had more
    than ``errors`` mismatches, the distance would exceed ``max_distance``. Any two signatures within that
    distance are therefore guaranteed to share a bucket.
    """

    chunks: int = 32
    width: int = 5
    errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.errors < self.width:
            raise ValueError(
                "An index needs a chunk, and fewer errors than a chunk has symbols"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def probes(self) -> list[tuple[int, ...]]:
        """The positions that must match, for each chunk and each combination of allowed mismatches."""
        chunks = (
            range(start, start + self.width)
            for start in range(0, self.length, self.width)
        )
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, self.width - self.errors)
        ]

    def shared_buckets(self, signatures: DataFrame, within: Folder) -> DataFrame:
        """Return ``bucket``, ``doc_id``, the bucket's ``first_id`` and a ``crowded`` flag (over ``BLOCK_ROWS`` rows).

        Buckets with a single signature are excluded.
        """
        probes = expr(
            f"array({', '.join('array(' + ', '.join(map(str, probe)) + ')' for probe in self.probes)})"
        )
        positions = [col("places")[index] for index in range(self.width - self.errors)]
        bucket = xxhash64(
            *positions, *(get("signature", position) for position in positions)
        )
        entries = repartition_across_cores(
            signatures.select("doc_id", "signature"), "doc_id"
        ).withColumn("places", explode(probes))
        entries = entries.select(bucket.alias("bucket"), "doc_id")
        bucket_sizes = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("members")
        )
        bucket_sizes = bucket_sizes.filter(col("members") > 1).withColumn(
            "crowded", col("members") > BLOCK_ROWS
        )
        bucket_summary = GroupSummary.store(bucket_sizes, ["bucket"], within)
        return materialize(bucket_summary.attach(entries, ["doc_id"]), within).rows

    def close_links(
        self, entries: DataFrame, signatures: DataFrame, within: Folder
    ) -> DataFrame:
        """Return edges that connect all signature pairs within ``max_distance`` whose ``side`` values differ.

        ``entries`` is the output of ``shared_buckets`` plus a ``side`` per document, such as its current component.
        """
        members = entries.select(
            col("bucket").alias("group"),
            "side",
            "doc_id",
            lit(1 / BLOCK_ROWS).alias("load"),
        )
        contents = signatures.select("doc_id", col("signature").alias("content"))
        return find_spanning_edges(
            members,
            partial(contents.join, on="doc_id"),
            self._matrix,
            self._closeness,
            within,
        )

    def _matrix(self, signatures: pa.ListArray) -> np.ndarray:
        return signatures.flatten().to_numpy().reshape(-1, self.length)

    def _closeness(self, signatures: np.ndarray) -> Test:
        return (
            lambda query, candidates: (signatures[candidates] != signatures[query]).sum(
                axis=1
            )
            <= self.max_distance
        )
