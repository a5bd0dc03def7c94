"""Connected components of a document graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tierline.folders import Folder
from tierline.frames import materialize
from tierline.llm.joins import GroupSummary
from tierline.tasks import Batches

EDGES_SCHEMA = "doc_id long, other_id long"
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame, within: Folder) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's minimum id) for every node except that minimum.

    Each iteration contracts the edges in each partition to star graphs, then relinks every edge towards
    smaller ids, which halves path lengths. Intermediate results are materialized under ``within``.
    """
    edges, metrics = materialize(edges, within)
    while True:
        partitioned_edges = edges.distinct().coalesce(
            metrics["row_count"] // LINKS_PER_TASK + 1
        )
        star_edges, metrics = materialize(
            partitioned_edges.mapInArrow(_contract_to_stars, EDGES_SCHEMA), within
        )
        unconverged = GroupSummary.store(
            _find_unconverged_nodes(star_edges), ["end"], within
        )
        if not unconverged:
            return star_edges.withColumnRenamed("other_id", "component_id")
        edges = _relink_to_min_neighbour(star_edges, unconverged)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbour and more than one edge, along with their minimum neighbour."""
    endpoints = edges.select(
        col("doc_id").alias("end"), col("other_id").alias("smaller")
    ).unionByName(edges.select(col("other_id").alias("end")), allowMissingColumns=True)
    summary = endpoints.groupBy("end").agg(
        F.min("smaller").alias("smallest"), count("*").alias("members")
    )
    return summary.filter(col("smallest").isNotNull() & (col("members") > 1))


def _relink_to_min_neighbour(edges: DataFrame, unconverged: GroupSummary) -> DataFrame:
    """Link each node to its grandparent and move its other edges to its parent (its minimum neighbour)."""
    for endpoint in ("doc_id", "other_id"):
        edges = unconverged.attach(
            edges.withColumn("end", col(endpoint)), ["doc_id", "other_id"], "left"
        )
        edges = edges.withColumn(
            f"below_{endpoint}", coalesce("smallest", endpoint)
        ).drop("smallest")
    source_id = when(col("below_doc_id") == col("other_id"), col("doc_id")).otherwise(
        col("below_doc_id")
    )
    return edges.select(
        source_id.alias("doc_id"), col("below_other_id").alias("other_id")
    )


def _contract_to_stars(batches: Batches) -> Batches:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= 2 * LINKS_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum id of its component within the given edges."""
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(ids))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    is_non_root = ids[root] != ids
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "other_id": ids[root[is_non_root]]}
    )
