"""Iterative graph traversal to any depth, with support for cycles.

Each iteration is materialized to shared scratch storage, which keeps query plans small and survives
executor loss. The same write collects the convergence metrics. Only the last two iterations are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tierline.folders import rotate_scratch_folders
from tierline.frames import materialize
from tierline.operators.skew import salted_join

_PATHS_PER_EDGE = 16


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` between all reachable pairs of distinct nodes, given edges ``(source, target)``.

    A shortest path longer than the current depth has a prefix of exactly that length, so only this
    frontier is extended, using known paths of up to ``stride`` hops. The stride doubles while the path
    count is low, so long chains converge quickly. It stops growing in a dense graph, where long strides
    would generate many duplicate pairs.
    """
    hops = col("hops")
    not_self_loop = col("source") != col("target")
    direct_paths = (
        edges.select("source", "target")
        .filter(not_self_loop)
        .distinct()
        .withColumn("hops", lit(1))
    )
    depth = stride = 1
    scratch_folders = rotate_scratch_folders(edges.sparkSession, "paths")
    paths, metrics = materialize(
        direct_paths, next(scratch_folders), at_reach=count("*")
    )
    sparse_threshold = metrics["row_count"] * _PATHS_PER_EDGE
    while metrics["at_reach"]:
        if metrics["row_count"] <= sparse_threshold:
            stride = depth
        frontier = paths.filter(hops == depth).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.filter(hops <= stride).withColumnRenamed("source", "via")
        joined = salted_join(frontier, suffixes, "via", metrics["row_count"])
        extended = joined.select("source", "target", (hops + depth).alias("hops"))
        paths_by_pair = paths.unionByName(extended.filter(not_self_loop)).groupBy(
            "source", "target"
        )
        depth += stride
        shortest = paths_by_pair.agg(F.min(hops).alias("hops"))
        paths, metrics = materialize(
            shortest, next(scratch_folders), at_reach=count_if(hops == depth)
        )
    return paths


def find_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Return each node's terminal node (``end``) and distance (``hops``), given one ``successor`` per ``node``.

    Both are null if the chain leads into a cycle. Uses pointer jumping, so a chain of n edges takes
    about log2(n) iterations. Once an iteration completes no new paths, all remaining paths lead
    into a cycle.
    """
    paths = successors.select(
        "node",
        col("successor").alias("end"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    scratch_folders = rotate_scratch_folders(successors.sparkSession, "walks")
    paths, metrics = materialize(paths, next(scratch_folders), unfinished=count("*"))
    previous_unfinished = None
    while metrics["unfinished"] not in (0, previous_unfinished):
        previous_unfinished = metrics["unfinished"]
        suffixes = paths.select(
            col("node").alias("end"), struct("end", "hops", "ended").alias("next")
        )
        extended = salted_join(
            paths.filter(~col("ended")), suffixes, "end", metrics["row_count"], "left"
        ).select(
            "node",
            coalesce("next.end", "end").alias("end"),
            (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        paths, metrics = materialize(
            paths.filter("ended").unionByName(extended),
            next(scratch_folders),
            unfinished=count_if(~col("ended")),
        )
    return paths.select(
        "node", *[when(col("ended"), col(name)).alias(name) for name in ("end", "hops")]
    )


def topological_levels(steps: DataFrame) -> DataFrame:
    """Return the in-degree (``feeders``) and topological level (``wave``) of each ``(step, reads, writes)``.

    A step depends on the steps that write its input, and runs one level after the last of them. The
    level is null for steps in or downstream of a cycle. Dependencies are resolved per object, which
    avoids a many-to-many join between an object's writers and readers.
    """
    writer_counts = steps.groupBy(col("writes").alias("reads")).agg(
        count("*").cast("int").alias("feeders")
    )
    with_in_degree = steps.join(writer_counts, "reads", "left").fillna({"feeders": 0})
    is_waiting = col("wave").isNull()
    level, previous_waiting = 0, None
    scratch_folders = rotate_scratch_folders(steps.sparkSession, "waves")
    initial_levels = with_in_degree.withColumn("wave", when(col("feeders") == 0, level))
    levels, metrics = materialize(
        initial_levels, next(scratch_folders), waiting=count_if(is_waiting)
    )
    while metrics["waiting"] not in (0, previous_waiting):
        level = level + 1
        previous_waiting = metrics["waiting"]
        pending_outputs = levels.filter(is_waiting).select(
            col("writes").alias("reads"), lit(True).alias("_held")
        )
        joined = levels.join(pending_outputs.distinct(), "reads", "left")
        updated = joined.withColumn(
            "wave", coalesce("wave", when(col("_held").isNull(), level))
        )
        levels, metrics = materialize(
            updated.drop("_held"), next(scratch_folders), waiting=count_if(is_waiting)
        )
    return levels.select("step", "feeders", "wave")
