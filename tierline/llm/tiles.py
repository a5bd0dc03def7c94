"""Pairwise comparison within arbitrarily large groups, using bounded tiles instead of materialising all pairs.

Each member is a row of ``group``, ``side``, ``doc_id`` and ``load``, the fraction of a block that it occupies.
Only members on different sides need to be compared, so members of a group's largest side never probe for
matches. A huge group that is skewed almost entirely to one side therefore costs about as much as a scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tierline.folders import Folder
from tierline.frames import repartition_across_cores
from tierline.llm.components import EDGES_SCHEMA
from tierline.llm.joins import GroupSummary
from tierline.tasks import Batches

# Takes a probe row index and candidate row indices within a tile, and returns a boolean mask of matches.
Test = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "seeker_block", "block"]


def find_spanning_edges(
    members: DataFrame,
    add_content: Callable[[DataFrame], DataFrame],
    decode: Callable[[pa.Array], Sequence],
    make_matcher: Callable[[Sequence], Test],
    scratch: Folder,
) -> DataFrame:
    """Return matching pairs that give the same connected components as all cross-side matches in each group.

    ``add_content`` adds each document's ``content`` column. ``decode`` converts that column to one value per
    row, and ``make_matcher`` builds the match predicate for one tile's values. A tile emits fewer edges than it has rows.
    """
    tiled = add_content(_with_blocks(members, scratch)).select(
        "group", inline(_assign_tiles()), "side", "doc_id", "content"
    )

    def compare_tiles(batches: Batches) -> Batches:
        for table, bounds in _rebatch_by_tile(batches):
            values = decode(table["content"].combine_chunks())
            ids, sides, is_probe, is_candidate = (
                table[name].to_numpy() for name in ("doc_id", "side", "seeks", "sought")
            )
            pairs = [
                (tile.start + probe, tile.start + match)
                for tile in (slice(*tile_bounds) for tile_bounds in pairwise(bounds))
                for probe, match in _span(
                    sides[tile],
                    is_probe[tile],
                    is_candidate[tile],
                    make_matcher(values[tile]),
                )
            ]
            left, right = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"doc_id": ids[left], "other_id": ids[right]})

    return (
        repartition_across_cores(tiled, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
        .mapInArrow(compare_tiles, EDGES_SCHEMA)
    )


def _with_blocks(members: DataFrame, scratch: Folder) -> DataFrame:
    """Filter to members of groups with multiple sides, and attach each group's total and probe block counts."""
    side_stats = members.groupBy("group", "side").agg(
        count("*").alias("members"), F.sum("load").alias("load")
    )
    summary = side_stats.groupBy("group").agg(
        count("*").alias("sides"),
        F.sum("members").alias("members"),
        max_by("side", "load").alias("largest_side"),
        (floor(F.sum("load")) + 1).alias("blocks"),
        (floor(F.sum("load") - F.max("load")) + 1).alias("seeker_blocks"),
    )
    multi_side_groups = GroupSummary.store(
        summary.filter(col("sides") > 1).drop("sides"), ["group"], scratch
    )
    return multi_side_groups.attach(members.drop("load"), ["doc_id"])


def _assign_tiles() -> Column:
    """Return a member's tiles: those of its block as a candidate and, if it is a probe, those of its probe block."""
    is_probe_side = col("side") != col("largest_side")
    own_probe_block, own_block = (
        pmod(xxhash64("doc_id"), count_column)
        for count_column in ("seeker_blocks", "blocks")
    )

    def make_tile(probe_block: Column, block: Column) -> Column:
        is_probe = is_probe_side & (probe_block == own_probe_block)
        is_candidate = block == own_block
        return struct(
            probe_block.alias("seeker_block"),
            block.alias("block"),
            is_probe.alias("seeks"),
            is_candidate.alias("sought"),
        )

    candidate_tiles = transform(
        sequence(lit(0), col("seeker_blocks") - 1),
        lambda probe_block: make_tile(probe_block, own_block),
    )
    probe_tiles = transform(
        sequence(lit(0), col("blocks") - 1),
        lambda block: make_tile(own_probe_block, block),
    )
    return concat(
        candidate_tiles,
        F.filter(probe_tiles, lambda tile: is_probe_side & ~tile.sought),
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup sorted batches into tables of complete tiles, yielding each table with its tile boundary offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = np.stack([table[name].to_numpy() for name in _TILE_KEYS])
        bounds = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        if bounds[-1]:
            yield table[: bounds[-1]], bounds
        pending = table[bounds[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), [0, sum(map(len, pending))]


def _span(
    sides: np.ndarray, is_probe: np.ndarray, is_candidate: np.ndarray, matcher: Test
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches in one tile. Rows already in the same component are not compared."""
    components = np.arange(len(sides))
    for probe in np.flatnonzero(is_probe).tolist():
        candidates = np.flatnonzero(
            is_candidate & (sides != sides[probe]) & (components != components[probe])
        )
        if len(candidates) and len(matches := candidates[matcher(probe, candidates)]):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            component_map = np.arange(len(components))
            component_map[matched_components] = components[probe]
            components = component_map[components]
            yield from ((probe, match) for match in matches[first_indices].tolist())
