"""Tests for graph traversal operators, checked against reference results on small graphs."""

import random
from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal
from tierline.frames import create_local_df
from tierline.operators import skew
from tierline.operators.graphs import (
    find_terminal_nodes,
    topological_levels,
    shortest_path_lengths,
)


def test_shortest_path_lengths_match_breadth_first_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(35)] + [
        (n, n + 1) for n in range(24, 45)
    ]
    expected = []
    for origin in range(46):
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(origin, node, hops) for node in frontier]
    assert_rows_equal(
        shortest_path_lengths(
            create_local_df(
                spark, [*edges, (None, 1), (2, 2)], "source int, target int"
            )
        ),
        expected,
    )


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(spark):
    successors = {n: n + 1 for n in range(70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
        105: 3,
    }
    expected = (
        [(n, 70, 70 - n) for n in range(70)]
        + [(105, 70, 68)]
        + [(n, None, None) for n in range(100, 105)]
    )
    assert_rows_equal(
        find_terminal_nodes(
            create_local_df(spark, successors.items(), "node int, successor int")
        ),
        expected,
    )


def test_topological_levels_place_steps_after_all_upstream_steps(spark):
    steps_and_results = [
        (1, "source", "a", 0, 0),
        (2, None, "b", 0, 0),
        (3, "a", "b", 1, 1),
        (4, "b", None, 2, 2),
        (5, "x", "y", 1, None),
        (6, "y", "x", 2, None),
        (7, "y", "z", 2, None),
        (8, "a", "y", 1, 1),
        (9, "own", "own", 1, None),
    ]
    steps_df = create_local_df(
        spark,
        [row[:3] for row in steps_and_results],
        "step int, reads string, writes string",
    )
    assert_rows_equal(
        topological_levels(steps_df), [(row[0], *row[3:]) for row in steps_and_results]
    )


def test_empty_graph_returns_no_rows(spark):
    assert_rows_equal(
        shortest_path_lengths(create_local_df(spark, [], "source int, target int")), []
    )
    assert_rows_equal(
        find_terminal_nodes(create_local_df(spark, [], "node int, successor int")), []
    )
    assert_rows_equal(
        topological_levels(
            create_local_df(spark, [], "step int, reads int, writes int")
        ),
        [],
    )


def test_only_latest_iteration_checkpoints_are_retained(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("walks_*"))
    assert (
        find_terminal_nodes(
            spark.range(20).selectExpr("id AS node", "id + 1 AS successor")
        ).count()
        == 20
    )
    assert len(set(checkpoint_dir.glob("walks_*")) - existing_checkpoints) == 2


@pytest.mark.parametrize(
    ("how", "right_key"), [("inner", "IF(id < 30, id % 2, id)"), ("left", "2 * id")]
)
def test_salted_join_matches_plain_join_with_skew_on_either_side(
    spark, monkeypatch, how, right_key
):
    monkeypatch.setattr(skew, "LEAST_ROWS_PER_SALT", 4)
    left_df = spark.range(60).selectExpr(
        "CASE WHEN id < 20 THEN 0 WHEN id > 29 THEN id % 50 END AS key", "id AS a"
    )
    right_df = spark.range(60).selectExpr(f"{right_key} AS key", "id AS b")
    assert_rows_equal(
        skew.salted_join(left_df, right_df, "key", 60, how),
        left_df.join(right_df, "key", how).collect(),
    )
