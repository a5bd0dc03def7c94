"""Compare timeline and interval operators with brute-force results on random data with ties, nulls and a hot key."""

import random
from collections import defaultdict

from tests.helpers import assert_rows_equal, at, get_physical_plan
from tierline.frames import create_local_df
from tierline.functions.times import OPEN_END
from tierline.operators import history, timeline
from tierline.operators.intervals import count_overlaps, interval_join, merge_intervals
from tierline.operators.merges import versions_from_updates
from tierline.operators.timeline import (
    Timelines,
    as_of_join,
    earlier,
    aggregate_following,
)

INTERVALS_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz, value int"


def random_points(seed, count=300):
    rng = random.Random(seed)
    keys = ["busy"] * 12 + [None] * 6 + list("abcdefghijklmnopqr")
    return [
        (rng.choice(keys), at(rng.randrange(60) / 4), rng.choice([None, 1, 2, 3]))
        for _ in range(count)
    ]


def random_intervals(seed):
    rng = random.Random(seed)
    durations = [
        at(hours) - at(0) for hours in (-1, 0, 0.1, 0.1, 0.25, 0.25, 0.3, 1.1, 6.2)
    ]
    return [
        (
            key,
            start,
            OPEN_END if rng.random() < 0.02 else start + rng.choice(durations),
            value,
        )
        for key, start, value in random_points(seed, 200)
    ]


def nulls_first_key(value):
    return (value is not None, value or 0)


def test_running_aggregates_use_strictly_preceding_or_following_rows(
    spark, either_plan
):
    points = [
        (*point, value)
        for point, value in {(k, t): v for k, t, v in random_points(1)}.items()
    ]
    expected = []
    for key, time, value in points:
        preceding = [v for k, t, v in points if k == key and t < time and v is not None]
        following = [v for k, t, v in points if k == key and t > time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    df = create_local_df(spark, points, "key string, time timestamp_ntz, value int")
    aggregates = {
        "a": earlier("sum", "value"),
        "b": earlier("max", "value"),
        "c": aggregate_following("min", "value"),
    }
    assert_rows_equal(
        Timelines.of(df, ["key"], "time").with_running(df, "time", **aggregates),
        expected,
    )


def test_only_hot_keys_are_split_and_subsecond_slices_are_balanced(spark):
    row_count = 6 * timeline.HOT_KEY_ROWS
    time_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id / 1000000) AS time"
    )
    uniform_df, skewed_df = (
        spark.range(row_count).selectExpr(f"{key_expr} AS key", time_expr)
        for key_expr in ("id", f"IF(id < {row_count}/3, 0, id)")
    )
    assert Timelines.of(uniform_df, ["key"], "time").is_hot is None

    timelines = Timelines.of(skewed_df, ["key"], "time")
    assert_rows_equal(
        skewed_df.filter(timelines.is_hot).select("key").distinct(), [(0,)]
    )
    max_slice_rows = (
        skewed_df.groupBy("key", timelines.slice_number("time"))
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    assert max_slice_rows < row_count / 30
    assert "hashpartitioning(_lead" in get_physical_plan(
        timelines.with_running(
            skewed_df, "time", next=aggregate_following("min", "time")
        )
    )


def test_as_of_join_returns_latest_match(spark, either_plan):
    lookup_rows = random_points(2, 150)
    facts = [(key, time) for key, time, _ in random_points(3)] + [
        ("busy", None),
        ("a", None),
        ("unseen", at(5)),
    ]
    expected = []
    for key, time in facts:
        candidates = [
            (t, nulls_first_key(v), v)
            for k, t, v in lookup_rows
            if key and time and k == key and t <= time
        ]
        expected.append(
            (
                key,
                time,
                max(candidates, key=lambda row: row[:2])[2] if candidates else None,
            )
        )
    facts_df = create_local_df(spark, facts, "key string, time timestamp_ntz")
    lookup_df = create_local_df(
        spark, lookup_rows, "key string, time timestamp_ntz, value int"
    )
    assert_rows_equal(
        as_of_join(facts_df, lookup_df, ["key"], "time", "value"), expected
    )


def test_as_of_join_matches_int_and_bigint_keys(spark, either_plan):
    facts_df = create_local_df(spark, [(1, at(1))] * 40, "key int, time timestamp_ntz")
    lookup_df = create_local_df(
        spark, [(1, at(0), 7)], "key bigint, time timestamp_ntz, value int"
    )
    assert_rows_equal(
        as_of_join(facts_df, lookup_df, ["key"], "time", "value"), [(1, at(1), 7)] * 40
    )


def test_interval_join_matches_latest_containing_interval(spark, either_plan):
    intervals = random_intervals(4)
    rng = random.Random(5)
    facts = [
        (key, at(rng.randrange(500) / 20)) for key, _, _ in random_points(6, 600)
    ] + [("busy", None)]
    expected = []
    for key, time in facts:
        candidates = [
            (s, v)
            for k, s, e, v in intervals
            if key and time and k == key and s <= time < e
        ]
        expected.append(
            (
                key,
                time,
                *max(
                    candidates,
                    key=lambda c: (c[0], nulls_first_key(c[1])),
                    default=(None, None),
                ),
            )
        )
    facts_df = create_local_df(spark, facts, "key string, time timestamp_ntz")
    intervals_df = create_local_df(spark, intervals, INTERVALS_SCHEMA)
    joined_df = interval_join(
        facts_df,
        intervals_df,
        ["key"],
        at="time",
        start="start",
        end="end",
        value="value",
    )
    assert_rows_equal(joined_df, expected)
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_merges_adjacent_intervals_and_preserves_gaps(spark, either_plan):
    intervals = [
        interval
        for interval in random_intervals(7)
        if interval[2] - interval[1] < at(1) - at(0)
    ]
    islands = defaultdict(list)
    for key, start, end, _ in sorted(
        (interval for interval in intervals if interval[1] < interval[2]),
        key=lambda interval: interval[1],
    ):
        if islands[key] and start <= islands[key][-1][1]:
            island_start, island_end, count = islands[key].pop()
            islands[key].append((island_start, max(island_end, end), count + 1))
        else:
            islands[key].append((start, end, 1))
    merged_df = merge_intervals(
        create_local_df(spark, intervals, INTERVALS_SCHEMA), ["key"], "start", "end"
    )
    assert_rows_equal(
        merged_df,
        [
            (key, *island)
            for key, key_islands in islands.items()
            for island in key_islands
        ],
    )


def count_overlapping_intervals(interval, intervals):
    return (
        sum(
            other[0] == interval[0]
            and max(other[1], interval[1]) < min(other[2], interval[2])
            for other in intervals
        )
        - 1
    )


def test_count_overlaps_matches_brute_force(spark, either_plan):
    intervals = random_intervals(8)
    counts_df = count_overlaps(
        create_local_df(spark, intervals, INTERVALS_SCHEMA),
        ["key"],
        "start",
        "end",
        "others",
    )
    assert_rows_equal(
        counts_df,
        [
            (*interval, count_overlapping_intervals(interval, intervals))
            for interval in intervals
            if interval[1] < interval[2]
        ],
    )


def test_integrity_check_counts_overlapping_and_empty_versions(spark, either_plan):
    intervals = random_intervals(9)
    versions_df = create_local_df(spark, intervals, INTERVALS_SCHEMA).selectExpr(
        "key",
        "start AS sv_start_stp",
        "end AS sv_end_stp",
        "'N' AS sv_delt_flg",
        "'N' AS sv_curr_vrsn_flg",
    )
    expected = []
    for key in {interval[0] for interval in intervals}:
        key_rows = [interval for interval in intervals if interval[0] == key]
        empty_count = sum(row[1] >= row[2] for row in key_rows)
        overlap_count = sum(
            count_overlapping_intervals(row, key_rows) > 0 for row in key_rows
        )
        violation_counts = (
            empty_count,
            overlap_count,
            sum(row[2] == OPEN_END for row in key_rows),
        )
        expected += (
            [(key, len(key_rows), 0, *violation_counts)]
            if any(violation_counts)
            else []
        )
    assert_rows_equal(history.find_invalid_history_keys(versions_df, ["key"]), expected)


def test_versions_are_created_only_when_payload_changes(spark, either_plan):
    updates = [(*point, seq) for seq, point in enumerate(random_points(10))]
    expected = []
    for key in {update[0] for update in updates}:
        deduplicated = sorted(
            {
                time: (time, value, seq) for k, time, value, seq in updates if k == key
            }.values()
        )
        changes = [
            curr
            for prev, curr in zip([None, *deduplicated], deduplicated)
            if not prev or prev[1] != curr[1]
        ]
        for change, end in zip(
            changes, [next_change[0] for next_change in changes[1:]] + [OPEN_END]
        ):
            expected.append(
                (key, *change, change[0], end, "N", "Y" if end == OPEN_END else "N")
            )
    updates_df = create_local_df(
        spark, updates * 2, "key string, time timestamp_ntz, value int, number int"
    )
    assert_rows_equal(
        versions_from_updates(updates_df, ["key"], ["value"], "time", ["number"]),
        expected,
    )
