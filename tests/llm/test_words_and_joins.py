"""Test the shared operator utilities: word splitting, binary packing, salted joins and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_rows_equal
from tests.llm.corpus import get_shingles, words_of
from tierline.folders import Folder
from tierline.frames import create_local_df
from tierline.llm import components, joins
from tierline.llm.batches import chunks, pack, unpack
from tierline.llm.words import Words, compute_shingle_sets

TEXTS = st.lists(st.text("aAbÄ \n\t\x0b\x1c\u00a0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_repeated_bigrams_match_per_text_reference(texts):
    words = Words.of(pa.array(["a skipped text", *texts], pa.string())[1:])
    assert words.vocabulary.take(words.ids).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    for tokens, repeated_count in zip(
        map(words_of, texts), words.totals(words.repeated(2)), strict=True
    ):
        bigram_counts = Counter(zip(tokens, tokens[1:]))
        starts = [
            start
            for start, bigram in enumerate(zip(tokens, tokens[1:]))
            if bigram_counts[bigram] > 1
        ]
        assert repeated_count == len(
            {start + offset for start in starts for offset in (0, 1)}
        )


@given(TEXTS)
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hash_sets = [
        set(hashes) for hashes in compute_shingle_sets(pa.array(texts, pa.string()))
    ]
    shingle_sets = [get_shingles(text) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_chunks_include_each_value_once_without_splitting():
    values = pa.array(["abc", None, "", "x" * 50, "de", "fgh", "ijkl", "m"])
    actual = [values[chunk].to_pylist() for chunk in chunks(values, 5)]
    assert actual == [["abc", None, "", "x" * 50], ["de"], ["fgh", "ijkl"], ["m"]]


def test_unpack_handles_sliced_arrays_and_rejects_invalid_lengths():
    packed = pack(np.arange(6, dtype="<u4"), np.array([0, 2, 2, 6]))
    values, offsets = unpack(packed[1:], "<u4")
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
    with pytest.raises(ValueError, match="4 bytes"):
        unpack(pa.array([b"abc"]), "<u4")


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 30)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(9_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS key")
    summary_df = (
        df.groupBy("key")
        .agg(F.min("id").alias("first"), F.count("*").alias("members"))
        .filter("key <> 5")
    )
    joined_df = joins.GroupSummary.store(summary_df, ["key"]).attach(df, ["id"], "left")
    assert_rows_equal(
        joined_df, df.join(summary_df.drop("members"), "key", "left").collect()
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("first")).collect()
    )
    assert max(count for _, count in partition_counts) < 2_000


def test_connected_components_of_path_star_and_random_graphs_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(130)
    ]
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    result_df = components.connected_components(
        create_local_df(spark, edges, components.EDGES_SCHEMA),
        Folder(spark, str(tmp_path)),
    )
    assert_rows_equal(
        result_df,
        [(node, min_id) for node, min_id in component_ids.items() if min_id != node],
    )
