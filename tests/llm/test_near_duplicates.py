"""Test the Hamming join and near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    get_shingles,
)
from tierline.folders import Folder
from tierline.frames import create_local_df
from tierline.llm import hamming, joins
from tierline.llm.hamming import HammingIndex
from tierline.llm.near_duplicates import NearDuplicateDetector


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@given(st.integers(1, 6), st.integers(3, 6), st.integers(0, 2), st.data())
@settings(deadline=None)
def test_at_least_one_probe_matches_within_max_distance(chunks, width, errors, data):
    index = HammingIndex(chunks, width, errors)
    mismatched_positions = set(
        data.draw(st.permutations(range(index.length)))[: index.max_distance]
    )
    assert any(mismatched_positions.isdisjoint(probe) for probe in index.probes)


def test_distances_at_similarity_threshold_are_binomial_and_within_max_distance():
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}_{i}" for i in range(start, start + 39))

    detector = NearDuplicateDetector()
    sketches = (
        detector.sketch(
            pa.array([make_text(pair_id, start) for pair_id in range(3_000)])
        )
        for start in (0, 5)
    )
    left, right = (
        np.array(sketch.field("signature").to_pylist()) for sketch in sketches
    )
    distances = (left != right).sum(axis=1)
    length = detector.index.length
    assert distances.mean() == pytest.approx(length / 4, rel=0.01)
    assert distances.var() == pytest.approx(length * 3 / 16, rel=0.1)
    assert distances.max() <= detector.index.max_distance


def test_hamming_join_components_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK_ROWS", 5)
    index = HammingIndex(chunks=2, width=6, errors=1)
    folder = Folder(spark, str(tmp_path))
    symbols = np.random.default_rng(0).choice(
        4, (300, index.length), p=[0.5, 0.2, 0.2, 0.1]
    )
    close_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if (symbols[a] != symbols[b]).sum() <= index.max_distance
    }
    signatures_df = create_local_df(
        spark,
        list(enumerate(symbols.tolist())),
        "doc_id long, signature array<smallint>",
    )
    entries_df = index.shared_buckets(signatures_df, folder).selectExpr(
        "*", "doc_id AS side"
    )
    edges = {
        tuple(sorted(edge))
        for edge in index.close_links(entries_df, signatures_df, folder).collect()
    }
    assert len(close_pairs) > 50 and edges <= close_pairs
    assert reference_connected_components(
        range(300), edges
    ) == reference_connected_components(range(300), close_pairs)


def test_clusters_match_brute_force_with_forced_splitting_and_salting(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "BLOCK_ROWS", 16)
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 400)
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_SALT", 1)
    base_text = prose(1, 200)
    shared_passage = prose(2, 80)
    numbered_words = [f"w{n}" for n in range(12)]
    edit_chain = [prose(3, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, 1 + seed % 8, seed) for seed in range(60)),
        *[base_text] * 30,
        base_text.upper().replace(" ", "\n\t"),
        *edit_chain[1::2] + edit_chain[::2],
        *(f"{shared_passage} {prose(seed, 5 + seed % 40)}" for seed in range(100, 150)),
        *(" ".join(numbered_words[:length]) for length in (12, 10, 8)),
        prose(4, 30_000),
        prose(4, 30_000) + " more",
        prose(4, 30_000)[:90_000] + prose(5, 15_000),
    ]
    shingle_sets = [get_shingles(text) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    components_df = NearDuplicateDetector().components(documents(session, texts))
    assert_rows_equal(
        components_df,
        [
            (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
            for doc_id, min_id in expected.items()
        ],
    )


def test_documents_sharing_only_a_passage_are_not_compared_in_hot_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "BLOCK_ROWS", 10)
    texts = [f"{prose(0, 120)} {prose(seed, 80)}" for seed in range(1, 300)]
    original_close_links = HammingIndex.close_links
    compared_ids = set()

    def spy_close_links(index, entries, *args):
        compared_ids.update(row.doc_id for row in entries.filter("crowded").collect())
        return original_close_links(index, entries, *args)

    monkeypatch.setattr(HammingIndex, "close_links", spy_close_links)
    components_df = NearDuplicateDetector().components(
        documents(spark, [*texts, replace_random_words(texts[7], 3, 0)])
    )
    assert_rows_equal(
        components_df.filter("NOT kept").select("doc_id", "component_id"), [(299, 7)]
    )
    assert compared_ids == {7, 299}


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1)
    rows = [
        (9, text),
        (-4, replace_random_words(text, 1, 0)),
        (None, text),
        (5, prose(2)),
        (5, prose(2)),
        (6, None),
        (7, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (-4,): 1,
        (None,): 1,
        (5,): 1,
        (6,): 1,
        (7,): 1,
    }


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="bits"):
        NearDuplicateDetector(bits=17)
    with pytest.raises(ValueError, match="errors"):
        HammingIndex(width=2, errors=2)
