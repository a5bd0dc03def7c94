"""Test scaled fingerprints against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, get_shingles
from tierline.frames import create_local_df
from tierline.llm.fingerprints import (
    ScaledSketch,
    fingerprint_to_hex,
    containment,
    merge,
    estimate_jaccard,
)


def compare_fingerprints(spark, sketch, pairs):
    a, b = col("a"), col("b")
    df = create_local_df(spark, pairs, "a string, b string").coalesce(1)
    df = df.select(sketch.of(a).alias("a"), sketch.of(b).alias("b"))
    result_columns = {
        "inside": containment(a, b),
        "alike": estimate_jaccard(a, b),
        "merged": merge(a, b),
        "hex": fingerprint_to_hex(a),
    }
    return df.withColumns(result_columns).collect()


def test_estimates_are_exact_at_scale_one(spark):
    pairs = [
        (a, b)
        for a in [*EDGE_CASE_TEXTS, prose(1, 44)]
        for b in (None, "ONE", prose(1, 99))
    ]
    for (a, b), row in zip(
        pairs, compare_fingerprints(spark, ScaledSketch(1), pairs), strict=True
    ):
        a, b = get_shingles(a), get_shingles(b)
        assert row.inside == (len(a & b) / len(a) if a else float(not b))
        assert row.alike == (len(a & b) / len(a | b) if a | b else 1)
        assert row.merged == sorted({*row.a, *row.b}) and row.hex == "".join(
            f"{value:016x}" for value in row.a
        )


def test_containment_detects_passage_at_end_of_long_document(spark):
    passage = prose(1, 1_000)
    long_text = prose(2, 100_000)
    pairs = [
        (passage, f"{long_text} {passage}"),
        (f"{passage} {prose(3, 1_000)}", f"{long_text} {passage}"),
        (passage, long_text),
    ]
    full_overlap, half_overlap, no_overlap = compare_fingerprints(
        spark, ScaledSketch(8), pairs
    )
    assert (full_overlap.inside, half_overlap.inside, no_overlap.inside) == (
        1,
        pytest.approx(0.5, abs=0.1),
        0,
    )
    assert full_overlap.alike < 0.02 and len(no_overlap.b) == pytest.approx(
        100_000 / 8, rel=0.05
    )


def test_downsampled_fingerprint_matches_direct_computation(spark):
    coarse_sketch = ScaledSketch(16)
    df = documents(spark, [prose(1, 2_000)]).select(
        coarse_sketch.coarsen(ScaledSketch(2).of("text")), coarse_sketch.of("text")
    )
    downsampled, direct = df.first()
    assert downsampled == direct != []


def test_containment_in_merged_corpus_fingerprint(spark):
    sketch = ScaledSketch(4)
    halves = [prose(1, 500), prose(2, 500)]
    corpus_fingerprint = sketch.of_corpus(documents(spark, [*halves, *halves, None]))
    query_df = documents(
        spark,
        [
            (1, " ".join(halves)),
            (2, prose(3)),
            (3, None),
            (None, halves[0]),
            (None, halves[0]),
        ],
    )
    actual = {
        row.doc_id: row.containment
        for row in sketch.contained_in(query_df, corpus_fingerprint).collect()
    }
    assert actual == {1: pytest.approx(1, abs=0.02), 2: 0, 3: None, None: 1}
    assert sketch.contained_in(documents(spark, []), corpus_fingerprint).isEmpty()
