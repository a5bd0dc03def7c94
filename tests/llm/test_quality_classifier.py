"""Test the attention classifier's gradient, held-out accuracy and attention weights."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tierline.frames import create_local_df
from tierline.llm.learning import Weights
from tierline.llm.quality_classifier import ForwardPass, PassageBags, QualityClassifier

LABELS_SCHEMA = "doc_id long, label int"


def make_corrupted_document(seed):
    """Generate a ten-passage document in which only the passage at index ``seed % 10`` is corrupted."""
    words = prose(seed, 640).split()
    start = seed % 10 * 64
    corrupt_word = [
        lambda word: word + "$$",
        lambda word: word.upper() + "!!",
        lambda word: "again",
    ][seed % 3]
    words[start : start + 64] = map(corrupt_word, words[start : start + 64])
    return " ".join(words)


def test_gradient_matches_finite_differences():
    initial = QualityClassifier(width=4).initial_weights()
    weights = Weights(
        initial.shapes, np.random.default_rng(0).normal(0, 0.4, len(initial.flat))
    )
    bags = PassageBags.of(pa.array([make_corrupted_document(1), "", prose(2, 70)]), 64)
    labels = np.array([0, 1, 1])

    def loss(delta):
        scores = ForwardPass(Weights(weights.shapes, weights.flat + delta), bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights.flat))
    ]
    assert ForwardPass(weights, bags).gradient(labels).flat == pytest.approx(
        expected, abs=1e-7
    )


def test_learns_to_locate_corrupted_passage_from_document_labels(spark):
    def make_corpus(seeds):
        return documents(
            spark,
            [
                (
                    seed,
                    make_corrupted_document(seed) if seed % 7 < 2 else prose(seed, 640),
                )
                for seed in seeds
            ],
        )

    label_rows = [(seed, int(seed % 7 >= 2)) for seed in range(200)]
    labels_df = create_local_df(
        spark,
        [*label_rows, label_rows[0], (3, None), (None, 0), (9_999, 0)],
        LABELS_SCHEMA,
    )
    model = QualityClassifier().fit(make_corpus(range(200)), labels_df)
    for seed, (score, attention) in (
        make_corpus(range(500, 600)).select("doc_id", model.assess("text")).collect()
    ):
        assert (score >= 0.5) == (seed % 7 >= 2) and sum(attention) == pytest.approx(1)
        assert score >= 0.5 or np.argmax(attention) == seed % 10
    edge_case_scores = (
        documents(spark, [*EDGE_CASE_TEXTS, prose(1, 100_000)])
        .select(model.assess("text").score)
        .collect()
    )
    assert (
        all(0 <= score <= 1 for (score,) in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [prose(seed, 128) for seed in range(40)] + [prose(40, 9_000), None]
    )
    labels_df = create_local_df(
        spark, [(seed, seed % 2) for seed in range(42)], LABELS_SCHEMA
    )
    assert len(QualityClassifier(max_documents=9).sample(docs, labels_df)[1]) == 9
    baseline, repartitioned = (
        QualityClassifier(max_passages=20).sample(df, labels_df)[0]
        for df in (docs, docs.repartition(5))
    )
    assert 18 < len(baseline.features) <= 20 and np.array_equal(
        baseline.features, repartitioned.features
    )


def test_keeps_all_rows_when_there_are_no_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2)
    assert (
        QualityClassifier()
        .fit(docs, create_local_df(spark, [], LABELS_SCHEMA))
        .keep(docs)
        .collect()
        == docs.collect()
    )
