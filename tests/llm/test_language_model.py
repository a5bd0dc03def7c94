"""Test the GRU against a token-by-token reference, and corpus scores against unigram counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words_of
from tierline.llm import joins, language_model
from tierline.llm.batches import sizes_to_offsets
from tierline.llm.gru import END, GRUNetwork, UnrolledGRU
from tierline.llm.language_model import RecurrentLanguageModel


@pytest.fixture
def network():
    initial_network = GRUNetwork.initial(
        np.array([5, 90, 40, 9, 4, 2, 1, 1]), embedding=3, hidden=4, classes=4
    )
    return initial_network.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(initial_network.weights.flat))
    )


def reference_log_likelihood(network, ids):
    weights = network.weights
    bounds = network.class_bounds
    state, total = np.zeros(4), 0.0
    for prev_token, token in zip([END, *ids], ids):
        input_proj = np.split(
            weights.from_input @ weights.embedding[prev_token] + weights.gate_bias, 3
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(bounds, token, "right") - 1
        class_scores, token_scores = (
            np.exp(layer @ [*state, 1])
            for layer in (weights.to_class, weights.to_token)
        )
        within_class_prob = (
            token_scores[token]
            / token_scores[bounds[class_id] : bounds[class_id + 1]].sum()
        )
        total += math.log(
            class_scores[class_id] / class_scores.sum() * within_class_prob
        )
    return total


def test_batched_windowed_log_likelihoods_match_reference(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 8, size), END]
        for size in (0, 3, 9_000, 0, 1, *rng.integers(40, size=100))
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences).astype("<u2"),
        sizes_to_offsets(list(map(len, sequences))),
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, ids) for ids in sequences], rel=1e-6
    )


def test_window_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(8, size=(6, 3))
    targets = rng.integers(8, size=(6, 3))
    state = rng.normal(size=(4, 3))
    assert (inputs == END).any()

    def loss(delta):
        perturbed = network.with_weights(network.weights.flat + delta)
        return -UnrolledGRU(perturbed, inputs, state).log_probabilities(targets).mean()

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights.flat))
    ]
    assert UnrolledGRU(network, inputs, state).gradient(targets).flat == pytest.approx(
        expected, abs=1e-7
    )


def test_counts_and_base_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 30)
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 200)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[1:],
                *map(prose, range(20)),
                prose(20, 20_000),
            ]
        )
    )
    rows += [rows[-2], (None, "Nameless words"), (300, "never seen")]
    tokenized_docs = [[*words_of(text, lower=True), ""] for _, text in rows]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in tokens
    )
    total = counts.total()

    def compute_expected_stats(tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(base_score, 4),
        )

    scores_df = RecurrentLanguageModel(modelled_words=10, phases=1).score(
        documents(spark, rows), col("doc_id") % 3 == 0
    )
    rounded_df = scores_df.withColumn("base_score", F.round("base_score", 4)).drop(
        "score"
    )
    assert_rows_equal(
        rounded_df,
        [
            (row[0], held_out, *compute_expected_stats(tokens))
            for row, held_out, tokens in zip(rows, held_out_mask, tokenized_docs)
        ],
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_shard_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_SHARDS_PER_SUM", 2)
    words = prose(0, 40).split()
    texts = [" ".join(words * (5 + i % 5)) for i in range(300)] + [
        " ".join(words),
        " ".join(sorted(words)),
    ]
    model = RecurrentLanguageModel(phases=2, shard_tokens=15_000)
    docs = documents(spark, texts)
    held_out = col("doc_id") >= 300
    baseline_df, repartitioned_df = (
        model.score(df, held_out).filter("held_out")
        for df in (docs, docs.repartition(5))
    )
    in_order, reordered = sorted(baseline_df.collect())
    assert in_order.base_score == pytest.approx(reordered.base_score)
    assert reordered.score < in_order.base_score < 3 * in_order.score
    assert [row.score for row in sorted(repartitioned_df.collect())] == pytest.approx(
        [in_order.score, reordered.score], rel=1e-5
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    model = RecurrentLanguageModel(phases=1)
    scores_df = model.score(documents(spark, ["a b", None]), lit(True))
    assert_rows_equal(
        scores_df,
        [
            (0, True, 3, 0, 0, 0.0, math.log10(1 / 8)),
            (1, True, 1, 0, 0, 0.0, math.log10(1 / 2)),
        ],
    )
    assert model.score(documents(spark, []), lit(False)).isEmpty()
