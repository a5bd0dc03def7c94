"""A quality classifier that learns passage importance from document-level labels.

Uses attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018). A document is a bag of
passages. Each passage is encoded, the encodings are pooled with gated attention, and the result is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from tierline.folders import temporary_folder
from tierline.frames import materialize
from tierline.llm.batches import (
    chunked_udf,
    sizes_to_offsets,
    pack,
    positions_within_segments,
    make_struct_array,
    sanitize_text,
    unpack,
)
from tierline.llm.joins import sample_ids
from tierline.llm.learning import Adam, Weights, sigmoid
from tierline.llm.words import Words

# Character classes matched per word: lowercase and uppercase letters, digits, and five punctuation classes.
_WORD_FEATURE_PATTERNS = (
    r"\p{Ll}",
    r"\p{Lu}",
    r"\pN",
    r"\.$",
    "[,;:]",
    "[!?]",
    r"[\p{Ps}\p{Pe}\p{Pd}\"']",
    r"[\pS#*%&@/\\_]",
)
_LENGTH_BUCKET_BOUNDS = (1, 3, 7, 14)
NUM_FEATURES = len(_WORD_FEATURE_PATTERNS) + len(_LENGTH_BUCKET_BOUNDS) + 3


class PassageBags(NamedTuple):
    """Passage features and the offsets delimiting each document's bag. Every bag has at least one passage."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> PassageBags:
        """Split texts evenly into passages of at most ``passage_words``. A text with no words gets one empty passage."""
        words = Words.of(texts)
        bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
        doc_indices = words.owners
        positions = positions_within_segments(words.offsets)
        offsets = sizes_to_offsets(bag_sizes)
        passage_ids = (
            offsets[doc_indices]
            + positions * bag_sizes[doc_indices] // words.counts[doc_indices]
        )
        word_counts = np.bincount(passage_ids, minlength=offsets[-1])
        word_lengths = words.lengths()
        feature_masks = [
            *map(words.matching, _WORD_FEATURE_PATTERNS),
            *(word_lengths <= limit for limit in _LENGTH_BUCKET_BOUNDS),
            (words.ids == np.roll(words.ids, 1)) & (positions > 0),
            words.repeated(3),
        ]
        fractions = [
            np.bincount(passage_ids[mask], minlength=len(word_counts))
            / np.maximum(word_counts, 1)
            for mask in feature_masks
        ]
        return cls(
            np.stack([*fractions, word_counts / passage_words], axis=1, dtype="<f4"),
            offsets,
        )

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        bag_sizes = np.diff(self.offsets)[doc_indices]
        offsets = sizes_to_offsets(bag_sizes)
        return PassageBags(
            self.features[
                np.repeat(self.offsets[doc_indices], bag_sizes)
                + positions_within_segments(offsets)
            ],
            offsets,
        )


class ForwardPass:
    """A forward pass over a batch of bags that stores the activations needed for backpropagation."""

    def __init__(self, weights: Weights, bags: PassageBags):
        self.weights, starts = weights, bags.offsets[:-1]
        self.owners = np.repeat(np.arange(len(starts)), np.diff(bags.offsets))
        self.inputs = 4.0 * bags.features.astype(np.float64) - 2
        self.encoded = np.tanh(self.inputs @ weights.encoder.T + weights.encoder_bias)
        self.content = np.tanh(self.encoded @ weights.content.T)
        self.gate = sigmoid(self.encoded @ weights.gate.T)
        energy = (self.content * self.gate) @ weights.attention
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, starts)[self.owners])
        self.attention = exp_energy / np.add.reduceat(exp_energy, starts)[self.owners]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, starts)
        self.scores = sigmoid(self.pooled @ weights.output + weights.output_bias)

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        grads = self.weights.zeros()
        grad_logit = (self.scores - labels) / len(labels)
        grads.output[:], grads.output_bias[:] = (
            grad_logit @ self.pooled,
            grad_logit.sum(),
        )
        weighted_grad = self.attention * grad_logit[self.owners]
        grad_energy = weighted_grad * (
            (self.encoded - self.pooled[self.owners]) @ weights.output
        )
        grads.attention[:] = grad_energy @ (self.content * self.gate)
        gated_grad = np.outer(grad_energy, weights.attention) * self.gate
        grad_content = gated_grad * (1 - self.content**2)
        grad_gate = gated_grad * self.content * (1 - self.gate)
        grads.content[:], grads.gate[:] = (
            grad_content.T @ self.encoded,
            grad_gate.T @ self.encoded,
        )
        grad_encoded = (
            np.outer(weighted_grad, weights.output)
            + grad_content @ weights.content
            + grad_gate @ weights.gate
        )
        grad_encoded *= 1 - self.encoded**2
        grads.encoder[:], grads.encoder_bias[:] = (
            grad_encoded.T @ self.inputs,
            grad_encoded.sum(axis=0),
        )
        return grads


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    passage_words: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and the ``attention`` weights in passage order.

        Both depend only on the full text of the document. Null text is scored as an empty string.
        """
        return chunked_udf(self._assess, "score double, attention array<double>")(
            sanitize_text(text)
        )

    def keep(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns."""
        return documents.filter(self.assess("text").score >= min_score)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        bags = PassageBags.of(texts, self.passage_words)
        result = ForwardPass(self.weights, bags)
        return make_struct_array(
            score=result.scores,
            attention=pa.ListArray.from_arrays(bags.offsets, result.attention),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fits a ``QualityModel`` on a sample of whole documents, capped by ``max_documents`` and ``max_passages``."""

    max_documents: int = 20_000
    max_passages: int = 500_000
    passage_words: int = 64
    width: int = 16
    steps: int = 1_000
    batch_documents: int = 64
    rate: float = 0.02
    decay: float = 1e-3

    def fit(self, documents: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on ``documents`` joined to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

        Null labels and ids are dropped, and labels are averaged per id. With no labelled documents, every
        text scores 0.5. Training is deterministic regardless of input partitioning.
        """
        bags, targets = self.sample(documents, labels)
        weights = self.initial_weights()
        optimiser = Adam(weights)
        rng = np.random.default_rng(0)
        for step in range(self.steps if len(targets) else 0):
            batch = rng.integers(len(targets), size=self.batch_documents)
            gradient = ForwardPass(weights, bags.take(batch)).gradient(targets[batch])
            gradient.flat += self.decay * weights.flat
            optimiser.step(gradient, self.rate * (1 - step / self.steps))
        return QualityModel(weights, self.passage_words)

    def initial_weights(self) -> Weights:
        vector_shape = (self.width,)
        matrix_shape = (self.width, self.width)
        shapes = {
            "encoder": (self.width, NUM_FEATURES),
            "encoder_bias": vector_shape,
            "content": matrix_shape,
            "gate": matrix_shape,
        }
        return Weights.initial(
            shapes
            | {"attention": vector_shape, "output": vector_shape, "output_bias": (1,)}
        )

    def sample(
        self, documents: DataFrame, labels: DataFrame
    ) -> tuple[PassageBags, np.ndarray]:
        """Collect the training sample for ``fit`` as encoded documents and their labels."""
        mean_labels = (
            labels.groupBy("doc_id")
            .agg(avg(col("label").cast("double")).alias("label"))
            .dropna()
        )
        sampled_labels = sample_ids(
            mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi"),
            self.max_documents,
        )
        texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        encoded = texts.select(
            "doc_id",
            "label",
            chunked_udf(self._encode, "binary")(sanitize_text("text")).alias("bag"),
        )
        with temporary_folder(documents.sparkSession, "quality_sample") as scratch:
            encoded = materialize(encoded.distinct(), scratch).rows
            bag_sizes = encoded.groupBy("doc_id").agg(
                F.sum(length("bag") / (4 * NUM_FEATURES)).alias("passages")
            )
            # The unpartitioned window is bounded: one count per document, at most ``max_documents`` rows.
            running_total = F.sum("passages").over(Window.orderBy(xxhash64("doc_id")))
            bag_sizes = bag_sizes.filter(
                col("passages") <= self.max_passages
            ).withColumn("so_far", running_total)
            within_budget = broadcast(
                bag_sizes.filter(col("so_far") <= self.max_passages)
            )
            sample = encoded.join(within_budget, "doc_id", "left_semi").toArrow()
        sample = sample.sort_by([("doc_id", "ascending"), ("bag", "ascending")])
        features, offsets = unpack(sample["bag"].combine_chunks(), "<f4")
        return (
            PassageBags(features.reshape(-1, NUM_FEATURES), offsets // NUM_FEATURES),
            sample["label"].to_numpy(),
        )

    def _encode(self, texts: pa.Array) -> pa.BinaryArray:
        bags = PassageBags.of(texts, self.passage_words)
        return pack(bags.features.ravel(), bags.offsets * NUM_FEATURES)
