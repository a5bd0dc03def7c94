"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), vectorised over token sequences.

A labelling splits a sequence into segments: single tokens labelled ``OUTSIDE``, and entities of bounded length.
Its score is the sum of the entities' feature weights and the transition weights between adjacent labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
_LOG_ZERO = -1e30


class Lattice(NamedTuple):
    """Concatenated token sequences and their candidate entity segments.

    Sequence ``c`` spans the positions strictly between ``bounds[c]`` and ``bounds[c + 1]``; boundary positions
    are separators. Candidate ``i`` is the ``lengths[i]`` tokens ending at ``lasts[i]``, with feature ids ``features[i]``.
    """

    bounds: np.ndarray
    lasts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return token positions grouped by time step: every sequence's first token, then its second, and so on."""
        sequence_lengths = np.diff(self.bounds) - 1
        start_bounds = self.bounds[:-1][np.argsort(-sequence_lengths)]
        active_counts = len(sequence_lengths) - np.cumsum(np.bincount(sequence_lengths))
        return [
            start_bounds[:num_active] + step + 1
            for step, num_active in enumerate(active_counts[:-1])
        ]


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A CRF with ``weights[feature, entity type]`` and ``transitions[label, next label]``. Type ``t`` is label ``t + 1``."""

    weights: np.ndarray
    transitions: np.ndarray
    longest: int

    @classmethod
    def blank(cls, num_features: int, num_types: int, max_length: int) -> SemiMarkovCRF:
        return cls(
            np.zeros((num_features, num_types), np.float32),
            np.zeros((num_types + 1, num_types + 1)),
            max_length,
        )

    def decode(self, lattice: Lattice) -> Iterator[tuple[int, int, int]]:
        """Viterbi-decode every sequence, yielding the first token, last token and type of each entity."""
        scores = self._scores(lattice)
        alpha_end, alpha_start = self._forward(lattice, scores, np.max)
        for start_bound, last in zip(
            lattice.bounds[:-1].tolist(), (lattice.bounds[1:] - 1).tolist()
        ):
            label = alpha_end[last].argmax()
            while last > start_bound:
                length = 1
                if label != OUTSIDE:
                    length += int(
                        (
                            alpha_start[self._before(last), label]
                            + scores[last, :, label]
                        ).argmax()
                    )
                    yield last - length + 1, last, int(label) - 1
                last -= length
                label = (alpha_end[last] + self.transitions[:, label]).argmax()

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per entity type, and the expected transition counts."""
        scores = self._scores(lattice)
        alpha_end, alpha_start = self._forward(lattice, scores, _logsumexp)
        sequence_ends = lattice.bounds[1:] - 1
        # Backward scores per token, conditioned on the label ending at it and on the label starting after it.
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.full_like(alpha_end, _LOG_ZERO)
        beta_end[sequence_ends] = -_logsumexp(alpha_end[sequence_ends], 1)[:, None]
        offsets = np.arange(self.longest)
        for positions in reversed(lattice.steps()):
            segment_ends = positions[:, None] + offsets
            beta_start[positions - 1] = _logsumexp(
                scores[segment_ends, offsets] + beta_end[segment_ends], 1
            )
            beta_end[positions - 1] = _logsumexp(
                self.transitions + beta_start[positions - 1, None], 2
            )
        segment_ends = lattice.lasts
        lengths = lattice.lengths
        segment_probs = np.exp(
            alpha_start[segment_ends - lengths]
            + scores[segment_ends, lengths - 1]
            + beta_end[segment_ends]
        )
        return segment_probs[:, 1:], np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None]
        ).sum(axis=0)

    def fit(
        self,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        epochs: int,
        learning_rate: float,
    ) -> None:
        """Maximise the log-likelihood with AdaGrad. Each batch pairs a lattice with its candidates' true labels."""
        weight_sq_grads = np.full_like(self.weights, 0.1)
        transition_sq_grads = np.full_like(self.transitions, 0.1)
        for lattice, labels in list(batches) * epochs:
            entity_probs, expected_transitions = self.marginals(lattice)
            residuals = (
                labels[:, None] == np.arange(1, len(self.transitions))
            ) - entity_probs
            feature_ids, inverse = np.unique(lattice.features, return_inverse=True)
            feature_residuals = np.repeat(
                residuals.T, lattice.features.shape[1], axis=1
            )
            grad = np.stack(
                [
                    np.bincount(inverse.ravel(), row, len(feature_ids))
                    for row in feature_residuals
                ],
                axis=1,
            )
            weight_sq_grads[feature_ids] += grad**2
            self.weights[feature_ids] += (
                learning_rate * grad / np.sqrt(weight_sq_grads[feature_ids])
            )
            grad = self._transitions_in(lattice, labels) - expected_transitions
            transition_sq_grads += grad**2
            self.transitions[:] += learning_rate * grad / np.sqrt(transition_sq_grads)

    def _transitions_in(self, lattice: Lattice, labels: np.ndarray) -> np.ndarray:
        token_labels = np.zeros(lattice.bounds[-1] + 1, int)
        is_segment_start = np.ones(lattice.bounds[-1] + 1, bool)
        is_segment_start[lattice.bounds] = False
        for entity in np.flatnonzero(labels):
            stop = lattice.lasts[entity] + 1
            start = stop - lattice.lengths[entity]
            token_labels[start:stop], is_segment_start[start + 1 : stop] = (
                labels[entity],
                False,
            )
        counts = np.zeros_like(self.transitions)
        np.add.at(
            counts,
            (
                np.roll(token_labels, 1)[is_segment_start],
                token_labels[is_segment_start],
            ),
            1,
        )
        return counts

    def _scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by ``[last token, length - 1, label]``."""
        shape = lattice.bounds[-1] + self.longest, self.longest, len(self.transitions)
        scores = np.full(shape, _LOG_ZERO, np.float32)
        scores[:, 0, OUTSIDE] = 0
        scores[lattice.bounds] = _LOG_ZERO
        scores[lattice.lasts, lattice.lengths - 1, 1:] = sum(
            self.weights[column] for column in lattice.features.T
        )
        return scores

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores per token and label, for segments ending at the token and segments starting after it."""
        alpha_end = np.full((len(scores), len(self.transitions)), _LOG_ZERO)
        alpha_start = alpha_end.copy()
        alpha_end[lattice.bounds, OUTSIDE], alpha_start[lattice.bounds] = (
            0,
            self.transitions[OUTSIDE],
        )
        for positions in lattice.steps():
            alpha_end[positions] = reduce_fn(
                alpha_start[self._before(positions[:, None])] + scores[positions], 1
            )
            alpha_start[positions] = reduce_fn(
                alpha_end[positions, :, None] + self.transitions, 1
            )
        return alpha_end, alpha_start

    def _before(self, last: np.ndarray | int) -> np.ndarray:
        """Return the position preceding a segment that ends at ``last``, for each segment length."""
        return np.maximum(last - 1 - np.arange(self.longest), 0)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
