"""A GRU over token ids, with a class-factored softmax and truncated backpropagation through time.

Texts are batched into parallel streams and processed one window of time steps at a time. Each stream's hidden
state carries over between windows and is reset only after an ``END``. Arrays have shape (time, hidden, batch).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tierline.llm.batches import sizes_to_offsets, slice_by_weight
from tierline.llm.learning import Adam, Weights, sigmoid

END = 0
_TOKENS_PER_WINDOW = 8_192
_MIN_UPDATES = 100


@dataclass(frozen=True)
class GRUNetwork:
    """Predicts a token's class, then the token within it. The ids of class ``c`` start at ``class_bounds[c]``."""

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, embedding: int, hidden: int, classes: int
    ) -> GRUNetwork:
        """Initialise a network whose predictions approximate the smoothed frequencies in ``counts``.

        Classes are balanced by the square roots of the counts, so frequent tokens fall in small classes.
        """
        smoothed, vocab_size = counts + 1.0, len(counts)
        mass = np.cumsum(np.sqrt(smoothed))
        bounds = np.unique(
            [
                0,
                *np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes),
                vocab_size,
            ]
        )
        weights = Weights.initial(
            {
                "embedding": (vocab_size, embedding),
                "from_input": (3 * hidden, embedding),
                "from_state": (3 * hidden, hidden),
                "gate_bias": (3 * hidden,),
                "to_class": (len(bounds) - 1, hidden + 1),
                "to_token": (vocab_size, hidden + 1),
            }
        )
        weights.to_class[:], weights.to_token[:] = 0, 0
        # The last column of an output layer is its bias.
        weights.to_class[:, -1] = np.log(np.add.reduceat(smoothed, bounds[:-1]))
        weights.to_token[:, -1] = np.log(smoothed)
        # Initialise the update gate biases to cover timescales from 1 to about 20 steps.
        weights.gate_bias[hidden : 2 * hidden] = np.linspace(-2, 3, hidden)
        return cls(weights, bounds)

    def with_weights(self, flat: np.ndarray) -> GRUNetwork:
        return GRUNetwork(Weights(self.weights.shapes, flat.copy()), self.class_bounds)

    def trained_on(
        self, ids: np.ndarray, window: int, lr_range: tuple[float, float]
    ) -> GRUNetwork:
        """Train a copy for one epoch on concatenated texts, with a linear learning rate schedule over ``lr_range``."""
        network = self.with_weights(self.weights.flat)
        batch_size = max(1, min(_TOKENS_PER_WINDOW, len(ids) // _MIN_UPDATES) // window)
        num_steps = -(-len(ids) // batch_size)
        # Pad the last stream by wrapping around to the first texts.
        input_ids, targets = (
            np.resize(sequence, (batch_size, num_steps)).T
            for sequence in (np.roll(ids, 1), ids)
        )
        state = network.blank_state(batch_size)
        optimiser = Adam(network.weights)
        for start in range(0, num_steps, window):
            unrolled = UnrolledGRU(network, input_ids[start : start + window], state)
            gradient = unrolled.gradient(targets[start : start + window])
            gradient.flat /= max(1.0, float(np.linalg.norm(gradient.flat)))
            optimiser.step(
                gradient, lr_range[0] + (lr_range[1] - lr_range[0]) * start / num_steps
            )
            state = unrolled.states[-1]
        return network

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. ``ids`` must hold complete texts, including ``END``."""
        sizes = np.diff(offsets)
        streams = [
            (offsets[span.start], offsets[span.stop])
            for span in slice_by_weight(sizes, len(ids) // 512 + 1)
        ]
        starts, stops = np.array(
            sorted(streams, key=lambda stream: stream[0] - stream[1])
        ).T
        input_ids = np.roll(ids, 1)
        log_probs = np.empty(len(ids), np.float32)
        state = self.blank_state(len(streams))
        # Streams are sorted longest first, so finished ones can be sliced off the end of the batch.
        while num_active := np.count_nonzero(starts < stops):
            starts = starts[:num_active]
            stops = stops[:num_active]
            state = state[:, :num_active]
            num_steps = min(
                max(1, _TOKENS_PER_WINDOW // num_active), stops[0] - starts[0]
            )
            positions = starts + np.arange(num_steps)[:, None]
            in_bounds = positions < stops
            positions = np.minimum(positions, stops - 1)
            unrolled = UnrolledGRU(self, input_ids[positions], state)
            log_probs[positions[in_bounds]] = unrolled.log_probabilities(
                ids[positions]
            )[in_bounds]
            starts = starts + num_steps
            state = unrolled.states[-1]
        return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (self.weights.from_state.shape[1], batch_size), self.weights.flat.dtype
        )


class UnrolledGRU:
    """Forward pass over one window of ``input_ids``, caching the activations needed for backpropagation."""

    def __init__(self, network: GRUNetwork, input_ids: np.ndarray, state: np.ndarray):
        weights, hidden = network.weights, len(state)
        self.network, self.previous = network, input_ids
        self.carries = (input_ids != END).astype(state.dtype)
        self.embedded = weights.embedding.take(input_ids, axis=0)
        self.states = np.empty((len(input_ids), *state.shape), state.dtype)
        self.steps = []
        for embedded, carry_mask, output in zip(
            self.embedded, self.carries, self.states
        ):
            prev_state = state * carry_mask
            input_proj = weights.from_input @ embedded.T
            state_proj = weights.from_state @ prev_state
            input_proj += weights.gate_bias[:, None]
            gates = sigmoid(input_proj[:-hidden] + state_proj[:-hidden])
            reset, update = gates[:hidden], gates[hidden:]
            gated_proj = reset * state_proj[-hidden:]
            candidate = np.tanh(input_proj[-hidden:] + gated_proj)
            gated_delta = update * (prev_state - candidate)
            state = np.add(candidate, gated_delta, out=output)
            self.steps.append(
                (prev_state, reset, update, gated_proj, candidate, gated_delta)
            )

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        return self._predict(targets, None)[0]

    def gradient(self, targets: np.ndarray) -> Weights:
        """Return the gradient of the mean negative log-likelihood of ``targets``, truncated at the window start."""
        weights = self.network.weights
        grads = self.network.weights.zeros()
        hidden = self.states.shape[1]
        grad_states = self._predict(targets, grads)[1]
        grad_embedded = np.empty_like(self.embedded)
        grad_from_next = 0
        grad_gates = np.empty((3 * hidden, self.states.shape[2]), self.states.dtype)
        grad_reset, grad_update, grad_candidate = np.split(grad_gates, 3)
        for step in reversed(range(len(self.steps))):
            prev_state, reset, update, gated_proj, candidate, gated_delta = self.steps[
                step
            ]
            grad_state = grad_states[step] + grad_from_next
            grad_carry = grad_state * update
            grad_tanh_output = grad_state - grad_carry
            np.multiply(grad_tanh_output, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(grad_tanh_output, gated_delta, out=grad_update)
            np.multiply(grad_candidate * gated_proj, 1 - reset, out=grad_reset)
            grads.from_input += grad_gates @ self.embedded[step]
            grads.gate_bias += grad_gates.sum(axis=1)
            np.matmul(grad_gates.T, weights.from_input, out=grad_embedded[step])
            grad_candidate *= reset
            grads.from_state += grad_gates @ prev_state.T
            grad_from_next = (
                grad_carry + weights.from_state.T @ grad_gates
            ) * self.carries[step]
        input_ids = self.previous.ravel().astype(np.intp)
        for column, values in zip(
            grads.embedding.T, grad_embedded.reshape(len(input_ids), -1).T
        ):
            column[:] = np.bincount(input_ids, values, len(column))
        grads.flat /= targets.size
        return grads

    def _predict(
        self, targets: np.ndarray, grads: Weights | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, also fill its output layers and return state gradients."""
        weights = self.network.weights
        bounds = self.network.class_bounds
        order = np.argsort(targets.ravel(), kind="stable")
        sorted_targets = targets.ravel()[order].astype(np.intp)
        states = np.ones((*targets.shape, self.states.shape[1] + 1), self.states.dtype)
        states[..., :-1] = self.states.transpose(0, 2, 1)
        states = states.reshape(len(order), -1).take(order, axis=0)
        log_probs, grad_states = np.zeros(len(order), states.dtype), np.zeros_like(
            states
        )

        def apply_softmax_layer(
            layer: str, units: slice, rows: slice, labels: np.ndarray
        ) -> None:
            layer_weights = getattr(weights, layer)[units]
            label_indices = labels * len(labels) + np.arange(len(labels))
            scores = layer_weights @ states[rows].T
            scores -= scores.max(axis=0)
            label_logits = scores.take(label_indices)
            sum_exp = np.ones(len(layer_weights), scores.dtype) @ np.exp(
                scores, out=scores
            )
            log_probs[rows] += label_logits - np.log(sum_exp)
            if grads is not None:
                scores *= 1 / sum_exp
                scores.ravel()[label_indices] -= 1
                getattr(grads, layer)[units] = scores @ states[rows]
                grad_states[rows] += scores.T @ layer_weights

        sizes = np.diff(np.searchsorted(sorted_targets, bounds))
        apply_softmax_layer(
            "to_class",
            slice(None),
            slice(None),
            np.repeat(np.arange(len(sizes)), sizes),
        )
        for (id_start, id_stop), (start, stop) in zip(
            pairwise(bounds.tolist()), pairwise(sizes_to_offsets(sizes).tolist())
        ):
            if id_stop - id_start > 1 and stop > start:
                apply_softmax_layer(
                    "to_token",
                    slice(id_start, id_stop),
                    slice(start, stop),
                    sorted_targets[start:stop] - id_start,
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if grads is None:
            return log_probs[inverse_order].reshape(targets.shape), None
        grad_states = grad_states.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        )[..., :-1]
        return log_probs[inverse_order].reshape(targets.shape), np.ascontiguousarray(
            grad_states.transpose(0, 2, 1)
        )
