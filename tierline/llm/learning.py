"""Shared utilities for the small neural models: a flat weight vector and the Adam optimiser."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


class Weights:
    """Named array views into the vector ``flat``, so all weights can be updated, serialised or averaged at once."""

    def __init__(self, shapes: Shapes, flat: np.ndarray | None = None):
        sizes = [math.prod(shape) for shape in shapes.values()]
        self.shapes = dict(shapes)
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        for (name, shape), values in zip(
            shapes.items(), np.split(self.flat, np.cumsum(sizes))
        ):
            setattr(self, name, values.reshape(shape))

    def __reduce__(self) -> tuple:
        return Weights, (self.shapes, self.flat)

    @classmethod
    def initial(cls, shapes: Shapes, seed: int = 0) -> Weights:
        """Initialise matrices from a normal distribution scaled by fan-in, and vectors to zero."""
        weights = cls(shapes)
        rng = np.random.default_rng(seed)
        for name, shape in shapes.items():
            if len(shape) == 2:
                getattr(weights, name)[:] = rng.normal(
                    0, 0.5 / math.sqrt(shape[1]), shape
                )
        return weights

    def zeros(self) -> Weights:
        return Weights(self.shapes, np.zeros_like(self.flat))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.flat, self.steps = weights.flat, 0
        self.mean, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)

    def step(self, gradient: Weights, learning_rate: float) -> None:
        self.steps += 1
        # The offset keeps the moments of unused weights from decaying into slow subnormal numbers.
        grad = gradient.flat + 1e-15
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        learning_rate *= math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.flat -= learning_rate * self.mean / (np.sqrt(self.square) + 1e-7)


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result
