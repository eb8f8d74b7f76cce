"""The Adam optimizer (Kingma and Ba, 2015), used to train the small networks in this package."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


class Adam:
    """An Adam optimizer that updates the given weight arrays in place."""

    def __init__(self, weights: Iterable[np.ndarray], epsilon: float = 1e-8):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._epsilon = epsilon
        self.steps = 0

    def step(self, gradients: Iterable[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step, given one gradient per weight array."""
        self.steps += 1
        learning_rate *= (1 - _SECOND_MOMENT_DECAY**self.steps) ** 0.5 / (
            1 - _FIRST_MOMENT_DECAY**self.steps
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_MOMENT_DECAY) * (
                gradient * gradient - second_moment
            )
            weights -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )
