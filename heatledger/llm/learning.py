"""Training utilities shared by the small models: the Adam optimiser and the sigmoid function."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def minimise(
    gradient_fn: Callable[[Weights], Weights],
    initial_weights: Weights,
    steps: int,
    rate: float,
) -> Weights:
    """Run Adam, decaying the learning rate linearly to zero over the second half of the steps."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in initial_weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
