"""A linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from heatledger.llm import arrays
from heatledger.llm.learning import Weights, minimise, sigmoid

_STEPS = 80
_L2_PENALTY = 1.0


class LineCrf(NamedTuple):
    """Emission ``weights`` for the good label, and ``transitions[a, b]`` from label a to label b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good, for sequences of ``counts`` lines."""
        return forward_backward(features @ self.weights, self.transitions, counts)[0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal of label 1 at each position and the expected transition counts.

    With two labels, each message is a single log-odds value. Each step is vectorised across all
    sequences.
    """
    longest_first = np.argsort(-counts)
    starts = arrays.counts_to_offsets(counts)[longest_first]
    lengths = counts[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))

    def pass_messages(
        positions: np.ndarray, step: int, transition_matrix: np.ndarray
    ) -> np.ndarray:
        beliefs = scores.astype(float)
        for n_active in active_counts:
            messages = np.logaddexp(
                transition_matrix[0, :, None],
                transition_matrix[1, :, None] + beliefs[positions[:n_active]],
            )
            positions = positions[:n_active] + step
            beliefs[positions] += messages[1] - messages[0]
        return beliefs

    forward = pass_messages(starts, 1, transitions)
    backward = pass_messages(starts + lengths - 1, -1, transitions.T)
    successor_idx = np.flatnonzero(arrays.ranges(0, counts))
    left = forward[successor_idx - 1]
    right = backward[successor_idx]
    joint = np.stack(
        [np.zeros_like(left), right, left, left + right]
    ) + transitions.reshape(4, 1)
    joint = np.exp(joint - joint.max(axis=0))
    return sigmoid(forward + backward - scores), (joint / joint.sum(axis=0)).sum(
        1
    ).reshape(2, 2)


def fit_line_crf(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    sample_weight: np.ndarray | int = 1,
) -> LineCrf:
    """Fit a CRF by maximising the L2-regularised likelihood. The first feature must be constant.

    ``sample_weight`` is intended for lines that form single-line sequences.
    """
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    mean[0], scale[0] = 0, 1
    standardised = (features - mean) / scale
    successor_idx = np.flatnonzero(arrays.ranges(0, counts))
    observed = np.bincount(
        2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
    ).reshape(2, 2)

    def compute_gradient(params: Weights) -> Weights:
        weights = params["weights"]
        transitions = params["transitions"]
        marginals, expected = forward_backward(
            standardised @ weights, transitions, counts
        )
        errors = (sample_weight * (marginals - labels)).astype(standardised.dtype)
        return {
            "weights": errors @ standardised + _L2_PENALTY * weights,
            "transitions": expected - observed + _L2_PENALTY * transitions,
        }

    initial_params = {"weights": np.zeros_like(mean), "transitions": np.zeros((2, 2))}
    fitted = minimise(compute_gradient, initial_params, _STEPS, rate=0.1)
    weights = (fitted["weights"] / scale).astype(float)
    weights[0] -= weights @ mean
    return LineCrf(weights, fitted["transitions"])
