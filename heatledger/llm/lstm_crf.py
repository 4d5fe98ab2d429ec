"""A bidirectional LSTM with a CRF layer, for sequence tagging over a small vocabulary.

Inputs have shape (position, sequence), so each time step is vectorized across the batch. The gates
use hard sigmoid and the cells use softsign, which are much cheaper than activations that need an
exponential. Tag 0 is the "outside" tag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from heatledger.llm.learning import Weights

State = tuple[np.ndarray, np.ndarray]


def init_weights(
    n_symbols: int,
    n_tags: int,
    embedding_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize random weights. The first axis of ``gates`` and ``output`` is the direction.

    The rows of ``gates`` are the input, forget and output gates and the cell candidate; its columns
    are the hidden state, the embedding and a bias.
    """
    gates = rng.normal(0, 0.1, (2, 4 * hidden_size, hidden_size + embedding_dim + 1))
    gates[:, 3 * hidden_size :] *= 3
    gates[:, :, -1] = np.repeat([0.4, 0.7, 0.6, 0], hidden_size)
    weights = {
        "embedding": rng.normal(0, 0.5, (embedding_dim, n_symbols)),
        "gates": gates,
        "output": rng.normal(0, 0.5, (2, n_tags, hidden_size)),
        "bias": np.zeros((n_tags, 1)),
        "transitions": 3 * (np.eye(n_tags) - 1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores with shape (position, tag, sequence)."""
    scores = np.empty(
        (len(symbols), len(weights["bias"]), symbols.shape[1]), weights["bias"].dtype
    )
    scores[:] = weights["bias"]
    for position, (_, _, _, hidden, _) in enumerate(_run_bilstm(weights, symbols)):
        forward, backward = weights["output"] @ hidden
        scores[position] += forward
        scores[-1 - position] += backward
    return scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each sequence, with shape (position, sequence)."""
    needs_decoding = _may_have_spans(scores, transitions)
    trellis = np.ascontiguousarray(scores[:, :, needs_decoding])
    for position in range(1, len(trellis)):
        trellis[position] += (
            trellis[position - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
    path = [trellis[-1].argmax(axis=0)]
    for prev_scores in trellis[-2::-1]:
        path.append((prev_scores + transitions[:, path[-1]]).argmax(axis=0))
    tags = np.zeros((len(scores), len(needs_decoding)), np.int8)
    tags[:, needs_decoding] = path[::-1]
    return tags


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, state: State | None = None
) -> tuple[float, Weights, State]:
    """Return the negative log likelihood of the tags, its gradient, and the final LSTM state."""
    size = weights["output"].shape[2]
    tape = [
        [part.copy() for part in step] for step in _run_bilstm(weights, symbols, state)
    ]
    inputs, gates, cell_activations, hidden, cells = map(np.stack, zip(*tape))
    outputs = weights["output"] @ hidden
    scores = outputs[:, 0] + outputs[::-1, 1] + weights["bias"]
    loss, d_scores, d_transitions = _crf_loss(scores, weights["transitions"], tags)

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = weights["output"].swapaxes(1, 2) @ d_outputs
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([[state[1] if state else 0 * cells[0]], cells[:-1]])
    # Local derivative of the cell state for each gate (of the hidden state for the output gate).
    candidate_deriv = input_gate * (1 - abs(candidate)) ** 2
    d_gates = np.concatenate(
        [candidate, prev_cells, cell_activations, candidate_deriv], axis=2
    )
    d_gates[:, :, : 3 * size] *= (gates[:, :, : 3 * size] > 0) & (
        gates[:, :, : 3 * size] < 1
    )
    cell_deriv = output_gate * (1 - abs(cell_activations)) ** 2
    gate_weights_t = np.ascontiguousarray(weights["gates"].swapaxes(1, 2))
    d_inputs = np.empty_like(inputs)
    d_recurrent = 0
    d_cell = 0
    for position in reversed(range(len(symbols))):
        d_hidden_total = d_hidden[position] + d_recurrent
        d_cell = d_cell + d_hidden_total * cell_deriv[position]
        d_gates[position] *= np.concatenate(
            [d_cell, d_cell, d_hidden_total, d_cell], axis=1
        )
        np.matmul(gate_weights_t, d_gates[position], out=d_inputs[position])
        d_recurrent = d_inputs[position, :, :size]
        d_cell = d_cell * forget_gate[position]

    d_embedded = (d_inputs[:, 0, size:-1] + d_inputs[::-1, 1, size:-1]).swapaxes(0, 1)
    n_symbols = weights["embedding"].shape[1]
    d_embedding = [
        np.bincount(symbols.ravel(), row.ravel(), n_symbols) for row in d_embedded
    ]
    gradient = {
        "embedding": np.array(d_embedding),
        "gates": (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        "output": (d_outputs @ hidden.swapaxes(2, 3)).sum(axis=0),
        "bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }
    return loss, gradient, (hidden[-1], cells[-1])


def _may_have_spans(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the sequences whose best path is not provably all "outside".

    Another path can score higher only if one of its spans does. Span scores are upper-bounded by
    merging all span tags into one, using their maximum emission at each position and their maximum
    transition scores.
    """
    gain = transitions - transitions[0, 0]
    entry_gain = gain[0, 1:].max()
    stay_gain = gain[1:, 1:].max()
    exit_gain = gain[1:, 0].max()
    margin = scores[:, 1:].max(axis=1) - scores[:, 0]
    for position in range(1, len(margin)):
        margin[position] += np.maximum(margin[position - 1] + stay_gain, entry_gain)
    return (margin[:-1] + exit_gain > 0).any(axis=0) | (margin[-1] > 0)


def _run_bilstm(
    weights: Weights, symbols: np.ndarray, state: State | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both LSTM directions together. The yielded buffers are overwritten by the next step."""
    size = weights["output"].shape[2]
    dtype = weights["gates"].dtype
    inputs = np.ones((2, weights["gates"].shape[2], symbols.shape[1]), dtype)
    gates = np.empty((2, 4 * size, symbols.shape[1]), dtype)
    hidden, cell, cell_activation, scratch = np.zeros(
        (4, 2, size, symbols.shape[1]), dtype
    )
    if state:
        hidden[:], cell[:] = state
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * size]
    embedding = np.ascontiguousarray(weights["embedding"].T)

    def softsign(x: np.ndarray, out: np.ndarray) -> np.ndarray:
        return np.divide(x, np.add(np.abs(x, out=scratch), 1, out=scratch), out=out)

    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        inputs[:, :size] = hidden
        inputs[:, size:-1] = embedding.take(step_symbols, axis=0).swapaxes(1, 2)
        np.matmul(weights["gates"], inputs, out=gates)
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        softsign(candidate, out=candidate)
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=cell_activation)
        np.multiply(output_gate, softsign(cell, out=cell_activation), out=hidden)
        yield inputs, gates, cell_activation, hidden, cell


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients using scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=float)
    exp_trans = np.exp(transitions)
    n_tags = len(transitions)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for position in range(len(exp_scores)):
        if position:
            alpha[position] *= exp_trans.T @ alpha[position - 1]
        scales[position] = alpha[position].sum(axis=0)
        alpha[position] /= scales[position]
    exp_scores /= scales[:, None]
    for position in range(len(exp_scores) - 1, 0, -1):
        beta[position - 1] = exp_trans @ (exp_scores[position] * beta[position])

    one_hot = tags[:, None] == np.arange(n_tags)[:, None]
    observed = np.bincount((tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2)
    observed = observed.reshape(n_tags, n_tags)
    expected = exp_trans * (alpha[:-1] @ (exp_scores * beta)[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    loss = np.log(scales).sum() - scores[one_hot].sum() - (observed * transitions).sum()
    return (
        float(loss),
        (alpha * beta - one_hot).astype(scores.dtype),
        expected - observed,
    )
