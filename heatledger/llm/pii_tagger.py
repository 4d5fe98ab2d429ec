"""Character-level PII tagging with an LSTM-CRF over overlapping windows."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from heatledger.llm import arrays, lstm_crf
from heatledger.llm.learning import Weights, minimise
from heatledger.llm.pii_patterns import KINDS, Span

# Each window scores CORE characters, with MARGIN characters of context on either side.
CORE, MARGIN = 336, 24

# Minimum per-character score margin that a span needs over the "outside" tag.
_MIN_MARGIN = 0.5

# Plain words and small numbers are so much more common than PII that even a low false positive rate
# would outweigh the true positives. Short spans and spans with no marker need a larger margin.
_STRICT_MARGIN = 2.0
_TYPICAL_PII_LENGTH = 9
_TYPICAL_PII_MARKER = re.compile(r"[0-9@]|[(\[]at[)\]]")

_WINDOW_BATCH_SIZE = 1000
_TRAINING_SHAPE = (64, 64)
_EMBEDDING, _HIDDEN = 8, 12

# ASCII characters map to their own codes, except that digits share one symbol and codes below space
# (including tabs and newlines) share another. The last symbol represents all non-ASCII characters.
_SYMBOL_LOOKUP = np.arange(129, dtype=np.uint8)
_SYMBOL_LOOKUP[ord("0") : ord("9") + 1] = ord("0")
_SYMBOL_LOOKUP[: ord(" ")] = ord("\n")


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 900, seed: int = 0
) -> Weights:
    """Train the tagger on texts with labelled spans. Later spans take precedence on overlap."""
    seq_len, batch_size = _TRAINING_SHAPE
    symbols = _encode_text("".join(f"{text}\n" for text, _ in examples) or "\n")
    tags, offset = np.zeros(len(symbols), np.int64), 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 1 + KINDS.index(kind)
        offset += len(text) + 1

    rng = np.random.default_rng(seed)
    state = None

    def compute_gradient(weights: Weights) -> Weights:
        # Carry state over from the previous batch so the LSTM learns not to drift on long windows.
        nonlocal state
        positions = (
            rng.integers(len(symbols), size=batch_size) + np.arange(seq_len)[:, None]
        ) % len(symbols)
        _, grads, final_state = lstm_crf.loss_and_gradient(
            weights, symbols[positions], tags[positions], state
        )
        carry_mask = rng.random(batch_size) < 0.85
        state = final_state[0] * carry_mask, final_state[1] * carry_mask
        norm = np.sqrt(sum((grad**2).sum() for grad in grads.values()))
        return {name: grad / max(norm, 1) for name, grad in grads.items()}

    start = lstm_crf.init_weights(
        len(_SYMBOL_LOOKUP), 1 + len(KINDS), _EMBEDDING, _HIDDEN, rng
    )
    for row, predicate in zip(
        start["embedding"], (str.isdigit, str.islower, str.isupper, str.isspace)
    ):
        row[:] = [2 * predicate(chr(code)) for code in range(128)] + [
            2 * predicate("é")
        ]
    return minimise(compute_gradient, start, steps, rate=0.015)


def predict_spans(weights: Weights, texts: Sequence[str]) -> list[list[Span]]:
    """Predict each text's PII spans, sorted by position and independent of the other texts."""
    text_lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-text_lengths // CORE)
    padded = (
        "\n" * MARGIN + t.ljust(n * CORE + MARGIN, "\n")
        for t, n in zip(texts, window_counts)
    )
    symbols = _encode_text("".join(padded))
    text_indices = arrays.counts_to_parent_indices(window_counts)
    core_starts = CORE * arrays.ranges(0, window_counts)
    window_starts = (
        arrays.counts_to_offsets(window_counts * CORE + 2 * MARGIN)[text_indices]
        + core_starts
    )

    candidates: list[list[tuple]] = [[] for _ in texts]
    for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        positions = (
            window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            + np.arange(CORE + 2 * MARGIN)[:, None]
        )
        scores = lstm_crf.compute_emissions(weights, symbols[positions])
        tags = lstm_crf.viterbi_decode(scores, weights["transitions"])
        for window in np.flatnonzero(tags.any(axis=0)):
            text_index = text_indices[batch_start + window]
            offset = core_starts[batch_start + window] - MARGIN
            for start, length in zip(*arrays.find_runs(tags[:, window])):
                tag, end = tags[start, window], start + length
                if tag and start < MARGIN + CORE and end > MARGIN:
                    core_scores = scores[
                        max(start, MARGIN) : min(end, MARGIN + CORE), :, window
                    ]
                    start = max(start + offset, 0)
                    end = min(end + offset, text_lengths[text_index])
                    candidates[text_index].append(
                        (
                            start,
                            end,
                            tag,
                            (core_scores[:, tag] - core_scores[:, 0]).sum(),
                        )
                    )
    return [_merge_window_spans(text, spans) for text, spans in zip(texts, candidates)]


def _merge_window_spans(text: str, candidates: list[tuple]) -> list[Span]:
    """Merge overlapping or adjacent spans from a text's windows, using the highest-scoring kind.

    Merged spans below the required score margin are dropped.
    """
    merged: list[list] = []
    for start, end, tag, score_margin in sorted(candidates):
        if not merged or start > merged[-1][1]:
            merged.append([start, end, np.zeros(len(KINDS))])
        merged[-1][1] = max(merged[-1][1], end)
        merged[-1][2][tag - 1] += score_margin
    return [
        Span(KINDS[score_margins.argmax()], int(start), int(end))
        for start, end, score_margins in merged
        if start < end and score_margins.sum() >= _required_margin(text[start:end])
    ]


def _required_margin(value: str) -> float:
    is_typical_pii = len(value) >= _TYPICAL_PII_LENGTH and _TYPICAL_PII_MARKER.search(
        value
    )
    return (_MIN_MARGIN if is_typical_pii else _STRICT_MARGIN) * len(value)


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )
