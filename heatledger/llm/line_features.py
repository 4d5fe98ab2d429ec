"""Extract features for each line of a text and its adjacent lines.

All features are language-independent and lie between 0 and 1, so they generalise to texts much
longer than those seen in training.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from heatledger.llm import arrays
from heatledger.llm.words import hash_words

# Character classes by byte. Unlisted ASCII bytes are symbols; non-ASCII bytes count as lowercase.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "space": string.whitespace,
    "stop": ".?!",
    "pause": ",;:",
    "digit": string.digits,
    "symbol": "",
}
_LOWER, _UPPER, _SPACE, _STOP, *_, _SYMBOL = range(len(_CHAR_CLASSES))
_CHAR_CLASS_LOOKUP = np.where(np.arange(256) < 128, _SYMBOL, _LOWER).astype(np.uint8)
for _kind, _members in enumerate(_CHAR_CLASSES.values()):
    _CHAR_CLASS_LOOKUP[list(_members.encode())] = _kind

# Count duplicates within windows of this many words; otherwise every long line looks repetitive.
_WINDOW_WORDS = 64


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts. ``counts`` holds the lines per text."""

    traits: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def features(self) -> np.ndarray:
        """Concatenate current, previous and next line features, zero-padded at text boundaries."""
        is_first = (arrays.ranges(0, self.counts) == 0)[:, None]
        prev_features = np.roll(self.traits, 1, axis=0) * ~is_first
        next_features = np.roll(self.traits * ~is_first, -1, axis=0)
        return np.hstack([self.traits, prev_features, next_features])


def extract_line_features(texts: arrays.ArrowColumn) -> LineFeatures:
    """Compute features for every non-blank line in ``texts``."""
    data, text_offsets = arrays.flatten_bytes(texts)
    line_offsets = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
    word_hashes, word_offsets = hash_words(data, line_offsets)
    n_words = np.diff(word_offsets)
    lengths = np.diff(line_offsets)
    char_classes = _CHAR_CLASS_LOOKUP[data]
    bin_idx = (
        np.repeat(np.arange(len(lengths)) * len(_CHAR_CLASSES), lengths) + char_classes
    )
    class_counts = np.bincount(
        bin_idx, minlength=len(lengths) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))

    has_words = n_words > 0
    text_idx = np.searchsorted(text_offsets, line_offsets[:-1][has_words], "right") - 1
    n_words = n_words[has_words]
    lengths = lengths[has_words]
    class_counts = class_counts[has_words]
    non_space_classes = char_classes[char_classes != _SPACE]
    non_space_offsets = arrays.counts_to_offsets(lengths - class_counts[:, _SPACE])
    line_idx = arrays.counts_to_parent_indices(n_words)
    word_positions = arrays.ranges(0, n_words)
    window_salt = (word_positions // _WINDOW_WORDS).astype(
        np.uint64
    ) * arrays.GOLDEN_GAMMA
    prev_hashes = np.where(word_positions > 0, np.roll(word_hashes, 1), np.uint64(0))
    bigram_hashes = arrays.mix64(prev_hashes) + word_hashes
    line_hashes = np.add.reduceat(bigram_hashes, arrays.counts_to_offsets(n_words)[:-1])
    line_counts = np.bincount(text_idx, minlength=len(texts))

    ratios = np.column_stack(
        [
            class_counts / lengths[:, None],
            np.bincount(line_idx, word_hashes == prev_hashes, len(lengths)) / n_words,
            _count_duplicates(line_idx, word_hashes + window_salt, len(lengths))
            / n_words,
            _count_duplicates(line_idx, bigram_hashes + window_salt, len(lengths))
            / n_words,
            _count_duplicates(text_idx, line_hashes, len(texts))[text_idx]
            / line_counts[text_idx],
        ]
    )
    features = np.column_stack(
        [
            np.ones(len(lengths)),
            ratios,
            np.sqrt(ratios),
            n_words / lengths,
            1 / np.sqrt(n_words),
            1 / np.sqrt(np.bincount(text_idx, n_words)[text_idx]),
            non_space_classes[non_space_offsets[:-1]] == _UPPER,
            non_space_classes[non_space_offsets[1:] - 1] == _STOP,
        ]
    )
    return LineFeatures(features.astype(np.float32), lengths, line_counts)


def _count_duplicates(
    group_ids: np.ndarray, hashes: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the duplicate hashes in each group, excluding first occurrences."""
    keys = np.sort((group_ids << 32) | (hashes >> 32).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_groups)
