"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import numpy as np

from heatledger.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
    mix64,
    ranges,
)

# Process texts in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and their per-text offsets for a ragged array of UTF-8 texts.

    Words are delimited by ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    lowercased = data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)
    n_blocks = (sizes + 7) // 8
    block_offsets = counts_to_offsets(n_blocks)
    block_idx = ranges(0, n_blocks)
    values = sliding_uint64(lowercased)[np.repeat(starts, n_blocks) + 8 * block_idx]
    values[block_offsets[1:] - 1] <<= (-sizes % 8 * 8).astype(np.uint64)
    mixed = mix64(values + (block_idx + 1).astype(np.uint64) * GOLDEN_GAMMA)
    hashes = mix64(np.add.reduceat(mixed, block_offsets[:-1]) + sizes.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)
