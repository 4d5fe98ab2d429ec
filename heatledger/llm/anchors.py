"""Anchor hashing: identical text windows get the same hash regardless of surrounding context."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from heatledger.llm import arrays

_KMER_BYTES = 7
_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class AnchorHasher:
    """Assigns each window of ``length`` bytes an anchor hash that depends only on its content.

    Attempt 0 hashes the window's mod-minimizer (Groot Koerkamp and Pibiri, 2024), a substring
    shared by about ``length / 3`` consecutive windows. Later attempts hash the whole window, each
    with a different seed.
    """

    length: int
    attempt: int

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and even-valued hash of each run of windows sharing an anchor.

        ``data`` and ``offsets`` hold the texts as a ragged byte array.
        """
        results = []
        for chunk in arrays.chunk_slices(np.diff(offsets), _CHUNK_BYTES):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            starts, sizes, hashes = self._of_portion(
                data[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            )
            results.append((starts + chunk_offsets[0], sizes, hashes))
        return tuple(map(np.concatenate, zip(*results)))

    def _of_portion(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        words64 = arrays.sliding_uint64(data)
        windows = arrays.ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        anchor_pos, width = windows, self.length
        if not self.attempt:
            num_kmers = (self.length - _KMER_BYTES + 1) // 2
            min_pos = _find_minimizer_positions(words64, 2 * num_kmers)[windows]
            anchor_pos = min_pos - num_kmers * (min_pos - windows >= num_kmers)
            width = width - num_kmers + 1
        starts, sizes = arrays.find_runs(anchor_pos)
        positions = anchor_pos[starts]
        hashes = np.full(len(starts), self.attempt, np.uint64) * arrays.GOLDEN_GAMMA
        for offset in range(0, width, 8):
            hashes = arrays.mix64(hashes ^ words64[positions + min(offset, width - 8)])
        return windows[starts], sizes, (hashes >> 2 << 1).view(np.int64)


def _find_minimizer_positions(words64: np.ndarray, window_size: int) -> np.ndarray:
    """Locate the lowest-ranked 7-byte k-mer in each sliding window of ``window_size`` positions."""
    ranks = (words64 << 8) * arrays.GOLDEN_GAMMA
    ranks.view("<u4")[::2] = np.arange(len(ranks), dtype=np.uint32)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        span = span + step
    return ranks.view("<i4")[::2]
