"""Run-length Burrows-Wheeler (BWT) index for computing matching statistics on a shard of passages.

The index stores a few integers per BWT run, including suffix array samples at both ends of the run
(Gagie, Navarro and Prezza, 2018) and a threshold that selects the run to continue from after a
mismatch (Bannai, Gagie and I, "Refining the r-index", 2020). Matching uses backward search,
vectorized across all patterns.
"""

from __future__ import annotations

import numpy as np

from heatledger.llm import arrays

# Symbols use nine bits: the text, passage and pattern terminators, followed by the byte values.
_TEXT_END, _PASSAGE_END, _PATTERN_END, _FIRST_BYTE = range(4)
_SYMBOL_BITS, _PACKED = 9, 7


class RunLengthIndex:
    """Index over a ragged array of passages. Match lengths are capped at ``max_length`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_length: int) -> None:
        self._longest = max_length
        self._passage_starts = offsets + np.arange(len(offsets))
        self._text = np.append(
            _encode_symbols(data, offsets, _PASSAGE_END), np.int16(_TEXT_END)
        )
        self._packed = _packed(self._text)
        suffixes = _build_suffix_array(self._packed)
        bwt = self._text[suffixes - 1]

        first_rows, sizes = arrays.find_runs(bwt)
        by_symbol = np.argsort(bwt[first_rows], kind="stable")
        first_rows = first_rows[by_symbol]
        sizes = sizes[by_symbol]
        last_rows = first_rows + sizes - 1
        symbols = bwt[first_rows].astype(np.int64)
        lf_shift = arrays.counts_to_offsets(sizes)[:-1] - first_rows
        columns = [
            first_rows,
            last_rows,
            lf_shift,
            suffixes[first_rows],
            suffixes[last_rows],
        ]
        self._runs = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")

        lcp = _common_prefix_lengths(
            self._packed, suffixes[:-1], self._packed, suffixes[1:], max_length
        )
        thresholds = _compute_thresholds(
            symbols, first_rows, last_rows, np.append(0, lcp)
        )
        self._run_keys = symbols * len(self._text) + thresholds

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which the index size scales with."""
        return len(self._runs)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length at each pattern byte, and a matching passage's index."""
        pattern = _encode_symbols(data, offsets, _PATTERN_END)
        pointers = self._pointers(
            pattern, offsets[1:] + np.arange(len(offsets) - 1), np.diff(offsets)
        )

        # Each match is one byte longer than the next unless the pointer jumps, so the common
        # prefix length only needs computing at jumps.
        extends_next = (self._text[pointers] == pattern) & (
            np.diff(pointers, append=0) == 1
        )
        jumps = np.flatnonzero(~extends_next)
        lcp = _common_prefix_lengths(
            _packed(pattern), jumps, self._packed, pointers[jumps], self._longest
        )
        lengths = np.repeat(jumps + lcp, np.diff(jumps, prepend=-1)) - np.arange(
            len(pattern)
        )
        passage_idx = (
            np.searchsorted(self._passage_starts, pointers[jumps], "right") - 1
        )
        is_byte = pattern != _PATTERN_END
        return (
            np.minimum(lengths[is_byte], self._longest),
            np.repeat(passage_idx, np.diff(jumps, prepend=-1))[is_byte],
        )

    def _pointers(
        self, pattern: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the text offset of a longest match for each pattern position."""
        longest_first = np.argsort(-sizes)
        cursors = ends[longest_first]
        sizes = sizes[longest_first]
        text_size = np.int64(len(self._text))
        rows = np.zeros(len(cursors), np.int64)
        positions = np.full(len(cursors), text_size - 1)
        pointers = np.zeros(len(pattern), np.int64)
        for n_active in np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))):
            cursors = cursors[:n_active] - 1
            rows = rows[:n_active]
            positions = positions[:n_active]
            run = (
                np.searchsorted(
                    self._run_keys, pattern[cursors] * text_size + rows, "right"
                )
                - 1
            )
            first, last, lf_shift, first_sample, last_sample = self._runs.take(
                run, axis=0
            ).T
            positions = np.where(
                rows < first,
                first_sample,
                np.where(rows > last, last_sample, positions),
            )
            positions = np.where(positions, positions, text_size) - 1
            rows = np.minimum(np.maximum(rows, first), last) + lf_shift
            pointers[cursors] = positions
        return pointers


def _encode_symbols(
    data: np.ndarray, offsets: np.ndarray, terminator: int
) -> np.ndarray:
    return np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], terminator)


def _packed(symbols: np.ndarray) -> np.ndarray:
    """Pack the seven symbols starting at each position into an order-preserving integer."""
    padded = np.append(symbols, np.zeros(_PACKED, symbols.dtype))
    packed = np.zeros(len(symbols), np.int64)
    for offset in range(_PACKED):
        packed <<= _SYMBOL_BITS
        packed |= padded[offset : offset + len(symbols)]
    return packed


def _build_suffix_array(packed: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each pass."""
    suffixes = np.arange(len(packed))
    rank = np.zeros(len(packed), np.int64)
    tied = np.arange(len(packed))
    keys = packed
    depth = _PACKED
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        starts, sizes = arrays.find_runs(keys[order])
        rank[reordered] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffixes[tied]] * len(packed) + rank[suffixes[tied] + depth]
        depth *= 2
    return suffixes


def _common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return common prefix lengths, up to ``max_length``, at paired offsets in two packed texts."""
    place_values = 1 << (_SYMBOL_BITS * np.arange(_PACKED))
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    for depth in range(0, max_length, _PACKED):
        diff_bits = (
            left[left_starts[active] + depth] ^ right[right_starts[active] + depth]
        )
        lengths[active] = (
            depth + _PACKED - np.searchsorted(place_values, diff_bits, "right")
        )
        active = active[diff_bits == 0]
    return np.minimum(lengths, max_length)


def _compute_thresholds(
    symbols: np.ndarray, first_rows: np.ndarray, last_rows: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return each run's threshold: the minimum-LCP row between it and its symbol's previous run."""
    lcp_with_row = (lcp << 32) | np.arange(len(lcp))
    thresholds = np.zeros(len(symbols), np.int64)
    for start, count in zip(*arrays.find_runs(symbols)):
        if count > 1:
            prev_runs = slice(start, start + count - 1)
            next_runs = slice(start + 1, start + count)
            gaps = (
                np.stack([last_rows[prev_runs], first_rows[next_runs]], axis=1).ravel()
                + 1
            )
            minima = np.minimum.reduceat(lcp_with_row[: gaps[-1]], gaps[:-1])[::2]
            thresholds[next_runs] = minima & 0xFFFFFFFF
    return thresholds
