"""Shingle sets and their signatures: tensored MinHash keys and parity sketches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from heatledger.llm import arrays
from heatledger.llm.words import CHUNK_BYTES, hash_words

SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, left_keys array<bigint>, right_keys array<int>, "
    "sketch binary"
)

_SKETCH_BITS_PER_SHINGLE = 3
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``half_keys`` left and right keys each, of ``rows`` MinHash values per key.

    Each combination of a left and a right key indexes one hash table (Christiani, "Fast
    Locality-Sensitive Hashing Frameworks", 2019). With the defaults, 120 MinHash values give 400
    tables of 6 rows. The false negative rate is 1 in 29,000 at similarity 0.75 and 1 in 90 million
    at 0.85.
    """

    half_keys: int = 20
    rows: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity collide in any table."""
        return (1 - (1 - similarity**self.rows) ** self.half_keys) ** 2


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    for chunk in arrays.chunk_slices(arrays.byte_lengths(texts), CHUNK_BYTES):
        word_hashes, offsets = hash_words(*arrays.flatten_bytes(texts[chunk]))
        counts = np.diff(offsets)
        # Zero-pad between texts so that a short text's only shingle does not overlap the next text.
        starts = offsets[:-1] + shingle_size * np.arange(len(counts))
        padded = np.zeros(
            len(word_hashes) + shingle_size * (len(counts) + 1), np.uint64
        )
        padded[arrays.ranges(starts, counts)] = word_hashes
        shingles = np.zeros(len(padded) - shingle_size, np.uint64)
        for position in range(shingle_size):
            shingles = (
                shingles * arrays.GOLDEN_GAMMA
                + padded[position : position - shingle_size]
            )
        shingles = arrays.mix64(shingles)
        for start, count in zip(
            starts, np.maximum(counts - shingle_size + 1, counts > 0)
        ):
            hashes = np.sort(shingles[start : start + count])
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def signatures(texts: pa.Array, shingle_size: int, banding: Banding) -> pa.StructArray:
    """Compute each text's signature as a struct matching ``SIGNATURE_SCHEMA``."""
    shape = (2 * banding.half_keys, banding.rows)
    factors = (
        arrays.mix64(np.arange(1, np.prod(shape) + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.full((len(texts), len(factors)), 2**32 - 1, np.uint32)
    sizes, fingerprints, sketches = [], [], []
    for minhash, shingles in zip(minhashes, shingle_sets(texts, shingle_size)):
        high_bits = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
            permuted = high_bits[start : start + _SHINGLE_BATCH_SIZE, None] * factors
            np.minimum(minhash, permuted.min(axis=0), out=minhash)
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        sketches.append(_parity_sketch(shingles))

    keys = np.arange(1, shape[0] + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    for row in minhashes.reshape(-1, *shape).transpose(2, 0, 1):
        keys = arrays.mix64(keys + row)
    left, right = np.split(keys, 2, axis=1)
    counts = np.full(len(texts), banding.half_keys)
    return arrays.struct_array(
        n_shingles=np.array(sizes, np.int64),
        fingerprint=pa.array(fingerprints, pa.binary()),
        left_keys=arrays.list_array(left.astype(np.int64).ravel(), counts),
        right_keys=arrays.list_array(right.astype(np.int32).ravel(), counts),
        sketch=pa.array(sketches, pa.binary()),
    )


def _parity_sketch(shingles: np.ndarray) -> bytes:
    n_bits = max(128, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class ParitySketches:
    """Bitmaps in which each shingle of a set toggles one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference. Filtering on it has no false negatives.
    """

    def __init__(self, sketches: arrays.ArrowColumn) -> None:
        data, offsets = arrays.flatten_bytes(sketches)
        self._words = data.copy().view(np.uint64)
        self._starts = offsets[:-1] // 8
        self._widths = np.diff(offsets) // 8
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def least_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of row indices."""
        min_widths = np.minimum(self._widths[a], self._widths[b])
        distances = np.zeros(len(a), np.int64)
        for width in np.unique(min_widths):
            bitmaps, bitmap_index = self._folded_to(int(width))
            pairs = np.flatnonzero(min_widths == width)
            for batch in np.array_split(pairs, len(pairs) * width // 2**16 + 1):
                differing_bits = (
                    bitmaps[bitmap_index[a[batch]]] ^ bitmaps[bitmap_index[b[batch]]]
                )
                distances[batch] = np.bitwise_count(differing_bits).sum(axis=1)
        return distances

    def _folded_to(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmaps at least ``width`` wide, XOR-folded to it, and a row-to-bitmap index."""
        if width not in self._folded:
            eligible = self._widths >= width
            words = self._words[
                arrays.ranges(self._starts[eligible], self._widths[eligible])
            ]
            starts = arrays.counts_to_offsets(self._widths[eligible] // width)[:-1]
            bitmaps = np.bitwise_xor.reduceat(words.reshape(-1, width), starts)
            self._folded[width] = bitmaps, np.cumsum(eligible) - 1
        return self._folded[width]
