"""Candidate pair generation from the buckets of tensored LSH tables within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from heatledger.llm import arrays
from heatledger.llm.minhash import Banding, ParitySketches

_PAIR_BATCH_SIZE = 2**18

# Row indices of both sides of each pair, and a lower bound on the fraction of differing shingles.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class LshBuckets:
    """LSH buckets for complete tiles, with rows sorted by ``tile`` and ``component``.

    Rows in a tile share a left half key. Combining it with each right half key gives the bucket key
    for one hash table. Candidates are returned as :data:`Pairs`, plus a flag per pair indicating
    whether its component had more candidates than its quota.
    """

    def __init__(self, rows: pa.Table, banding: Banding, threshold_pct: int) -> None:
        self._rows = rows
        self._half_keys = banding.half_keys
        self._percent = threshold_pct
        self._sizes = rows["n_shingles"].to_numpy()
        self._sketches = ParitySketches(rows["sketch"])
        self._right_keys = arrays.to_padded_matrix(
            rows["right_keys"], banding.half_keys
        )
        tiles = rows["tile"].to_numpy()
        components = rows["component"].to_numpy()
        self._table_keys = (
            arrays.counts_to_parent_indices(arrays.find_runs(tiles)[1]) << 32
        ) + self._right_keys.T
        self._parties = arrays.counts_to_parent_indices(
            arrays.find_runs(tiles, components)[1]
        )

    def to_leaders(self) -> tuple[*Pairs, np.ndarray]:
        """Pair each row with its nearest bucket leader, the member with the most collisions."""
        collision_counts = np.zeros(len(self._rows), np.int64)
        for keys in self._table_keys:
            _, bucket_ids, sizes = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            collision_counts += sizes[bucket_ids]
        collision_order = np.argsort(-collision_counts, kind="stable")

        def generate_pairs() -> Iterator[Pairs]:
            for keys in self._table_keys:
                order = collision_order[
                    np.argsort(keys[collision_order], kind="stable")
                ]
                leaders = order[np.repeat(*arrays.find_runs(keys[order]))]
                yield self._plausible(
                    order[order != leaders], leaders[order != leaders]
                )

        return self._best(generate_pairs(), 1)

    def bridges(self, quota: int) -> tuple[*Pairs, np.ndarray]:
        """Return the ``quota`` closest cross-component pairs per component, deduplicated."""
        candidates = self._best(self._across_components(), quota)
        endpoints = np.sort(candidates[:2], axis=0)
        truncated_first = np.argsort(~candidates[3])
        _, unique_idx = np.unique(
            (endpoints[0] << 32 | endpoints[1])[truncated_first], return_index=True
        )
        return tuple(column[truncated_first[unique_idx]] for column in candidates)

    def _across_components(self) -> Iterator[Pairs]:
        """Yield each cross-component pair in both directions, for its first matching table only."""
        sides = self._rows["side"].to_numpy()
        left_keys = arrays.to_padded_matrix(self._rows["left_keys"], self._half_keys)
        left_idx = (left_keys == self._rows["left_key"].to_numpy()[:, None]).argmax(
            axis=1
        )
        for right_idx, keys in enumerate(self._table_keys):
            order = np.argsort(keys, kind="stable")
            bucket_start = np.repeat(*arrays.find_runs(keys[order]))
            pair_counts = (
                np.repeat(*arrays.find_runs(keys[order], self._parties[order]))
                - bucket_start
            )
            for chunk in arrays.chunk_slices(pair_counts, _PAIR_BATCH_SIZE):
                a = np.repeat(order[chunk], pair_counts[chunk])
                b = order[arrays.ranges(bucket_start[chunk], pair_counts[chunk])]
                a, b, distance = self._plausible(
                    a[sides[a] == -sides[b]], b[sides[a] == -sides[b]]
                )
                is_first = (left_keys[a] == left_keys[b]).argmax(axis=1) == left_idx[a]
                is_first &= (self._right_keys[a] == self._right_keys[b]).argmax(
                    axis=1
                ) == right_idx
                a = a[is_first]
                b = b[is_first]
                distance = distance[is_first]
                yield np.append(a, b), np.append(b, a), np.append(distance, distance)

    def _plausible(self, a: np.ndarray, b: np.ndarray) -> Pairs:
        """Prune pairs whose shingle counts or sketches put them below the similarity threshold."""
        sizes, threshold_pct = self._sizes, self._percent
        size_mask = 100 * np.minimum(sizes[a], sizes[b]) >= threshold_pct * np.maximum(
            sizes[a], sizes[b]
        )
        a, b = a[size_mask], b[size_mask]
        min_diff = self._sketches.least_difference(a, b)
        total = sizes[a] + sizes[b]
        sketch_mask = (100 + threshold_pct) * min_diff <= (100 - threshold_pct) * total
        return (
            a[sketch_mask],
            b[sketch_mask],
            min_diff[sketch_mask] / total[sketch_mask],
        )

    def _best(self, batches: Iterator[Pairs], quota: int) -> tuple[*Pairs, np.ndarray]:
        """Select the top ``quota`` pairs per component in each tile.

        Selection is round-robin across target components, so a large one cannot exhaust the quota.
        """
        group_ids = self._parties
        is_truncated = np.zeros(len(self._rows), bool)
        top_pairs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            src, dst, distance = map(np.concatenate, zip(top_pairs, batch))
            order = np.lexsort((distance, group_ids[dst], group_ids[src]))
            rank = arrays.index_within_run(group_ids[src[order]], group_ids[dst[order]])
            order = order[np.lexsort((distance[order], rank, group_ids[src[order]]))]
            within_quota = arrays.index_within_run(group_ids[src[order]]) < quota
            is_truncated[group_ids[src[order[~within_quota]]]] = True
            top_pairs = (
                src[order[within_quota]],
                dst[order[within_quota]],
                distance[order[within_quota]],
            )
        return *top_pairs, is_truncated[group_ids[top_pairs[0]]]
