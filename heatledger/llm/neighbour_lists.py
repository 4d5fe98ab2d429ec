"""Top-k neighbour lists, refined iteratively during both graph construction and search.

Each list is a row with an ``owner`` and parallel ``ids``, ``scores`` and ``fresh`` arrays, sorted
by descending score. An entry is fresh until its own neighbours have been explored. Vectors are
passed around as quantized *codes*, with one byte per component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatledger.llm import arrays

LISTS = "owner bigint, ids array<bigint>, scores array<float>, fresh array<boolean>"

_OFFERS_AT_ONCE = 2**19


class NeighbourEntries(NamedTuple):
    """Entries from multiple neighbour lists, flattened into parallel arrays."""

    owners: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> NeighbourEntries:
        """Flatten a record batch of neighbour lists into entries."""
        ids, counts = arrays.flatten_lists(batch["ids"])
        scores, fresh = (
            arrays.flatten_lists(batch[name])[0] for name in ("scores", "fresh")
        )
        return cls(np.repeat(batch["owner"].to_numpy(), counts), ids, scores, fresh)

    @classmethod
    def joined(cls, parts: list[NeighbourEntries]) -> NeighbourEntries:
        """Concatenate the entries of all ``parts``."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selector: np.ndarray) -> NeighbourEntries:
        """Select entries by index array or boolean mask."""
        return type(self)(*(column[selector] for column in self))

    def best(self, size: int) -> NeighbourEntries:
        """Deduplicate entries and return the top ``size`` per owner, by descending score.

        An entry stays fresh only if all of its duplicates are fresh.
        """
        pair_hashes = arrays.mix64(self.owners.view(np.uint64)) + self.ids.view(
            np.uint64
        )
        order = np.argsort(pair_hashes)
        run_starts, _ = arrays.find_runs(self.owners[order], self.ids[order])
        fresh = np.logical_and.reduceat(self.fresh[order], run_starts)
        distinct = self.take(order[run_starts])._replace(fresh=fresh)
        owner_rank = np.unique(distinct.owners, return_inverse=True)[1]
        order = np.argsort(
            (owner_rank << 32) - (distinct.scores * 2**30).astype(np.int64)
        )
        return distinct.take(
            order[arrays.index_within_run(distinct.owners[order]) < size]
        )

    def as_lists(self) -> pa.RecordBatch:
        """Group consecutive entries with the same owner into neighbour lists."""
        run_starts, counts = arrays.find_runs(self.owners)
        list_columns = [arrays.list_array(column, counts) for column in self[1:]]
        return pa.record_batch(
            [self.owners[run_starts], *list_columns], ["owner", *self._fields[1:]]
        )


def select_top_candidates(
    candidates: Iterable[NeighbourEntries], size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's candidate chunks and yield lists of the top ``size`` entries per owner.

    The buffer is flushed when full to bound memory, so an owner may appear in several lists.
    """
    buffer, n_buffered = [], 0
    for chunk in candidates:
        buffer.append(chunk)
        n_buffered += len(chunk.ids)
        if n_buffered >= _OFFERS_AT_ONCE:
            yield NeighbourEntries.joined(buffer).best(size).as_lists()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield NeighbourEntries.joined(buffer).best(size).as_lists()


def encode(vectors: np.ndarray) -> np.ndarray:
    """Quantize non-zero vectors to int8 codes, scaling each to a maximum magnitude of 127."""
    return np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )


def decode_unit_vectors(codes: arrays.ArrowColumn, dimensions: int) -> np.ndarray:
    """Decode a binary column into unit vectors. Each value may contain several codes."""
    vectors = (
        arrays.flatten_bytes(codes)[0]
        .view(np.int8)
        .reshape(-1, dimensions)
        .astype(np.float32)
    )
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def score_threshold_sql(size: int) -> str:
    """Return SQL for the score a candidate must exceed to enter a list of ``size`` entries."""
    return f"ifnull(get(scores, {size - 1}), float(-2))"


def init_neighbour_lists(owners: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each (``owner``, ``code``) row."""
    empty_arrays = (f"array() AS {name}" for name in NeighbourEntries._fields[1:])
    return owners.selectExpr("owner", *empty_arrays, "code")


def merge_candidates(
    lists: DataFrame, candidates: DataFrame, size: int, n_explored: int | None = None
) -> DataFrame:
    """Merge ``candidates`` into each owner's list, keeping the top ``size``. New entries are fresh.

    If the candidates came from only the first ``n_explored`` entries of each list, later entries
    keep their fresh flag. Each list carries its owner's ``code`` to avoid a join per iteration.
    Candidates are merged batch by batch, so a hub node can receive any number of them.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_output_batch(entries: NeighbourEntries) -> pa.RecordBatch:
            batch = entries.as_lists()
            batch_codes = [codes.pop(owner) for owner in batch["owner"].to_pylist()]
            return batch.append_column("code", pa.array(batch_codes, pa.binary()))

        codes: dict[int, bytes] = {}
        pending: list[NeighbourEntries] = []
        for batch in filter(len, batches):
            codes.update(
                zip(*batch.select(["owner", "code"]).drop_null().to_pydict().values())
            )
            top_entries = NeighbourEntries.joined(
                [*pending, NeighbourEntries.of(batch)]
            ).best(size)
            is_last_owner = top_entries.owners == batch["owner"][-1].as_py()
            pending = [top_entries.take(is_last_owner)]
            yield build_output_batch(top_entries.take(~is_last_owner))
        yield from map(build_output_batch, pending)

    fresh_sql = "array_repeat(false, size(ids))"
    if n_explored:
        fresh_sql = f"concat(slice({fresh_sql}, 1, {n_explored}), slice(fresh, {n_explored + 1}, {size}))"
    existing = lists.selectExpr("* EXCEPT (fresh)", f"{fresh_sql} AS fresh")
    by_owner = candidates.unionByName(existing, allowMissingColumns=True).repartition(
        "owner"
    )
    return by_owner.sortWithinPartitions("owner").mapInArrow(
        merge_partition, f"{LISTS}, code binary"
    )


def compute_update_rate(lists: DataFrame) -> float:
    """Return the fraction of entries that are fresh, or 0 if there are no entries."""
    rate_sql = "try_divide(sum(size(array_remove(fresh, false))), sum(size(fresh)))"
    return lists.selectExpr(rate_sql).first()[0] or 0.0
