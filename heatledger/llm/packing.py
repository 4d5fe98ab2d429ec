"""Best-fit packing of documents into training sequences, keeping related documents apart.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Chunks are hash-partitioned into shards of bounded size, which spreads a
hot source or cluster evenly across shards. Each shard is then packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatledger.llm.tables import stored

_CHUNK_COLUMNS = ("doc_id", "copy", "token_start", "n_tokens", "source", "cluster")


def pack_best_fit(
    docs: DataFrame, capacity: int = 2048, shard_pieces: int = 8192
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to sequences.

    No sequence exceeds ``capacity`` tokens or contains two chunks from the same source or duplicate
    cluster. Returns one row per chunk: the four input columns (``n_tokens`` is now the chunk's
    length), its ``token_start`` in the document, its ``sequence_id`` and its ``sequence_start``.

    Duplicate rows are all packed and are numbered by ``copy``. A null source or cluster never
    conflicts, and a null id is packed like any other. Documents with a null or non-positive token
    count produce no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    doc_lengths = docs.selectExpr(
        "doc_id", "bigint(n_tokens) AS length", "source", "cluster"
    )
    doc_lengths = stored(
        doc_lengths.groupBy(*doc_lengths.columns).count(), "lengths"
    ).filter("length > 0")
    n_chunks = (
        doc_lengths.selectExpr(f"sum(count * ceil(length / {capacity}))").first()[0]
        or 1
    )
    n_shards = math.ceil(n_chunks / shard_pieces)
    chunks = (
        doc_lengths.selectExpr("*", "explode(sequence(0, count - 1)) AS copy")
        .selectExpr("*", f"explode(sequence(0, length - 1, {capacity})) AS token_start")
        .selectExpr("*", f"least(length - token_start, {capacity}) AS n_tokens")
        .select(*_CHUNK_COLUMNS)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_for_packing(shard)
        item_columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bin_ids, offsets = np.array(
            [*best_fit(zip(*item_columns), capacity)], np.int64
        ).T
        return (
            shard.select(_CHUNK_COLUMNS)
            .append_column(
                "sequence_id", pa.array(bin_ids * n_shards + shard["shard"].to_numpy())
            )
            .append_column("sequence_start", pa.array(offsets))
        )

    output_schema = f"{chunks.schema.toNullable().toDDL()}, sequence_id bigint, sequence_start bigint"
    sharded = chunks.selectExpr(
        "*", f"pmod(xxhash64({', '.join(_CHUNK_COLUMNS)}), {n_shards}) AS shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)


def _sort_for_packing(shard: pa.Table) -> pa.Table:
    """Sort chunks by descending length, with those from the most frequent source first.

    Each chunk from that source needs a separate sequence. If they were packed last, the existing
    sequences would already be full.
    """
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _CHUNK_COLUMNS)]
    )
    source_ids = shard["source"].combine_chunks().dictionary_encode().indices
    top_source_id = np.bincount(source_ids.drop_null(), minlength=1).argmax()
    return shard.take(
        np.argsort(source_ids.fill_null(-1).to_numpy() != top_source_id, kind="stable")
    )


def best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and the offset within that bin for each (size, source, cluster) item.

    Open bins are sorted by remaining capacity and track their sources and clusters in two bitmasks.
    The search starts at the first bin with enough space and stops at the first without a conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    source_bits = {None: 0}
    cluster_bits = {None: 0}
    n_bins = 0
    for size, source, cluster in items:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_id, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
