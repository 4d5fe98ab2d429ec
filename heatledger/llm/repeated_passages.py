"""Deduplicate passages across documents using run-length BWT indexes.

The corpus is too large to index in one task, so it is partitioned by content. Each text window has
an anchor hash, which is the same for identical windows. The *owner* of an anchor is the document
with the smallest id that contains it. Owner passages are indexed per shard, and passages from later
documents probe their owner's index. A window is a duplicate if its matching statistic reaches the
window length. Windows whose anchor occurs in only one document cannot be duplicates and are skipped.

A window that is missing from its owner may still occur in another earlier document, where it is
also unmatched. Unmatched windows are therefore reprocessed with finer anchors until none remain.
Hashes are only used for partitioning, so collisions cannot affect the result.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from heatledger.functions.sql_text import named_columns
from heatledger.llm import arrays
from heatledger.llm.anchors import AnchorHasher
from heatledger.llm.run_length_index import RunLengthIndex
from heatledger.llm.tables import constant_table, stored
from heatledger.operators.skew import join_skewed

_CHUNK_SCHEMA = "doc_id bigint, variant bigint, start bigint, data binary"
_MATCH_SCHEMA = f"{_CHUNK_SCHEMA}, end bigint, source_id bigint"
_LIST_COLUMNS = ("hashes", "owners", "sections")
_REMOVAL_SCHEMA = (
    "kept binary, spans array<struct<start: bigint, end: bigint, source_id: bigint>>"
)

_CHUNK_WINDOWS = 2**16
_PASSAGE_WINDOWS = 2**9
_STREAM_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TaskSizes:
    """Target bytes per task for anchoring, indexing and probing. These do not affect results."""

    anchored: int = 2**22
    indexed: int = 2**17
    streamed: int = 2**22


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, task_sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the remaining UTF-8 bytes as
    ``kept``, and the maximal removed ``spans``. Each span carries the id of a source document that
    contains its start. Removal is byte-based and may split a multi-byte character. Null text is
    treated as empty. Rows with the same id are processed independently and never compared with each
    other. Rows with a null id are left intact and never used as a source.
    """
    if length < 16:
        raise ValueError("passages must be at least 16 bytes long")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS variant",
        "binary(ifnull(text, '')) AS data",
    )
    chunk_starts = f"sequence(0L, length(data) - {length}, {_CHUNK_WINDOWS})"
    chunks = (
        texts.filter(f"doc_id IS NOT NULL AND length(data) >= {length}")
        .selectExpr("*", f"explode({chunk_starts}) AS start")
        .withColumn(
            "data", expr(f"substring(data, start + 1, {_CHUNK_WINDOWS + length - 1})")
        )
    )
    matches = constant_table(docs.sparkSession, [], _MATCH_SCHEMA)
    for attempt in itertools.count():
        n_bytes = chunks.selectExpr("sum(length(data))").first()[0]
        if not n_bytes:
            return _remove_matches(texts, matches)
        n_blocks = math.ceil(n_bytes / task_sizes.anchored)
        passages = stored(
            _find_shared_passages(chunks, AnchorHasher(length, attempt), n_blocks),
            "passages",
        )
        results = stored(_match_passages(passages, length, task_sizes), "matches")
        matches = matches.unionByName(results.filter("source_id IS NOT NULL"))
        chunks = results.filter("source_id IS NULL").drop("end", "source_id")


def _find_shared_passages(
    chunks: DataFrame, hasher: AnchorHasher, n_blocks: int
) -> DataFrame:
    """Return runs of windows whose anchors occur in multiple documents, with their ``owner``.

    Anchors are deduplicated per block and shuffled by hash bucket, and the shared ones are joined
    back to their blocks. This limits skew: even an anchor that occurs in every document adds only
    one entry per block. ``section`` locates the anchor's first occurrence in its owner, so that a
    very long owner is spread across many shards.
    """

    def extract_anchors(block: pa.Table) -> pa.Table:
        return _extract_block_anchors(block, hasher, n_blocks)

    def extract_passages(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return _extract_passages(block, shared_anchors, hasher)

    n_partitions = max(n_blocks, chunks.sparkSession.sparkContext.defaultParallelism)
    with_block = chunks.withColumn(
        "block", expr(f"pmod(xxhash64(doc_id, start), {n_blocks})")
    )
    by_block = with_block.repartition(n_partitions, "block").groupBy("block")
    anchor_schema = "block bigint, hashes array<bigint>, owners array<bigint>, sections array<smallint>"
    block_anchors = by_block.applyInArrow(
        extract_anchors, f"bucket bigint, {anchor_schema}"
    )
    shared_anchors = block_anchors.groupBy("bucket").applyInArrow(
        _resolve_anchor_owners, anchor_schema
    )
    cogrouped = by_block.cogroup(shared_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        extract_passages, f"{_CHUNK_SCHEMA}, owner bigint, section smallint"
    )


def _extract_block_anchors(
    block: pa.Table, hasher: AnchorHasher, n_buckets: int
) -> pa.Table:
    """Return a block's distinct anchors, each with its smallest document id.

    The low bit of the hash is set if the anchor occurs in multiple documents of the block.
    """
    data, offsets = arrays.flatten_bytes(block["data"])
    starts, _, hashes = hasher.of(data, offsets)
    order = np.argsort(hashes)
    rows = arrays.counts_to_parent_indices(np.diff(np.searchsorted(starts, offsets)))[
        order
    ]
    ids, sections = (
        block["doc_id"].to_numpy(),
        block["start"].to_numpy() // _CHUNK_WINDOWS,
    )
    run_starts, sizes = arrays.find_runs(hashes[order])
    owners, sections, is_shared = _find_first_occurrences(
        ids[rows], sections.astype(np.int16)[rows], run_starts, sizes
    )
    hashes = hashes[order[run_starts]] + is_shared
    bucket = (hashes >> 32) * n_buckets >> 31
    run_starts, counts = arrays.find_runs(bucket)
    # Sorted owner ids compress much better in the shuffle.
    order = np.lexsort((owners, bucket))
    list_columns = (
        arrays.list_array(values[order], counts)
        for values in (hashes, owners, sections)
    )
    columns = [
        bucket[run_starts],
        pa.repeat(block["block"][0], len(run_starts)),
        *list_columns,
    ]
    return pa.table(columns, ["bucket", "block", *_LIST_COLUMNS])


def _resolve_anchor_owners(reports: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple documents, with their global owners."""
    (flagged_hashes, counts), (ids, _), (sections, _) = (
        arrays.flatten_lists(reports[c]) for c in _LIST_COLUMNS
    )
    order = np.argsort(flagged_hashes)
    run_starts, sizes = arrays.find_runs(flagged_hashes[order] >> 1)
    owners, sections, is_shared = _find_first_occurrences(
        ids[order], sections[order], run_starts, sizes
    )
    is_shared |= flagged_hashes[order[run_starts + sizes - 1]] & 1 == 1
    anchor_idx = np.empty_like(order)
    anchor_idx[order] = arrays.counts_to_parent_indices(sizes)
    mask = is_shared[anchor_idx]
    counts = np.add.reduceat(
        mask, arrays.counts_to_offsets(counts)[:-1], dtype=np.int64
    )
    shared_anchors = (
        flagged_hashes[mask] & ~1,
        owners[anchor_idx[mask]],
        sections[anchor_idx[mask]],
    )
    list_columns = (arrays.list_array(values, counts) for values in shared_anchors)
    return pa.table(
        [reports["block"], *list_columns], ["block", *_LIST_COLUMNS]
    ).filter(counts > 0)


def _find_first_occurrences(
    ids: np.ndarray, sections: np.ndarray, run_starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's smallest id, that id's first section, and whether the run has other ids."""
    owners = np.minimum.reduceat(ids, run_starts)
    is_non_owner = ids != np.repeat(owners, sizes)
    owner_sections = np.where(is_non_owner, np.iinfo(sections.dtype).max, sections)
    first_sections = np.minimum.reduceat(owner_sections, run_starts)
    return owners, first_sections, np.logical_or.reduceat(is_non_owner, run_starts)


def _extract_passages(
    block: pa.Table, shared_anchors: pa.Table, hasher: AnchorHasher
) -> pa.Table:
    data, offsets = arrays.flatten_bytes(block["data"])
    starts, sizes, hashes = hasher.of(data, offsets)
    shared_hashes, owners, sections = (
        arrays.flatten_lists(shared_anchors[name])[0] for name in _LIST_COLUMNS
    )
    anchor_idx = pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    starts = starts[anchor_idx >= 0]
    sizes = sizes[anchor_idx >= 0]
    anchor_idx = anchor_idx[anchor_idx >= 0]

    adjacency_key = starts - arrays.counts_to_offsets(sizes)[:-1]
    run_starts, _ = arrays.find_runs(
        owners[anchor_idx], sections[anchor_idx], adjacency_key
    )
    starts = starts[run_starts]
    sizes = np.add.reduceat(sizes, run_starts)
    anchor_idx = anchor_idx[run_starts]
    n_splits = -(-sizes // _PASSAGE_WINDOWS)
    run = arrays.counts_to_parent_indices(n_splits)
    split_offsets = _PASSAGE_WINDOWS * arrays.ranges(0, n_splits)
    n_bytes = (
        np.minimum(sizes[run] - split_offsets, _PASSAGE_WINDOWS) + hasher.length - 1
    )
    passages = _slice_chunks(block, data, offsets, starts[run] + split_offsets, n_bytes)
    return pa.table(
        {
            **passages,
            "owner": owners[anchor_idx[run]],
            "section": sections[anchor_idx[run]],
        }
    )


def _match_passages(
    passages: DataFrame, length: int, task_sizes: TaskSizes
) -> DataFrame:
    """Split non-owner passages into matched spans, which have a ``source_id``, and unmatched spans.

    Shards with a large probe side are salted by ``lane``, and their index is built once per lane.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        is_owner = pc.equal(shard["doc_id"], shard["owner"])
        build_side = (
            shard.filter(is_owner)
            .group_by(["doc_id", "data"], use_threads=False)
            .aggregate([])
        )
        probe_side = shard.filter(pc.invert(is_owner))
        index = RunLengthIndex(*arrays.flatten_bytes(build_side["data"]), length)
        slices = [
            *arrays.chunk_slices(
                arrays.byte_lengths(probe_side["data"]), _STREAM_BATCH_BYTES
            )
        ]
        owner_ids = build_side["doc_id"].to_numpy()
        return pa.concat_tables(
            _probe_index(probe_side[batch], index, owner_ids, length)
            for batch in slices or [slice(0)]
        )

    build_df = passages.filter("doc_id = owner")
    probe_df = passages.filter("doc_id != owner")
    n_shards = math.ceil(
        (build_df.selectExpr("sum(length(data))").first()[0] or 1) / task_sizes.indexed
    )
    shard_col = expr(f"pmod(xxhash64(owner, section), {n_shards})").alias("shard")
    salt_counts = probe_df.groupBy(shard_col).agg(
        *named_columns(lanes=f"ceil(sum(length(data)) / {task_sizes.streamed})")
    )
    probe_salt_expr = "array(pmod(xxhash64(doc_id, start), lanes))"
    salts_expr = f"if(doc_id = owner, sequence(0, lanes - 1), {probe_salt_expr})"
    return (
        join_skewed(passages.select("*", shard_col), salt_counts, ["shard"], "inner")
        .selectExpr("*", f"explode({salts_expr}) AS lane")
        .groupBy("shard", "lane")
        .applyInArrow(match_shard, _MATCH_SCHEMA)
    )


def _probe_index(
    passages: pa.Table, index: RunLengthIndex, owner_ids: np.ndarray, length: int
) -> pa.Table:
    data, offsets = arrays.flatten_bytes(passages["data"])
    match_lengths, source_idx = index.matching_statistics(data, offsets)
    counts = np.diff(offsets) - length + 1
    windows = arrays.ranges(offsets[:-1], counts)
    run_starts, sizes = arrays.find_runs(
        arrays.counts_to_parent_indices(counts), match_lengths[windows] == length
    )
    starts = windows[run_starts]
    n_bytes = sizes + length - 1
    is_unmatched = match_lengths[starts] < length
    runs = _slice_chunks(passages, data, offsets, starts, n_bytes * is_unmatched)
    source_ids = pa.array(
        owner_ids.take(source_idx[starts], mode="clip"), mask=is_unmatched
    )
    return pa.table({**runs, "end": runs["start"] + n_bytes, "source_id": source_ids})


def _slice_chunks(
    chunks: pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    """Return the columns of new chunks sliced from the flattened bytes of ``chunks``."""
    row = np.searchsorted(offsets, starts, "right") - 1
    return {
        "doc_id": chunks["doc_id"].to_numpy()[row],
        "variant": chunks["variant"].to_numpy()[row],
        "start": chunks["start"].to_numpy()[row] + starts - offsets[row],
        "data": arrays.binary_array(data[arrays.ranges(starts, sizes)], sizes),
    }


def _remove_matches(texts: DataFrame, matches: DataFrame) -> DataFrame:
    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(data: pa.Array, matched_spans: pa.Array) -> pa.Array:
        cleaned_texts, merged_spans = [], []
        for text, sorted_spans in zip(data, matched_spans):
            text, spans = text.as_py(), []
            for span in sorted_spans.as_py() or ():
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            boundaries = [
                0,
                *(span[key] for span in spans for key in ("start", "end")),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in itertools.batched(boundaries, 2)
                )
            )
            merged_spans.append(spans)
        return arrays.struct_array(
            kept=pa.array(cleaned_texts, pa.binary()),
            spans=pa.array(merged_spans, matched_spans.type),
        )

    spans_df = matches.groupBy("doc_id", "variant").agg(
        *named_columns(found="array_sort(collect_set(struct(start, end, source_id)))")
    )
    return (
        texts.join(spans_df, ["doc_id", "variant"], "left")
        .withColumn("cut", remove_spans("data", "found"))
        .selectExpr("doc_id", "bigint(length(data)) AS n_bytes", "cut.*")
    )
