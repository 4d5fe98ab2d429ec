"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass joins every node's incoming and
outgoing edges with the neighbours' vectors, then compares those neighbours pairwise. Neighbourhood
size is bounded, so the per-node cost of a pass is independent of table size. Identical vectors are
deduplicated into one node, so duplicates neither fill the neighbour lists nor disconnect the graph.

With random initialization alone, larger tables need more passes and produce a lower-quality graph.
The second pass therefore compares nodes near the same pivot to seed the remaining passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from heatledger.llm import arrays
from heatledger.llm import neighbour_lists as lists
from heatledger.llm.sampling import sample_distinct_rows
from heatledger.llm.tables import top_n_per_key, stored
from heatledger.llm.vectors import filter_valid_vectors
from heatledger.operators.skew import join_skewed

HAS_DIRECTION = "square > 0 AND square < double('inf')"

_INTRODUCTIONS = 6
_MEMBERS_AT_ONCE = 2**13

# Pivots are a bounded sample of the nodes. Each node is assigned to its nearest pivots' cells.
_LEAST_PIVOTS, _MOST_PIVOTS = 2**8, 2**13
_CELLS_PER_NODE = 12
_CELL_NODES = 2**11
_HAND_NODES = 2**12
_SCORES_AT_ONCE = 2**19


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index stored as three materialized tables.

    ``nodes`` holds each distinct vector and its ``code``, keyed by its smallest id. ``vectors`` maps
    every row to its ``node``. ``neighbourhoods`` holds the ``ids`` and ``codes`` of each node's
    neighbours, so each search step needs only one join.
    """

    vectors: DataFrame
    nodes: DataFrame
    neighbourhoods: DataFrame
    dimensions: int


def build_neighbour_graph(
    rows: DataFrame,
    degree: int = 24,
    max_passes: int | None = None,
    min_update_rate: float = 0.25,
) -> NeighbourGraph:
    """Build a cosine similarity graph with ``degree`` neighbours per vector.

    Iteration stops when the fraction of edges updated falls below ``min_update_rate``, or after
    ``max_passes``, which by default is logarithmic in the table size. Null, zero and non-finite
    vectors and null ids are excluded. Shorter vectors are zero-padded. For duplicate ids, the
    vector that sorts first is used.
    """
    vectors = stored(filter_valid_vectors(rows, HAS_DIRECTION), "vectors")
    dimensions = vectors.selectExpr("max(size(embedding))").first()[0] or 1
    nodes = top_n_per_key(vectors, "embedding", "vec_id").withColumnRenamed(
        "vec_id", "node"
    )
    nodes = stored(with_quantized_code(nodes.drop("rank"), dimensions), "nodes")
    vectors = join_skewed(
        vectors, nodes.select("embedding", "node"), ["embedding"], "inner"
    )
    vectors = stored(vectors.select("vec_id", "embedding", "square", "node"), "members")

    # Start with random neighbourhoods. Hash each node into two buckets so that they overlap.
    n_nodes = nodes.count()
    n_buckets = math.ceil(max(n_nodes, 1) / (4 * degree))
    members = nodes.selectExpr("*", "explode(array(0, 1)) AS deal").selectExpr(
        f"2 * pmod(xxhash64(node, deal), {n_buckets}) + deal AS centre",
        "node",
        "code",
        "true AS fresh",
        "float(-2) AS floor",
    )
    graph = lists.init_neighbour_lists(nodes.withColumnRenamed("node", "owner"))
    for pass_index in range(max_passes or n_nodes.bit_length() + 1):
        if pass_index == 0:
            candidates = _generate_neighbour_candidates(
                members, dimensions, degree, degree
            )
        elif pass_index == 1:
            candidates = _generate_initial_candidates(
                nodes, n_nodes, dimensions, math.ceil(degree / 2)
            )
        else:
            candidates = _generate_neighbour_candidates(
                _build_neighbourhoods(graph, degree), dimensions, _INTRODUCTIONS, degree
            )
        graph = stored(lists.merge_candidates(graph, candidates, degree), "graph")
        if lists.compute_update_rate(graph) < min_update_rate:
            break
    neighbourhoods = stored(
        _packed(_build_neighbourhoods(graph, degree)), "neighbourhoods"
    )
    return NeighbourGraph(vectors, nodes, neighbourhoods, dimensions)


def with_quantized_code(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add a ``code`` column that quantizes the first ``dimensions`` components of ``embedding``."""

    @arrow_udf("binary")
    def quantize(embeddings: pa.Array) -> pa.Array:
        matrix = arrays.to_padded_matrix(embeddings, dimensions).astype(float)
        matrix[~matrix.any(axis=1)] = 1
        return arrays.binary_array(
            lists.encode(matrix), np.full(len(embeddings), dimensions)
        )

    return vectors.withColumn("code", quantize(F.slice("embedding", 1, dimensions)))


def _generate_initial_candidates(
    nodes: DataFrame, n_nodes: int, dimensions: int, k: int
) -> DataFrame:
    """Generate candidates from each node's ``k`` nearest neighbours in each of its pivot cells.

    Oversized cells are salted into several buckets to bound the work per node.
    """
    n_pivots = min(
        max(n_nodes * _CELLS_PER_NODE // _CELL_NODES, _LEAST_PIVOTS), _MOST_PIVOTS
    )
    nodes = nodes.select("node", "code")
    pivots = lists.decode_unit_vectors(
        sample_distinct_rows(nodes, n_pivots, "node").toArrow()["code"], dimensions
    )

    @arrow_udf("array<bigint>")
    def assign_cells(codes: pa.Array) -> pa.Array:
        nearest, _ = _find_nearest(
            lists.decode_unit_vectors(codes, dimensions), pivots, _CELLS_PER_NODE
        )
        return arrays.list_array(
            nearest.ravel(), np.full(len(nearest), nearest.shape[1])
        )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch_by_key(batches, "hand"):
            for start, size in zip(*arrays.find_runs(rows["hand"].to_numpy())):
                bucket = rows.slice(start, size)
                ids = bucket["node"].to_numpy()
                vectors = lists.decode_unit_vectors(bucket["code"], dimensions)
                nearest, scores = _find_nearest(vectors, vectors, k + 1)
                source_ids = np.repeat(ids, nearest.shape[1])
                is_new = np.ones(nearest.size, bool)
                candidates = lists.NeighbourEntries(
                    source_ids, ids[nearest].ravel(), scores.ravel(), is_new
                )
                yield candidates.take(candidates.ids != source_ids).as_lists()

    assignments = stored(nodes.withColumn("cells", assign_cells("code")), "cells")
    members = assignments.selectExpr("node", "code", "explode(cells) AS cell")
    salt_sql = f"pmod(xxhash64(node, cell), ceil(count / {_HAND_NODES}))"
    salted = members.join(
        broadcast(members.groupBy("cell").count()), "cell"
    ).selectExpr(f"{salt_sql} * {n_pivots} + cell AS hand", "node", "code")
    partitioned = salted.repartition("hand").sortWithinPartitions("hand", "node")
    return partitioned.mapInArrow(generate_candidates, lists.LISTS)


def _find_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's ``k`` nearest candidates, unsorted."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int64)
    top_scores = np.empty((len(queries), k), np.float32)
    for chunk in arrays.chunk_slices(
        np.full(len(queries), len(candidates)), _SCORES_AT_ONCE
    ):
        scores = queries[chunk] @ candidates.T
        indices[chunk] = np.argpartition(scores, -k)[:, -k:]
        top_scores[chunk] = np.take_along_axis(scores, indices[chunk], 1)
    return indices, top_scores


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each ``centre`` with its neighbours and its top ``degree`` reverse neighbours."""
    edges = graph.selectExpr("owner", "inline(arrays_zip(ids, scores, fresh))")
    outgoing = edges.selectExpr("owner AS centre", "ids AS node", "fresh")
    incoming = top_n_per_key(edges, "ids", "scores DESC, owner", degree)
    incoming = incoming.selectExpr("ids AS centre", "owner AS node", "fresh")
    nodes = graph.selectExpr(
        "owner AS node", "code", f"{lists.score_threshold_sql(degree)} AS floor"
    )
    return join_skewed(outgoing.union(incoming), nodes, ["node"], "inner")


def _partition_by_centre(members: DataFrame) -> DataFrame:
    return members.repartition("centre").sortWithinPartitions("centre", "node", "fresh")


def _deduplicate_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield complete neighbourhoods, deduplicating nodes that are linked in both directions."""
    for rows in arrays.rebatch_by_key(batches, "centre"):
        yield rows.take(
            arrays.find_runs(rows["centre"].to_numpy(), rows["node"].to_numpy())[0]
        )


def _generate_neighbour_candidates(
    members: DataFrame, dimensions: int, k: int, degree: int
) -> DataFrame:
    """Find each member's ``k`` nearest candidates per neighbourhood, skipping pairs already compared."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[lists.NeighbourEntries]:
        for rows in _deduplicate_members(batches):
            starts, sizes = arrays.find_runs(rows["centre"].to_numpy())
            for chunk in arrays.chunk_slices(sizes, _MEMBERS_AT_ONCE):
                chunk_rows = rows.slice(starts[chunk.start], sizes[chunk].sum())
                yield _local_join(chunk_rows, sizes[chunk], dimensions, k)

    return _partition_by_centre(members).mapInArrow(
        lambda batches: lists.select_top_candidates(
            generate_candidates(batches), degree
        ),
        lists.LISTS,
    )


def _local_join(
    rows: pa.Table, sizes: np.ndarray, dimensions: int, k: int
) -> lists.NeighbourEntries:
    is_valid = np.arange(sizes.max()) < sizes[:, None]

    def pad(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*is_valid.shape, *values.shape[1:]), values.dtype)
        padded[is_valid] = values
        return padded

    nodes, is_new, thresholds = (
        pad(rows[name].to_numpy()) for name in ("node", "fresh", "floor")
    )
    vectors = pad(lists.decode_unit_vectors(rows["code"], dimensions))
    pair_mask = (
        (is_new[:, :, None] | is_new[:, None])
        & is_valid[:, :, None]
        & is_valid[:, None]
    )
    pair_mask &= ~np.eye(sizes.max(), dtype=bool)
    scores = np.where(pair_mask, vectors @ vectors.swapaxes(1, 2), np.float32(-3))
    kth_scores = np.sort(scores)[:, :, max(sizes.max() - k, 0), None]
    group, src, dst = np.nonzero(
        (scores >= kth_scores) & (scores > thresholds[:, :, None])
    )
    return lists.NeighbourEntries(
        nodes[group, src],
        nodes[group, dst],
        scores[group, src, dst],
        np.ones(len(src), bool),
    )


def _packed(members: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _deduplicate_members(batches):
            starts, sizes = arrays.find_runs(rows["centre"].to_numpy())
            codes, offsets = arrays.flatten_bytes(rows["code"])
            yield pa.record_batch(
                {
                    "node": rows["centre"].to_numpy()[starts],
                    "ids": arrays.list_array(rows["node"].to_numpy(), sizes),
                    "codes": arrays.binary_array(codes, sizes * offsets[1]),
                }
            )

    return _partition_by_centre(members).mapInArrow(
        pack, "node bigint, ids array<bigint>, codes binary"
    )
