"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

An extra coordinate maps all data vectors onto a sphere, where maximizing the inner product is
equivalent to minimizing distance (Bachrach et al., 2014). Queries and data are then assigned to the
cell of their nearest pivot. Per-cell statistics bound the distance from each pivot to the nearest
neighbours of its queries. Adjacent cells are grouped, and only data within the search radius of a
group's cells is replicated to that group (Lu et al., "Efficient Processing of k Nearest Neighbor
Joins using MapReduce", 2012). Unclustered data cannot be pruned, in which case this degrades to a
block nested-loop join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, get, lit

from heatledger.functions.sql_text import named_columns
from heatledger.llm import arrays
from heatledger.llm.sampling import sample_distinct_rows
from heatledger.llm.tables import constant_table, top_n_per_key, stored
from heatledger.llm.vectors import rank_top_k, filter_valid_vectors

# Only pivots and per-cell statistics are collected or broadcast.
MAX_PIVOTS = 1024

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORE_BATCH_SIZE = 2**20
_FITS_IN_LONG = f"square < {2.0**63 * (1 - 1e-9)}"


def quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x to floor(scale * x), or null if non-finite or out of range."""
    scaled_expr = f"{scale} * double(x)"
    quantized_expr = f"transform(embedding, x -> if(abs({scaled_expr}) < {2.0**62}, floor({scaled_expr}), NULL))"
    return df.selectExpr("vec_id", f"{quantized_expr} AS embedding")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_task: int = 1024,
    vectors_per_task: int = 16384,
) -> DataFrame:
    """Find the ``k`` integer vectors with the highest inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id, and a
    query never matches its own id. Rows are dropped if the id, the vector or any component is null,
    or if the squared norm overflows a long. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically smallest vector.
    """
    groups = build_voronoi_groups(queries, data, k, queries_per_task)
    if groups is None:
        return rank_top_k(constant_table(data.sparkSession, [], _SCORES_SCHEMA), k)
    queries, candidates, sphere = groups

    def score_group(query_table: pa.Table, blocks: pa.Table) -> pa.Table:
        return _compute_top_k_scores(query_table, blocks, sphere, k)

    # Salt large groups into a grid of tasks: queries are split by `part` and data by `lane`.
    query_splits = queries.groupBy("group").agg(
        *named_columns(parts=f"ceil(count(*) / {queries_per_task})")
    )
    data_splits = candidates.groupBy("group").agg(
        *named_columns(lanes=f"ceil(sum(size(ids)) / {vectors_per_task})")
    )
    grid_sizes = broadcast(stored(query_splits.join(data_splits, "group"), "grids"))
    salted_queries = queries.join(grid_sizes, "group").selectExpr(
        "group",
        "pmod(xxhash64(vec_id), parts) AS part",
        "explode(sequence(0, lanes - 1)) AS lane",
        "vec_id",
        "embedding",
    )
    salted_data = candidates.join(grid_sizes, "group").selectExpr(
        "group",
        "explode(sequence(0, parts - 1)) AS part",
        "pmod(xxhash64(ids[0]), lanes) AS lane",
        "ids",
        "components",
    )
    keys = ("group", "part", "lane")
    scores = (
        salted_queries.groupBy(*keys)
        .cogroup(salted_data.groupBy(*keys))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return rank_top_k(scores, k)


@dataclass(frozen=True)
class Sphere:
    """The unit sphere on which distances are computed. ``radius`` is the largest data vector norm."""

    dimensions: int
    radius: float

    @property
    def component_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every data vector component."""
        return np.min_scalar_type(-math.ceil(self.radius) - 1)

    def place_data(self, column: arrays.ArrowColumn) -> np.ndarray:
        """Map data vectors onto the sphere by scaling them and appending a coordinate."""
        scaled = arrays.to_padded_matrix(column, self.dimensions) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def place_queries(self, column: arrays.ArrowColumn) -> np.ndarray:
        """Normalize queries and append a zero coordinate. A query's norm does not affect ranking."""
        padded = arrays.to_padded_matrix(column, self.dimensions + 1).astype(float)
        return padded / np.maximum(np.linalg.norm(padded, axis=1, keepdims=True), 1)


def build_voronoi_groups(
    queries: DataFrame, data: DataFrame, k: int, group_size: int
) -> tuple[DataFrame, DataFrame, Sphere] | None:
    """Assign each query a ``group`` and build blocks of candidate vectors for each group.

    Cells are grouped until they hold ``group_size`` queries. Returns None if either side is empty.
    """
    queries = stored(filter_valid_vectors(queries, _FITS_IN_LONG), "queries")
    data = stored(filter_valid_vectors(data, _FITS_IN_LONG), "vectors")
    aggregates = named_columns(
        rows="count(*)", width="max(size(embedding))", square="max(square)"
    )
    query_stats = queries.agg(*aggregates).first()
    data_stats = data.agg(*aggregates).first()
    if not query_stats.rows or not data_stats.rows:
        return None
    sphere = Sphere(
        max(query_stats.width, data_stats.width, 1),
        math.sqrt(max(data_stats.square, 1)),
    )
    n_pivots = min(math.ceil(math.sqrt(query_stats.rows)), MAX_PIVOTS)
    sample = sample_distinct_rows(queries, 8 * n_pivots, "vec_id").toArrow()
    pivots = _select_pivots(sphere.place_queries(sample["embedding"]), n_pivots)

    def assign_cells(df: DataFrame, project) -> DataFrame:
        @arrow_udf("cell bigint, distance double")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = _pairwise_distances(project(vectors), pivots)
            return arrays.struct_array(
                cell=distances.argmin(1), distance=distances.min(1)
            )

        return df.withColumn("own", find_nearest_pivot("embedding")).select(
            "vec_id", "embedding", "own.*"
        )

    queries = stored(assign_cells(queries, sphere.place_queries), "query-cells")
    cell_stats = (
        queries.groupBy("cell")
        .agg(*named_columns(radius="max(distance)", size="count(*)"))
        .toArrow()
    )
    # Keep k + 1 vectors per cell, since one of them may be the query itself.
    pivot_neighbours = top_n_per_key(
        assign_cells(data, sphere.place_data), "cell", "distance", k + 1
    )
    pivot_distances = _pairwise_distances(pivots, pivots)
    search_radii = _compute_search_radii(
        pivot_distances,
        cell_stats,
        pivot_neighbours.select("cell", "distance").toArrow(),
        k + 1,
    )
    cell_to_group = _group_adjacent_cells(pivot_distances, cell_stats, group_size)

    def replicate_to_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = arrays.to_padded_matrix(batch["embedding"], sphere.dimensions)
            vectors = vectors.astype(sphere.component_type)
            in_radius = (
                _pairwise_distances(pivots, sphere.place_data(batch["embedding"]))
                <= search_radii[:, None]
            )
            for group in np.unique(cell_to_group):
                if (
                    is_candidate := in_radius[cell_to_group == group].any(axis=0)
                ).any():
                    block = [
                        [group],
                        [ids[is_candidate]],
                        [vectors[is_candidate].tobytes()],
                    ]
                    yield pa.record_batch(block, ["group", "ids", "components"])

    candidates = data.mapInArrow(
        replicate_to_groups, "group bigint, ids array<bigint>, components binary"
    )
    group_col = get(lit(cell_to_group.tolist()), col("cell").cast("int")).cast("bigint")
    return queries.withColumn("group", group_col), candidates, sphere


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)


def _select_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal to keep the maximum cell radius small."""
    pivot_idx = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(n_pivots):
        pivot_idx.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, points[pivot_idx[-1:]])[:, 0]
        )
    return points[pivot_idx]


def _compute_search_radii(
    pivot_distances: np.ndarray,
    cell_stats: pa.Table,
    pivot_neighbours: pa.Table,
    k: int,
) -> np.ndarray:
    """Bound the distance from each pivot to the k nearest neighbours of its queries.

    If k vectors are within d of the pivot and its queries within r, each query has k vectors within
    d + r, so no result is farther than d + 2r from the pivot. A small tolerance covers rounding.
    """
    neighbour_cells = pivot_neighbours["cell"].to_numpy()
    distances = pivot_neighbours["distance"].to_numpy()
    search_radii = np.full(len(pivot_distances), -np.inf)
    for cell, radius in zip(
        cell_stats["cell"].to_numpy(), cell_stats["radius"].to_numpy()
    ):
        upper_bounds = np.append(
            pivot_distances[cell, neighbour_cells] + distances, np.full(k, np.inf)
        )
        search_radii[cell] = (
            np.partition(upper_bounds, k - 1)[k - 1] + 2 * radius + 1e-5
        )
    return search_radii


def _group_adjacent_cells(
    pivot_distances: np.ndarray, cell_stats: pa.Table, group_size: int
) -> np.ndarray:
    """Group cells along a nearest-neighbour path of pivots, split every ``group_size`` queries."""
    path = [0]
    visited = np.arange(len(pivot_distances)) == 0
    while not visited.all():
        path.append(np.where(visited, np.inf, pivot_distances[path[-1]]).argmin())
        visited[path[-1]] = True
    query_counts, groups = np.zeros((2, len(pivot_distances)), np.int64)
    query_counts[cell_stats["cell"].to_numpy()] = cell_stats["size"].to_numpy()
    groups[path] = arrays.counts_to_offsets(query_counts[path])[:-1] // group_size
    return groups


def _compute_top_k_scores(
    query_table: pa.Table, blocks: pa.Table, sphere: Sphere, k: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64),) * 3]
    if len(query_table) and len(blocks):
        ids = arrays.flatten_lists(blocks["ids"])[0]
        vectors = arrays.flatten_bytes(blocks["components"])[0].view(
            sphere.component_type
        )
        by_id = np.argsort(ids)
        query_ids = query_table["vec_id"].to_numpy()
        queries = arrays.to_padded_matrix(query_table["embedding"], sphere.dimensions)
        # float64 matrix multiplication is much faster, and exact if every sum fits in 53 bits.
        fits_in_double = np.linalg.norm(queries, axis=1).max() * sphere.radius < 2**52
        dtype = np.float64 if fits_in_double else np.int64
        ids, vectors = ids[by_id], vectors.reshape(len(ids), -1)[by_id].astype(dtype)
        for batch in arrays.chunk_slices(
            np.full(len(queries), len(ids)), _SCORE_BATCH_SIZE
        ):
            scores = queries[batch].astype(dtype) @ vectors.T
            cutoff_idx = max(len(ids) - k - 1, 0)
            row, column = np.nonzero(
                scores >= np.partition(scores, cutoff_idx)[:, cutoff_idx, None]
            )
            order = np.lexsort((-scores[row, column], row))
            order = order[query_ids[batch][row[order]] != ids[column[order]]]
            top_k = order[arrays.index_within_run(row[order]) < k]
            row, column = row[top_k], column[top_k]
            results.append(
                (
                    query_ids[batch][row],
                    ids[column],
                    scores[row, column].astype(np.int64),
                )
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
