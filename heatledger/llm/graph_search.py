"""Approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of the best nodes seen so far. Every iteration joins the beam's unexpanded
nodes with their neighbourhoods and keeps the top candidates, until the beams converge. All queries
are processed together, and the graph never has to fit on a single machine.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, collect_list

from heatledger.llm import arrays
from heatledger.llm import neighbour_lists as lists
from heatledger.llm.neighbour_graph import (
    HAS_DIRECTION,
    NeighbourGraph,
    with_quantized_code,
)
from heatledger.llm.sampling import sample_distinct_rows
from heatledger.llm.tables import top_n_per_key, stored
from heatledger.llm.vectors import inner_product, rank_top_k, filter_valid_vectors
from heatledger.operators.skew import join_skewed, split_by_bitmap_filter

# Number of random entry nodes shipped in the task closure. Searches start from the nearest ones.
ENTRY_NODES = 1024

BEAM = 384

_STARTS = 16
_LEAST_BEAM_PER_RESULT = 6
_FIRST_REACH = 32
_VISITS_AT_ONCE = 2**11

log = logging.getLogger(__name__)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity, ties go to the smaller id, and a query's own id is
    excluded. A wider ``beam`` improves recall. The search stops once the fraction of unexpanded
    beam entries is at most ``tolerance``. Queries pass the same validity filter as graph vectors.
    """
    beam = max(beam, _LEAST_BEAM_PER_RESULT * k)
    queries = with_quantized_code(
        filter_valid_vectors(queries, HAS_DIRECTION), graph.dimensions
    )
    queries = stored(queries.withColumnRenamed("vec_id", "owner"), "queries")
    beams = lists.init_neighbour_lists(queries)
    beams = stored(
        lists.merge_candidates(beams, _starts(graph, queries), beam), "beams"
    )
    # Most early entries are soon evicted, so the first iterations expand only the top ones.
    expansion_limit = _FIRST_REACH
    while lists.compute_update_rate(beams) > tolerance:
        candidates = _expand_beams(graph, beams, beam, expansion_limit)
        beams = stored(
            lists.merge_candidates(beams, candidates, beam, expansion_limit), "beams"
        )
        expansion_limit = min(3 * expansion_limit, beam)

    # Quantized codes cannot order near-identical vectors, so rescore every candidate within the
    # quantization error of the k-th result by exact cosine. One entry may be the query itself.
    max_error = sum(
        _max_quantization_error(df, graph.dimensions) for df in (graph.nodes, queries)
    )
    rerank_candidates = (
        beams.selectExpr(
            "*", f"{lists.score_threshold_sql(k + 1)} - {2 * max_error}D AS bar"
        )
        .selectExpr("owner", "bar", "inline(arrays_zip(ids, scores)) AS (node, coded)")
        .filter("coded >= bar")
        .select("owner", "node")
    )
    query_vectors = queries.selectExpr(
        "owner", "embedding AS query", "square AS query_square"
    )
    cosine = (
        f"{inner_product('query', 'embedding')} / (sqrt(query_square) * sqrt(square))"
    )
    scored = join_skewed(rerank_candidates, graph.nodes, ["node"], "inner").join(
        query_vectors, "owner"
    )
    return _rank_results(
        graph, scored.selectExpr("owner AS query_id", "node", f"{cosine} AS score"), k
    )


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.93,
    beam: int = BEAM,
) -> DataFrame:
    """Run :func:`search_graph`, doubling the beam until measured recall reaches ``target_recall``.

    The width is tuned on the ground truth sample to avoid searching all queries with a beam that is
    too narrow. If a wider beam does not improve recall, the graph itself is too sparse and a
    warning is logged.
    """
    ground_truth = sample_ground_truth(graph, queries, k)
    if queries.count() > 4 * len(ground_truth):
        sample = queries.filter(col("vec_id").isin(list(ground_truth)))
        _, beam = _tune_beam_width(graph, sample, k, ground_truth, target_recall, beam)
    return _tune_beam_width(graph, queries, k, ground_truth, target_recall, beam)[0]


def sample_ground_truth(
    graph: NeighbourGraph, queries: DataFrame, k: int, max_queries: int = 512
) -> dict[int, list[float]]:
    """Compute the exact top ``k`` scores by brute force for up to ``max_queries`` random queries."""
    sample = sample_distinct_rows(
        filter_valid_vectors(queries, HAS_DIRECTION), max_queries, "vec_id"
    )
    dimensions = graph.dimensions

    def to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        norms = np.sqrt(rows["square"].to_numpy())
        return arrays.to_padded_matrix(rows["embedding"], dimensions) / norms[:, None]

    sample = sample.withColumn(
        "embedding", F.slice("embedding", 1, dimensions)
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_unit_vectors(sample)

    def find_nearest_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = query_vectors @ to_unit_vectors(batch).T
            top_indices = np.argpartition(-scores, min(k, len(batch) - 1))[:, : k + 1]
            columns = [
                np.repeat(query_ids, top_indices.shape[1]),
                batch["node"].to_numpy()[top_indices].ravel(),
                np.take_along_axis(scores, top_indices, 1).ravel(),
            ]
            yield pa.record_batch(columns, ["query_id", "node", "score"])

    scored = graph.nodes.mapInArrow(
        find_nearest_nodes, "query_id bigint, node bigint, score double"
    )
    top_nodes = top_n_per_key(scored, "query_id", "score DESC", k + 1).drop("rank")
    return _scores_by_query(_rank_results(graph, top_nodes, k))


def measure_recall(found: DataFrame, ground_truth: dict[int, list[float]]) -> float:
    """Return the recall of ``found`` against :func:`sample_ground_truth`. Ties count as hits."""
    found_scores = _scores_by_query(
        found.filter(col("query_id").isin(list(ground_truth)))
    )
    hits = sum(
        score >= min(ground_truth[q]) - 1e-12
        for q, scores in found_scores.items()
        for score in scores
    )
    return hits / sum(map(len, ground_truth.values())) if ground_truth else 1.0


def _tune_beam_width(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    ground_truth: dict[int, list[float]],
    target_recall: float,
    beam: int,
) -> tuple[DataFrame, int]:
    """Double the beam until recall meets the target or plateaus; return the results and width."""
    recall = -1.0
    while True:
        results = stored(search_graph(graph, queries, k, beam), "neighbours")
        previous_recall = recall
        recall = measure_recall(results, ground_truth)
        log.info("a beam of %d has a recall of %.3f", beam, recall)
        if recall >= target_recall:
            return results, beam
        if recall <= previous_recall:
            log.warning(
                "recall stays at %.3f; build the graph with a higher degree", recall
            )
            return results, beam
        beam *= 2


def _scores_by_query(results: DataFrame) -> dict[int, list[float]]:
    return dict(results.groupBy("query_id").agg(collect_list("score")).collect())


def _rank_results(graph: NeighbourGraph, scored_nodes: DataFrame, k: int) -> DataFrame:
    """Rank the nodes' vectors, using at most k + 1 duplicates per node as one may be the query."""
    node_vectors = top_n_per_key(graph.vectors, "node", "vec_id", k + 1).select(
        "vec_id", "node"
    )
    scored = join_skewed(scored_nodes, node_vectors, ["node"], "inner")
    return rank_top_k(scored.filter("vec_id != query_id"), k)


def _starts(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Seed each query with its nearest entry nodes and a node with the same code, if one exists."""
    entries = sample_distinct_rows(
        graph.nodes.select("node", "code"), ENTRY_NODES, "node"
    ).toArrow()
    entry_ids = entries["node"].to_numpy()
    dimensions = graph.dimensions
    entry_vectors = lists.decode_unit_vectors(entries["code"], dimensions)

    def find_nearest_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                lists.decode_unit_vectors(batch["code"], dimensions) @ entry_vectors.T
            )
            top_indices = np.argsort(-scores)[:, :_STARTS]
            yield lists.NeighbourEntries(
                np.repeat(batch["owner"].to_numpy(), top_indices.shape[1]),
                entry_ids[top_indices].ravel(),
                np.take_along_axis(scores, top_indices, 1).ravel(),
                np.ones(top_indices.size, bool),
            ).as_lists()

    node_by_code = graph.nodes.groupBy("code").agg(F.min("node").alias("node"))
    code_matches = join_skewed(queries, node_by_code, ["code"], "inner").selectExpr(
        "owner", "array(node) AS ids", "array(1F) AS scores", "array(true) AS fresh"
    )
    return (
        queries.select("owner", "code")
        .mapInArrow(find_nearest_entries, lists.LISTS)
        .union(code_matches)
    )


def _max_quantization_error(vectors: DataFrame, dimensions: int) -> float:
    """Return an upper bound on the cosine error from quantizing any one of these vectors."""
    max_abs = "greatest(array_max(v), -array_min(v))"
    normalised_max = (
        f"ifnull(try_divide({max_abs}, sqrt({inner_product('v', 'v')})), double('inf'))"
    )
    truncated = vectors.selectExpr(f"slice(embedding, 1, {dimensions}) AS v")
    step = (truncated.selectExpr(f"max({normalised_max})").first()[0] or 0.0) / 127
    float32_error = (dimensions + 4) * float(np.finfo(np.float32).eps)
    return math.asin(min(step / 2 * math.sqrt(dimensions), 1)) + float32_error


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, beam: int, expansion_limit: int
) -> DataFrame:
    """Return the neighbours of each query's unexpanded nodes that score above its beam threshold.

    Only the first ``expansion_limit`` entries of a beam are expanded. Each neighbourhood sorts
    ahead of the queries that visit it, so it is shuffled and decoded once rather than per query.
    """
    dimensions = graph.dimensions

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[lists.NeighbourEntries]:
        last_neighbourhood: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, len(batch), _VISITS_AT_ONCE):
                rows = pa.concat_batches(
                    [*last_neighbourhood, batch.slice(offset, _VISITS_AT_ONCE)]
                )
                neighbourhoods = rows.select(["node", "ids", "codes"]).drop_null()
                visits = rows.select(["node", "owner", "code", "floor"]).drop_null()
                is_neighbourhood = rows["ids"].is_valid().to_numpy(zero_copy_only=False)
                last_neighbourhood = [rows.take(np.flatnonzero(is_neighbourhood)[-1:])]
                if len(neighbourhoods) and len(visits):
                    yield _score_neighbours(neighbourhoods, visits, dimensions)

    frontier = beams.selectExpr(
        "owner",
        "code",
        f"{lists.score_threshold_sql(beam)} AS floor",
        f"explode(filter(slice(ids, 1, {expansion_limit}), (id, i) -> fresh[i])) AS node",
    )
    frontier_neighbourhoods, _ = split_by_bitmap_filter(
        graph.neighbourhoods, frontier.select("node")
    )
    by_node = frontier_neighbourhoods.unionByName(
        frontier, allowMissingColumns=True
    ).repartition("node")
    sorted_rows = by_node.sortWithinPartitions("node", asc_nulls_first("owner"))
    return sorted_rows.mapInArrow(
        lambda batches: lists.select_top_candidates(expand(batches), beam), lists.LISTS
    )


def _score_neighbours(
    neighbourhoods: pa.RecordBatch, visits: pa.RecordBatch, dimensions: int
) -> lists.NeighbourEntries:
    """Return neighbours scoring above each visit's ``floor``. Inputs must be sorted by ``node``."""
    neighbour_ids, counts = arrays.flatten_lists(neighbourhoods["ids"])
    neighbour_vectors = lists.decode_unit_vectors(neighbourhoods["codes"], dimensions)
    query_vectors = lists.decode_unit_vectors(visits["code"], dimensions)
    nodes = neighbourhoods["node"].to_numpy()
    visited = visits["node"].to_numpy()
    visit_starts, visit_ends = (
        np.searchsorted(visited, nodes, side).tolist() for side in ("left", "right")
    )
    offsets = arrays.counts_to_offsets(counts)
    scores = np.full((len(visits), counts.max()), -np.inf, np.float32)
    for start, end, offset, count in zip(
        visit_starts, visit_ends, offsets.tolist(), counts.tolist()
    ):
        scores[start:end, :count] = (
            query_vectors[start:end] @ neighbour_vectors[offset : offset + count].T
        )
    visit_idx, neighbour_idx = np.nonzero(scores > visits["floor"].to_numpy()[:, None])
    candidate_ids = neighbour_ids[
        offsets[np.searchsorted(nodes, visited)][visit_idx] + neighbour_idx
    ]
    owners = visits["owner"].to_numpy()[visit_idx]
    return lists.NeighbourEntries(
        owners,
        candidate_ids,
        scores[visit_idx, neighbour_idx],
        np.ones(len(candidate_ids), bool),
    )
