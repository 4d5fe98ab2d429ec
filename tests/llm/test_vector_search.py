"""Tests that the Voronoi join is exact and that approximate graph search achieves high recall."""

import math

import numpy as np
import pytest

from heatledger.llm import graph_search, neighbour_graph
from heatledger.llm.graph_search import (
    sample_ground_truth,
    measure_recall,
    search_graph,
    search_with_recall,
)
from heatledger.llm.neighbour_graph import build_neighbour_graph
from heatledger.llm.voronoi_join import (
    quantize_vectors,
    top_inner_products,
    build_voronoi_groups,
)
from tests.llm.brute_force import top_k_neighbours, cosine, inner_product
from tests.llm.samples import embeddings
from tests.support import assert_same_rows, to_sorted_tuples

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
]


def test_join_is_exact_with_ties_edge_case_rows_and_small_tasks(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(150, 4)) * rng.lognormal(-2, 1, (150, 1))).tolist()
    points += [points[0]] * 70 + [
        [0.0] * 4,
        [],
        [0.5],
        [3e7, 1.0, 0, 0],
        [3e7, 1.02, 0, 0],
    ]
    rows = [
        *enumerate(points),
        (3, points[3]),
        (None, points[1]),
        (904, [1e30, 0.0]),
        *INVALID_VECTORS,
    ]
    vectors_df = quantize_vectors(embeddings(spark, rows), 64)
    result_df = top_inner_products(
        vectors_df, vectors_df, 7, queries_per_task=20, vectors_per_task=50
    )
    quantized = {
        i: [math.floor(64 * x) for x in vector] for i, vector in enumerate(points)
    }
    assert_same_rows(
        result_df, top_k_neighbours(quantized, quantized, 7, inner_product)
    )


def test_join_avoids_replication_across_distant_clusters(spark):
    rng = np.random.default_rng(2)
    points = 1000 * np.eye(8, dtype=int)[np.arange(800) % 8] + rng.integers(
        -20, 20, (800, 8)
    )
    vectors_df = embeddings(spark, enumerate(points.tolist()), "bigint")
    queries_df = vectors_df.filter("vec_id < 100")
    grouped_df, replicas_df, _ = build_voronoi_groups(
        queries_df, vectors_df, 5, group_size=1
    )
    replica_count = replicas_df.selectExpr("sum(size(ids))").first()[0]
    assert replica_count <= 100 * grouped_df.select("group").distinct().count()
    expected = top_k_neighbours(
        dict(enumerate(points.tolist())), range(100), 5, inner_product
    )
    assert_same_rows(
        top_inner_products(queries_df, vectors_df, 5, queries_per_task=20), expected
    )


def test_join_handles_fewer_than_k_vectors(spark):
    vectors_df = embeddings(spark, [(1, [2]), (2, [-3])], "bigint")
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        to_sorted_tuples(
            top_inner_products(vectors_df, embeddings(spark, [], "bigint"), 20)
        )
        == []
    )


@pytest.fixture(scope="module")
def indexed(spark):
    """Return synthetic clustered vectors (a third duplicate one vector), their DataFrame and their graph."""
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(2400, 16)) + 2 * rng.normal(size=(6, 16))[np.arange(2400) % 6]
    )
    vectors = dict(enumerate(points.tolist() + points[:1].tolist() * 1200))
    edge_case_rows = [(-i, vector) for i, vector in INVALID_VECTORS] + [
        (-1, [0.0]),
        (None, [1.0]),
        (7, vectors[7]),
    ]
    vectors_df = embeddings(spark, [*vectors.items(), *edge_case_rows])
    return vectors, vectors_df, build_neighbour_graph(vectors_df, degree=10)


def test_nn_descent_finds_most_true_neighbours(indexed):
    vectors, _, graph = indexed
    adjacency = dict(graph.neighbourhoods.select("node", "ids").collect())
    assert (
        sorted(adjacency) == list(range(2400))
        and max(map(len, adjacency.values())) <= 20
    )
    expected = top_k_neighbours(
        {i: vectors[i] for i in adjacency}, range(0, 2400, 60), 5, cosine
    )
    assert (
        np.mean([vec_id in adjacency[query_id] for query_id, _, vec_id, _ in expected])
        > 0.85
    )


@pytest.mark.parametrize(("hand_nodes", "share"), [(4096, 0.9), (100, 0.7)])
def test_two_passes_find_most_neighbours_in_unclustered_data(
    spark, monkeypatch, hand_nodes, share
):
    monkeypatch.setattr(neighbour_graph, "_HAND_NODES", hand_nodes, raising=False)
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(3000, 32)).tolist()))
    graph = build_neighbour_graph(
        embeddings(spark, vectors.items()), degree=10, max_passes=2
    )
    adjacency = dict(graph.neighbourhoods.select("node", "ids").collect())
    assert sorted(adjacency) == list(vectors) and not any(
        i in adjacency[i] for i in adjacency
    )
    expected = top_k_neighbours(vectors, range(0, 3000, 100), 5, cosine)
    assert (
        np.mean([vec_id in adjacency[query_id] for query_id, _, vec_id, _ in expected])
        > share
    )


def test_search_handles_node_visits_spanning_multiple_batches(indexed, monkeypatch):
    vectors, vectors_df, graph = indexed
    monkeypatch.setattr(graph_search, "_VISITS_AT_ONCE", 3)
    result_df = search_graph(
        graph, vectors_df.filter("vec_id BETWEEN 1 AND 12"), 5, beam=128
    )
    assert_same_rows(result_df, top_k_neighbours(vectors, range(1, 13), 5, cosine))


def test_search_has_high_recall_exact_scores_and_ordered_ties(indexed):
    vectors, vectors_df, graph = indexed
    result_df = search_graph(
        graph, vectors_df.filter("vec_id % 100 = 0 OR vec_id < 0"), 5, beam=32
    )
    actual = to_sorted_tuples(result_df)
    expected = top_k_neighbours(vectors, range(0, 3600, 100), 5, cosine)
    recall = len(
        {(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in expected}
    ) / len(expected)
    assert len(actual) == len(expected) and recall >= 0.95
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
    assert [i for q, _, i, _ in actual if q == 0] == [2400, 2401, 2402, 2403, 2404]
    assert [i for q, _, i, _ in actual if q == 3000] == [0, 2400, 2401, 2402, 2403]
    ground_truth = sample_ground_truth(graph, vectors_df.filter("vec_id % 100 = 0"), 5)
    assert measure_recall(result_df, ground_truth) == pytest.approx(recall)
    assert measure_recall(result_df.filter("rank = 1"), ground_truth) <= 0.2


def test_beam_widens_until_target_recall_is_reached(spark, caplog):
    points = np.random.default_rng(4).normal(size=(1500, 48)).tolist()
    vectors_df = embeddings(spark, enumerate(points))
    graph = build_neighbour_graph(vectors_df, degree=8, max_passes=1)
    with caplog.at_level("INFO", "heatledger"):
        actual = to_sorted_tuples(
            search_with_recall(graph, vectors_df.filter("vec_id < 40"), 5, 0.9, beam=64)
        )
    expected = top_k_neighbours(dict(enumerate(points)), range(40), 5, cosine)
    assert (
        len({(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in expected})
        >= 0.9 * 200
    )
    assert "a beam of 128" in caplog.text


def test_vectors_within_quantization_error_are_ranked_by_exact_cosine(spark):
    rng = np.random.default_rng(5)
    centre = np.array([127, *rng.integers(-100, 100, 15)])
    points = (centre + rng.uniform(-0.1, 0.1, (60, 16))).tolist()
    vectors_df = embeddings(spark, enumerate(points))
    result_df = search_graph(
        build_neighbour_graph(vectors_df, degree=60), vectors_df, 5
    )
    expected = top_k_neighbours(dict(enumerate(points)), range(60), 5, cosine)
    assert_same_rows(result_df.drop("score"), [row[:3] for row in expected])


def test_search_supports_queries_not_in_graph(spark, indexed):
    vectors, _, graph = indexed
    perturbed_queries = [
        (10_000 + i, [x + 0.05 for x in vectors[i]]) for i in range(1, 40)
    ]
    actual = to_sorted_tuples(
        search_graph(graph, embeddings(spark, perturbed_queries), 1, beam=16)
    )
    assert (
        np.mean([query_id == 10_000 + vec_id for query_id, _, vec_id, _ in actual])
        >= 0.95
    )


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 0.0]] * 2, [[1.0, 0.0], [-1.0, 0.0], [2.0]]]
)
def test_search_handles_fewer_than_k_vectors(spark, vectors):
    vectors_df = embeddings(spark, enumerate(vectors))
    expected = top_k_neighbours(
        dict(enumerate(vectors)), range(len(vectors)), 5, cosine
    )
    assert_same_rows(
        search_with_recall(build_neighbour_graph(vectors_df), vectors_df, 5), expected
    )
