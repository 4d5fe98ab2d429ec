"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.operators.skew import join_skewed
from heatledger.sources.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its component's minimum node as ``root``.

    Root nodes have no row of their own.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        directed_edges = materialize(directed_edges.distinct(), "components")
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_skewed(edges, _min_neighbour(edges), ["node"], "inner")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(least="min(root)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    node_flags = endpoints.groupBy("node").agg(
        *named_columns(tangled="bool_or(hangs) AND count(*) > 1")
    )
    return node_flags.filter("tangled").isEmpty()
