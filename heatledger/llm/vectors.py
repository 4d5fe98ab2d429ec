"""Shared helpers for vector search: input validation and result ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.llm.tables import top_n_per_key


def inner_product(left: str, right: str) -> str:
    """Return SQL for the double-precision inner product, zero-padding the shorter vector."""
    products = f"zip_with({left}, {right}, (x, y) -> ifnull(double(x) * y, 0))"
    return f"aggregate({products}, 0D, (total, x) -> total + x)"


def filter_valid_vectors(df: DataFrame, condition: str) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and its squared norm ``square`` where ``condition`` holds.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = "forall(embedding, x -> ifnull(abs(double(x)) < double('inf'), false))"
    squared_norm = inner_product("embedding", "embedding")
    valid_df = (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter(f"vec_id IS NOT NULL AND {is_finite}")
        .selectExpr("*", f"{squared_norm} AS square")
        .filter(condition)
    )
    return top_n_per_key(valid_df, "vec_id", "embedding").drop("rank")


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest scores per query, breaking ties by ascending ``vec_id``."""
    top_k_df = top_n_per_key(scores, "query_id", "score DESC, vec_id", k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")
