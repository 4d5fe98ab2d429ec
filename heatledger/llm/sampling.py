"""Bounded random samples for model fitting, deterministic and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def uniform(columns: str) -> str:
    """Return SQL that hashes ``columns`` to a uniform value in [0, 1), stable across retries."""
    return f"(shiftrightunsigned(xxhash64({columns}), 11) / {2**53}D)"


def sample_distinct_rows(df: DataFrame, size: int, key_columns: str) -> DataFrame:
    """Sample at most ``size`` rows, deduplicated on ``key_columns``.

    A pre-filter keeps only about ``2 * size`` rows. A plain top-k would shuffle ``size`` rows from
    every task.
    """
    hashed_df = df.selectExpr("*", f"{uniform(key_columns)} AS draw")
    candidates_df = hashed_df.filter(
        hashed_df["draw"] < (2 * size + 50) / max(df.count(), 1)
    )
    return (
        candidates_df.dropDuplicates(["draw"]).orderBy("draw").limit(size).drop("draw")
    )


def sample_excerpts(docs: DataFrame, count: int, max_chars: int) -> list[str]:
    """Sample at most ``count`` documents and return an excerpt from a random offset in each."""
    start_expr = (
        f"pmod(xxhash64(doc_id), greatest(length(text) - {max_chars}, 0) + 1) + 1"
    )
    excerpts_df = docs.filter("text != ''").selectExpr(
        "doc_id",
        f"make_valid_utf8(substring(text, {start_expr}, {max_chars})) AS excerpt",
    )
    return [
        row.excerpt
        for row in sample_distinct_rows(excerpts_df, count, "doc_id, excerpt").collect()
    ]
