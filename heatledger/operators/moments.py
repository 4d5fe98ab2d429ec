"""Sufficient statistics for fitting small linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def mean_products(df: DataFrame, exprs: Sequence[str]) -> tuple[np.ndarray, int]:
    """Return the matrix of mean pairwise products (zeros for empty input) and the row count."""
    upper_indices = np.triu_indices(len(exprs))
    products = [
        f"coalesce(avg(double({exprs[i]}) * ({exprs[j]})), 0)"
        for i, j in zip(*upper_indices)
    ]
    count, *means = df.selectExpr("count(*)", *products).first()
    matrix = np.zeros((len(exprs), len(exprs)))
    matrix[upper_indices] = matrix.T[upper_indices] = means
    return matrix, count
