"""Last-write-wins deduplication: keep each key's latest write, even if its temperature is lower."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from heatledger.functions.sql_text import named_columns


def last_write_wins(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_cols``; nulls sort lowest.

    Tied rows must be exact duplicates. Each task deduplicates locally first, so even a heavily
    skewed key shuffles only one row per task. Columns that the caller does not use are pruned from
    the scan.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols or not order_cols:
        return df.distinct()
    if len(order_cols) == 1 and isinstance(
        df.schema[order_cols[0]].dataType, IntegralType
    ):
        # A single integer ordering column allows hash aggregation, avoiding a sort.
        order_expr = f"coalesce(`{order_cols[0]}`, {-(2**63)}L)"
        latest_exprs = {name: f"max_by(`{name}`, {order_expr})" for name in value_cols}
        return df.groupBy(*keys).agg(*named_columns(**latest_exprs)).select(df.columns)
    partition_by = ", ".join(f"`{name}`" for name in keys)
    order_by = ", ".join(f"`{name}` DESC" for name in order_cols)
    row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
