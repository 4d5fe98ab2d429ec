"""Exact order statistics per device, computed from histograms.

Counting equal values first allows map-side aggregation. It reduces each device to its distinct
values regardless of row count, so only those values need to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.numbers import floor_div
from heatledger.functions.sql_text import named_columns
from heatledger.operators.skew import EARLIER_ROWS, UP_TO_THIS_ROW, over

DEVICE_KEY = ["device_id"]


def histogram(df: DataFrame, value_col: str) -> DataFrame:
    """Count the occurrences of each value per device, as ``times``."""
    return df.groupBy(*DEVICE_KEY, value_col).agg(*named_columns(times="count(*)"))


def with_ranks(counts: DataFrame, value_col: str) -> DataFrame:
    """Add each device's cumulative count (``last_rank``) and ``total`` count to a histogram.

    Intended for low-cardinality values such as whole degrees; otherwise use
    :func:`with_ranks_in_bands`.
    """
    return counts.selectExpr(
        "*",
        f"sum(times) {over(DEVICE_KEY, value_col, UP_TO_THIS_ROW)} AS last_rank",
        f"sum(times) {over(DEVICE_KEY)} AS total",
    )


def with_ranks_in_bands(
    counts: DataFrame, value_col: str, band_width: int = 2**16
) -> DataFrame:
    """Add the same columns as :func:`with_ranks`, for integers with high cardinality per device."""
    band_keys = [*DEVICE_KEY, "band"]
    banded = counts.selectExpr("*", f"{floor_div(value_col, band_width)} AS band")
    band_offsets = (
        banded.groupBy(*band_keys)
        .agg(*named_columns(times="sum(times)"))
        .selectExpr(
            *band_keys,
            f"coalesce(sum(times) {over(DEVICE_KEY, 'band', EARLIER_ROWS)}, 0) AS below",
            f"sum(times) {over(DEVICE_KEY)} AS total",
        )
    )
    return banded.join(band_offsets, band_keys).selectExpr(
        *counts.columns,
        f"below + sum(times) {over(band_keys, value_col, UP_TO_THIS_ROW)} AS last_rank",
        "total",
    )


def percentile(value_col: str, percent: int) -> str:
    """Build a SQL aggregate for the nearest-rank percentile of a ranked histogram."""
    return _at_rank(value_col, f"(total * {percent} + 99) DIV 100")


def median(value_col: str, window: str = "") -> str:
    """Build a SQL aggregate for the median of a ranked histogram.

    For an even count, this is the mean of the two middle values.
    """
    lower = _at_rank(value_col, "(total + 1) DIV 2")
    upper = _at_rank(value_col, "total DIV 2 + 1")
    return f"(CAST({lower} {window} AS DOUBLE) + {upper} {window}) / 2"


def _at_rank(value_col: str, rank_expr: str) -> str:
    return f"min(if(last_rank >= {rank_expr}, {value_col}, NULL))"
