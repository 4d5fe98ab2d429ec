"""Outlier-resistant statistics per device: median absolute deviation and sigma clipping.

Both are computed from the device's histogram of whole degrees rather than its individual points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.operators.ranks import DEVICE_KEY, histogram, median, with_ranks
from heatledger.operators.series import SERIES_COLUMNS
from heatledger.operators.skew import join_skewed, over
from heatledger.sources.workspace import materialize

# Clipping passes share one partitioning, so this many run in a single job without a shuffle.
PASSES_PER_JOB = 12


def temperature_outliers(points: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return points more than ``mad_threshold`` MADs from the device's median temperature.

    The MAD (median absolute deviation) is clamped to at least 1 for the comparison.
    """
    device_window = over(DEVICE_KEY)
    deviations = with_ranks(histogram(points, "temperature"), "temperature").selectExpr(
        *DEVICE_KEY,
        "temperature",
        "times",
        f"{median('temperature', device_window)} AS median_temperature",
    )
    deviations = deviations.selectExpr(
        "*", "abs(temperature - median_temperature) AS distance"
    )
    outlier_bins = (
        with_ranks(deviations, "distance")
        .selectExpr("*", f"{median('distance', device_window)} AS median_deviation")
        .filter(f"distance > {mad_threshold} * greatest(median_deviation, 1)")
    )
    outliers = join_skewed(points, outlier_bins, [*DEVICE_KEY, "temperature"], "inner")
    return outliers.select(*SERIES_COLUMNS, "median_temperature", "median_deviation")


def compute_normal_range(points: DataFrame, sigma_threshold: int = 3) -> DataFrame:
    """Compute temperature statistics per device after sigma clipping to convergence.

    Converged devices leave the loop, so later jobs process only the remaining ones.
    """
    bins = histogram(points, "temperature").selectExpr(
        "*", f"sum(times) {over(DEVICE_KEY)} AS points"
    )
    converged_bins = []
    while True:
        for _ in range(PASSES_PER_JOB):
            bins = _sigma_clip(bins, sigma_threshold)
        flagged_bins = bins.selectExpr(
            "*", f"sum(times) {over(DEVICE_KEY)} = n AS settled"
        )
        bins = materialize(flagged_bins, "clipped")
        converged_bins.append(bins.filter("settled"))
        bins = bins.filter("NOT settled")
        if bins.isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, converged_bins)
        .groupBy(*DEVICE_KEY)
        .agg(
            *named_columns(
                kept="max(n)",
                discarded="max(points - n)",
                min_temperature="min(temperature)",
                max_temperature="max(temperature)",
                mean_temperature="max(CAST(total AS DOUBLE) / n)",
                deviation="max(sqrt(n * squares - total * total) / n)",
            )
        )
    )


def _sigma_clip(bins: DataFrame, sigma_threshold: int) -> DataFrame:
    """Apply one sigma-clipping pass.

    Both sides of the comparison are scaled by n and squared, so they remain exact integers.
    """
    temperature = "CAST(temperature AS DECIMAL(10, 0))"
    scaled_diff = f"(n * {temperature} - total)"
    return bins.selectExpr(
        *DEVICE_KEY,
        "temperature",
        "times",
        "points",
        f"sum(times) {over(DEVICE_KEY)} AS n",
        f"sum(times * {temperature}) {over(DEVICE_KEY)} AS total",
        f"sum(times * {temperature} * {temperature}) {over(DEVICE_KEY)} AS squares",
    ).filter(
        f"{scaled_diff} * {scaled_diff} <= {sigma_threshold**2} * (n * squares - total * total)"
    )
