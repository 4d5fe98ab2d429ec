"""Compare each device's hourly highs with those of other devices at the same location."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.operators.points import get_home_locations, with_hour
from heatledger.operators.skew import join_skewed


def neighbour_deviation(points: DataFrame, min_hours: int = 12) -> DataFrame:
    """Compare each device's hourly highs with its neighbours' mean for the same hours.

    Returns one row per device, for detecting miscalibrated sensors. The leave-one-out mean is
    derived from the location total, so the cost is linear however many devices share a location.
    """
    join_keys = ["home", "hour_s"]
    highs = _hourly_highs(points).join(get_home_locations(points), "device_id")
    location_totals = highs.groupBy(*join_keys).agg(
        *named_columns(total="sum(high)", devices="count(*)")
    )
    stddev_product = "stddev_pop(high) * stddev_pop(others)"
    return (
        join_skewed(highs, location_totals.filter("devices > 1"), join_keys, "inner")
        .selectExpr(
            "device_id", "home.*", "high", "(total - high) / (devices - 1) AS others"
        )
        .groupBy("device_id", "latitude", "longitude")
        .agg(
            *named_columns(
                shared_hours="count(*)",
                mean_difference="avg(high - others)",
                correlation=f"try_divide(covar_pop(high, others), {stddev_product})",
            )
        )
        .filter(f"shared_hours >= {min_hours}")
    )


def _hourly_highs(points: DataFrame) -> DataFrame:
    return (
        with_hour(points)
        .groupBy("device_id", "hour_s")
        .agg(*named_columns(high="max(temperature)"))
    )
