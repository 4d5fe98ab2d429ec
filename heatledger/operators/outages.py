"""Impute a device's hourly mean temperature during outages.

Each estimate is the sum of three components, fitted on the hours in which the device reported:

* its mean level and daily cycle;
* the cycle residuals of other devices at its home location in that hour, weighted by how strongly
  this device tracks them;
* the remaining residuals just before and after the outage, decaying toward its middle at the
  device's fitted autoregressive rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S
from heatledger.operators.clocks import find_valid_clock_days
from heatledger.operators.cycles import with_phase
from heatledger.operators.points import get_home_locations, with_hour
from heatledger.operators.skew import join_skewed, over
from heatledger.schemas import DEVICE_DAY
from heatledger.sources.workspace import materialize

# Ridge penalties, which shrink weights toward 0 when a device has little history.
CYCLE_PENALTY = 4.0
NEIGHBOUR_PENALTY = 50.0
DECAY_PENALTY = 2.0

_DEVICE_WINDOW = over(["device_id"])
_DEVICE_HOUR_WINDOW = over(["device_id"], "hour_s")
_LOCATION_HOUR_KEYS = ["home", "hour_s"]
_CYCLE_PREDICTION = "(level + cos_weight * c + sin_weight * s)"


def estimate_missing_hours(points: DataFrame, min_hours: int = 3) -> DataFrame:
    """Return one row per device and outage hour, with its ``estimated_temperature``.

    An outage is at least ``min_hours`` consecutive hours without data after an hour with data, and
    has no maximum length. If the device has not resumed reporting, the outage is flagged
    ``is_open`` and extends through the fleet's last reporting hour. ``points`` must include
    ``reading_id``, which is used to detect and exclude points with a faulty clock. ``neighbours``
    counts the devices at the same home location that reported in that hour.
    """
    hourly_residuals = materialize(_compute_cycle_residuals(points), "hourly-means")
    end_s = (hourly_residuals.selectExpr("max(hour_s)").first()[0] or 0) + HOUR_S
    location_totals = (
        hourly_residuals.filter("home IS NOT NULL")
        .groupBy(*_LOCATION_HOUR_KEYS)
        .agg(*named_columns(place_sum="sum(off_cycle)", place_devices="count(*)"))
    )
    outages = (
        _fit_residuals(
            join_skewed(hourly_residuals, location_totals, _LOCATION_HOUR_KEYS, "left")
        )
        .selectExpr(
            "device_id",
            "home",
            "level",
            "cos_weight",
            "sin_weight",
            "follows",
            "fade",
            "hour_s AS before_s",
            "remainder AS before",
            f"lead(remainder) {_DEVICE_HOUR_WINDOW} AS after",
            f"(ifnull(lead(hour_s) {_DEVICE_HOUR_WINDOW}, {end_s}) - hour_s) DIV {HOUR_S} AS steps",
        )
        .filter(f"steps > {min_hours}")
    )
    # Repartition by 24-hour chunk before exploding to hours, to spread long outages across tasks.
    missing_hours = (
        outages.selectExpr("*", "explode(sequence(1, steps - 1, 24)) AS first_step")
        .repartition("device_id", "before_s", "first_step")
        .selectExpr(
            "*",
            "explode(sequence(first_step, least(first_step + 23, steps - 1))) AS step",
        )
        .selectExpr("*", f"before_s + step * {HOUR_S} AS hour_s")
    )
    neighbour_term = "follows * coalesce(place_sum / (place_devices + 1), 0)"
    interpolated_residual = (
        f"before * {_edge_weight('step')} + after * {_edge_weight('(steps - step)')}"
    )
    residual_term = (
        f"if(after IS NULL, before * pow(fade, step), {interpolated_residual})"
    )
    return with_phase(
        join_skewed(missing_hours, location_totals, _LOCATION_HOUR_KEYS, "left"),
        "hour_s",
    ).selectExpr(
        "device_id",
        "hour_s",
        f"round({_CYCLE_PREDICTION} + {neighbour_term} + {residual_term}, 4) AS estimated_temperature",
        "steps - 1 AS outage_hours",
        "after IS NULL AS is_open",
        "coalesce(place_devices, 0) AS neighbours",
    )


def _compute_cycle_residuals(points: DataFrame) -> DataFrame:
    """Fit each device's daily cycle to hourly means; return its home, weights and residuals."""
    means = (
        with_hour(points)
        .groupBy(*DEVICE_DAY, "hour_s")
        .agg(*named_columns(mean="avg(temperature)"))
    )
    means = means.join(find_valid_clock_days(points), list(DEVICE_DAY)).drop(
        "reading_day"
    )
    return (
        with_phase(
            means.join(get_home_locations(points), "device_id", "left"), "hour_s"
        )
        .selectExpr("*", f"avg(mean) {_DEVICE_WINDOW} AS level")
        .selectExpr(
            "*",
            f"{_ridge_weight('mean - level', 'c', CYCLE_PENALTY)} AS cos_weight",
            f"{_ridge_weight('mean - level', 's', CYCLE_PENALTY)} AS sin_weight",
        )
        .selectExpr("* EXCEPT (c, s, mean)", f"mean - {_CYCLE_PREDICTION} AS off_cycle")
    )


def _fit_residuals(hourly_residuals: DataFrame) -> DataFrame:
    """Add the neighbour weight (``follows``), residual (``remainder``) and decay (``fade``)."""
    is_consecutive_hour = f"hour_s - lag(hour_s) {_DEVICE_HOUR_WINDOW} = {HOUR_S}"
    return (
        hourly_residuals.selectExpr(
            "*", "coalesce((place_sum - off_cycle) / place_devices, 0) AS others"
        )
        .selectExpr(
            "*",
            f"greatest(0, {_ridge_weight('off_cycle', 'others', NEIGHBOUR_PENALTY)}) AS follows",
        )
        .selectExpr("*", "off_cycle - follows * others AS remainder")
        .selectExpr(
            "*",
            f"if({is_consecutive_hour}, lag(remainder) {_DEVICE_HOUR_WINDOW}, 0) AS previous",
        )
        .selectExpr(
            "*",
            f"greatest(0, least(0.99, {_ridge_weight('remainder', 'previous', DECAY_PENALTY)})) AS fade",
        )
    )


def _ridge_weight(target: str, feature: str, penalty: float) -> str:
    """Build the SQL expression for a single feature's per-device ridge regression weight."""
    sum_products = f"sum(({target}) * {feature})"
    sum_squares = f"sum({feature} * {feature})"
    return f"{sum_products} {_DEVICE_WINDOW} / ({sum_squares} {_DEVICE_WINDOW} + {penalty})"


def _edge_weight(distance_hours: str) -> str:
    """Build the SQL for one endpoint's weight in an AR(1) process conditioned on both endpoints."""
    near_decay = f"pow(fade, {distance_hours})"
    far_decay = f"pow(fade, 2 * steps - {distance_hours})"
    return f"({near_decay} - {far_decay}) / (1 - pow(fade, 2 * steps))"
