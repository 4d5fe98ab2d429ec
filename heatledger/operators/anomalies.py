"""Anomaly scoring and ranking of each device's days.

Each day is described by a few features covering temperature, reporting frequency and movement. Each
feature is a residual from the device's baseline, so a freezer is not anomalous for being cold. The
baseline is the device's median, shrunk toward the fleet median; shrinkage is stronger when the
device has few days or devices are similar. Fault features use the fleet baseline only, so that a
persistent fault never counts as normal. The covariance matrix of the residuals is estimated across
the whole fleet, and a day's score is its Mahalanobis distance under that model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from heatledger.functions.sql_text import alias_expressions, named_columns
from heatledger.operators.moments import mean_products
from heatledger.operators.points import IS_PLAUSIBLE
from heatledger.operators.positions import distance_travelled
from heatledger.operators.skew import over
from heatledger.schemas import DEVICE_DAY
from heatledger.sources.workspace import materialize

# Counts, durations and distances vary multiplicatively, so they are log-transformed.
FEATURES = {
    "level": "mean_temperature",
    "spread": "log1p(deviation)",
    "jumps": "log1p(largest_step)",
    "glitches": "log1p(100 * glitches / (points + 10))",
    "volume": "log1p(points)",
    "pauses": "log1p(longest_pause_s)",
    "distance": "log1p(distance_km)",
    "speed": "log1p(max_speed_kmh)",
}

FAULT_FEATURES = ("glitches",)

# Both fits exclude days with a glitch rate of 20% or more, and the second also excludes days scoring
# above ``NORMAL_SCORE_THRESHOLD``, so that even frequent outliers are not learned as normal.
IS_HEALTHY = "glitches < log1p(20)"
NORMAL_SCORE_THRESHOLD = 5.0

# Added to every variance, so that a near-constant feature does not dominate the score.
VARIANCE_FLOOR = 0.05


def compute_anomaly_scores(points: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the ``score``, ``day_rank`` within the device and ``main_trait`` per device and day."""
    residuals = materialize(
        _compute_residuals(_compute_daily_features(points, fixes)), "departures"
    )
    healthy_days = residuals.filter(IS_HEALTHY)
    initial_scores = _with_mahalanobis_score(
        healthy_days, _estimate_precision_matrix(healthy_days)
    )
    precision = _estimate_precision_matrix(
        initial_scores.filter(f"score <= {NORMAL_SCORE_THRESHOLD}")
    )
    return _with_mahalanobis_score(residuals, precision).selectExpr(
        *DEVICE_DAY,
        "score",
        f"row_number() {over(['device_id'], 'score DESC, reading_day')} AS day_rank",
        "main_trait",
    )


def _compute_daily_features(points: DataFrame, fixes: DataFrame) -> DataFrame:
    day_window = over(DEVICE_DAY, "epoch_s")
    temperature_stats = (
        points.selectExpr("*", f"if({IS_PLAUSIBLE}, temperature, NULL) AS degrees")
        .selectExpr(
            "*",
            f"abs(degrees - lag(degrees) IGNORE NULLS {day_window}) AS step",
            f"epoch_s - lag(epoch_s) {day_window} AS pause_s",
        )
        .groupBy(*DEVICE_DAY)
        .agg(
            *named_columns(
                mean_temperature="avg(degrees)",
                deviation="stddev_samp(degrees)",
                largest_step="max(step)",
                glitches="count_if(degrees IS NULL)",
                points="count(*)",
                longest_pause_s="max(pause_s)",
            )
        )
    )
    daily_stats = temperature_stats.join(
        distance_travelled(fixes), list(DEVICE_DAY), "full"
    )
    return daily_stats.selectExpr(*DEVICE_DAY, *alias_expressions(FEATURES))


def _compute_residuals(features: DataFrame) -> DataFrame:
    """Subtract the baseline from each feature. Missing features get a residual of 0."""
    device_window = over(["device_id"])
    device_stats = {
        f"own_{name}": f"median({name}) {device_window}" for name in FEATURES
    }
    device_stats |= {
        f"days_{name}": f"count({name}) {device_window}" for name in FEATURES
    }
    daily_features = materialize(
        features.selectExpr("*", *alias_expressions(device_stats)), "daily-traits"
    )
    fleet_stats = daily_features.selectExpr(
        *(
            f"""array(approx_percentile({name}, 0.5), var_pop(own_{name}),
                approx_percentile(if(days_{name} > 1, pow({name} - own_{name}, 2), NULL), 0.68))"""
            for name in FEATURES
        )
    ).first()

    residual_exprs = {}
    for name, stats in zip(FEATURES, fleet_stats):
        fleet_median, between_device_var, within_device_var = (
            stat or 0.0 for stat in stats
        )
        prior_days = within_device_var / (between_device_var + VARIANCE_FLOOR)
        weight = (
            "0"
            if name in FAULT_FEATURES
            else f"try_divide(days_{name}, days_{name} + {prior_days!r}D)"
        )
        baseline = f"{fleet_median!r}D + {weight} * (own_{name} - ({fleet_median!r}D))"
        residual_exprs[name] = f"coalesce({name} - ({baseline}), 0)"
    return daily_features.selectExpr(*DEVICE_DAY, *alias_expressions(residual_exprs))


def _estimate_precision_matrix(residuals: DataFrame) -> np.ndarray:
    """Return the inverse of the fleet's regularised covariance matrix about the baseline."""
    covariance, _ = mean_products(residuals, list(FEATURES))
    return np.linalg.inv(covariance + VARIANCE_FLOOR * np.eye(len(FEATURES)))


def _with_mahalanobis_score(residuals: DataFrame, precision: np.ndarray) -> DataFrame:
    """Add the Mahalanobis distance and the feature that contributes most to the squared distance."""
    contributions = {
        f"{name}_share": f"{name} * ({' + '.join(f'{w!r}D * {col}' for w, col in zip(row, FEATURES))})"
        for name, row in zip(FEATURES, precision.tolist())
    }
    feature_structs = ", ".join(
        f"struct({name}_share AS share, '{name}' AS trait)" for name in FEATURES
    )
    return (
        residuals.selectExpr("*", *alias_expressions(contributions))
        .selectExpr(
            "*", f"round(sqrt(greatest(0, {' + '.join(contributions)})), 6) AS score"
        )
        .selectExpr(
            "*", f"if(score > 0, greatest({feature_structs}).trait, NULL) AS main_trait"
        )
        .drop(*contributions)
    )
