"""Forecast each device's maximum temperature for the next hour.

A heuristic baseline, weighted mostly on the previous hour and partly on the device's history, is
hard to beat. A single fleet-wide linear model is fitted to its residuals. The features are
differences between a device's own past statistics, so the model also applies to unseen devices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S, utc_hour
from heatledger.operators.moments import mean_products
from heatledger.operators.points import with_hour
from heatledger.operators.skew import EARLIER_ROWS, over
from heatledger.sources.workspace import materialize

FEATURES = (
    "1",
    "previous_max - usual_max",
    "previous_last - previous_max",
    "previous_mean - previous_max",
    "recent_max - usual_max",
    "coalesce(same_hour_max - usual_max, 0)",
)

# The ridge penalty is equivalent to this many examples with zero baseline error, so a small
# training set keeps predictions close to the baseline.
PRIOR_EXAMPLES = 300


def forecast_hourly_max(points: DataFrame, train_before_s: int) -> DataFrame:
    """Train on hours before the cutoff and predict later hours whose previous hour has data."""
    examples = materialize(build_hourly_examples(points), "forecast-examples")
    model = train(examples.filter(f"hour_s + {HOUR_S} <= {train_before_s}"))
    return predict(model, examples.filter(f"hour_s >= {train_before_s}"))


def build_hourly_examples(points: DataFrame) -> DataFrame:
    """Build one row per device-hour whose previous hour has data; features use only past data."""
    device_window = over(["device_id"], "hour_s")
    history_window = over(["device_id"], "hour_s", EARLIER_ROWS)
    recent_window = over(
        ["device_id"], "hour_s", "ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING"
    )
    same_hour_window = over(["device_id", utc_hour("hour_s")], "hour_s", EARLIER_ROWS)
    return (
        with_hour(points)
        .groupBy("device_id", "hour_s")
        .agg(
            *named_columns(
                high="max(temperature)",
                mean="avg(temperature)",
                final="max_by(temperature, epoch_s)",
            )
        )
        .selectExpr(
            "device_id",
            "hour_s",
            "high AS actual_max",
            f"lag(hour_s) {device_window} AS previous_hour_s",
            f"lag(high) {device_window} AS previous_max",
            f"lag(mean) {device_window} AS previous_mean",
            f"lag(final) {device_window} AS previous_last",
            f"avg(high) {history_window} AS usual_max",
            f"avg(high) {recent_window} AS recent_max",
            f"avg(high) {same_hour_window} AS same_hour_max",
        )
        .filter(f"hour_s - previous_hour_s = {HOUR_S}")
        .selectExpr("*", "0.75D * previous_max + 0.25D * usual_max AS rule_of_thumb")
    )


def train(examples: DataFrame) -> list[float]:
    """Fit a ridge regression to the baseline's residuals and return the feature weights.

    Requires a single aggregation pass. All weights are 0 if there are no examples.
    """
    moments, count = mean_products(examples, [*FEATURES, "actual_max - rule_of_thumb"])
    gram_matrix = moments[:-1, :-1]
    cross_moments = moments[:-1, -1]
    penalty = PRIOR_EXAMPLES * np.diag(np.maximum(gram_matrix.diagonal(), 1))
    return np.linalg.solve(
        count * gram_matrix + penalty, count * cross_moments
    ).tolist()


def predict(weights: list[float], examples: DataFrame) -> DataFrame:
    """Compute ``predicted_max`` for each example as the baseline plus the model's correction."""
    correction = " + ".join(
        f"{w!r}D * ({feature})" for w, feature in zip(weights, FEATURES)
    )
    return examples.selectExpr(
        "device_id",
        "hour_s",
        "actual_max",
        "previous_max",
        f"rule_of_thumb + {correction} AS predicted_max",
    )
