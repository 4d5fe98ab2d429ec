"""Per-device time series analysis: sessions, overheating episodes, record highs and silences.

Sessions and heat episodes are computed in two stages. The first reduces each device-day to a few
partial aggregates ("pieces"); the second merges them across days. A streaming job persists the
pieces and reruns the first stage only for the days affected by a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.numbers import floor_div
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S, MICROS
from heatledger.operators.skew import EARLIER_ROWS, UP_TO_THIS_ROW, lane, over
from heatledger.schemas import DEVICE_DAY

SESSION_GAP_S = 1800

# Hysteresis prevents flapping: an episode opens at the first threshold and clears below the second.
HEAT_START_THRESHOLD = 80
HEAT_CLEAR_THRESHOLD = 75

SILENCE_THRESHOLD_MICROS = 6 * HOUR_S * MICROS


def session_pieces(seconds: DataFrame) -> DataFrame:
    """Sessionize each device-day, given one row per device and second."""
    spans = seconds.selectExpr(
        *DEVICE_DAY, "epoch_s AS start_s", "epoch_s AS end_s", "1 AS data_points"
    )
    return _merge_spans(spans, DEVICE_DAY)


def sessions(pieces: DataFrame) -> DataFrame:
    """Merge daily pieces into per-device sessions with no gap longer than 30 minutes."""
    return _merge_spans(pieces, ["device_id"])


def heat_pieces(points: DataFrame) -> DataFrame:
    """Return the segments of each device-day that could belong to a heat episode.

    A segment starts after a point below the clear threshold and is cleared by the next such point.
    Its points are counted from the first one that reaches the start threshold, unless an episode is
    already open at the start of the day.
    """
    is_cool = f"temperature < {HEAT_CLEAR_THRESHOLD}"
    is_hot = f"temperature >= {HEAT_START_THRESHOLD}"
    last_cool = (
        f"max(if({is_cool}, epoch_s, NULL)) {over(DEVICE_DAY, 'epoch_s', EARLIER_ROWS)}"
    )
    last_hot = f"max(if({is_hot}, epoch_s, NULL)) {over(DEVICE_DAY, 'epoch_s', UP_TO_THIS_ROW)}"
    has_opened = "coalesce(hot_s > after_s, hot_s IS NOT NULL)"
    return (
        points.filter("temperature IS NOT NULL")
        .selectExpr("*", f"{last_cool} AS after_s", f"{last_hot} AS hot_s")
        .groupBy(*DEVICE_DAY, "after_s")
        .agg(
            *named_columns(
                first_s="min(epoch_s)",
                start_s=f"min(if({is_hot}, epoch_s, NULL))",
                cleared_s=f"max(if({is_cool}, epoch_s, NULL))",
                warm_points=f"count_if(NOT {is_cool})",
                points_from_start=f"count_if(NOT {is_cool} AND {has_opened})",
                peak_temperature="max(temperature)",
            )
        )
        .selectExpr(
            "* EXCEPT (after_s)", "after_s IS NULL OR cleared_s IS NULL AS at_edge"
        )
        .filter("at_edge OR start_s IS NOT NULL")
    )


def heat_episodes(pieces: DataFrame) -> DataFrame:
    """Merge daily pieces into overheating episodes; ``cleared_s`` is null for open episodes."""
    preceding_window = over(["device_id", "lane"], "first_s", EARLIER_ROWS)
    is_open = "coalesce(opened_s > after_s, opened_s IS NOT NULL)"
    return (
        pieces.selectExpr("*", f"{lane('reading_day', 'at_edge')} AS lane")
        .selectExpr(
            "*",
            f"max(cleared_s) {preceding_window} AS after_s",
            f"max(start_s) {preceding_window} AS opened_s",
        )
        .groupBy("device_id", "lane", "after_s")
        .agg(
            *named_columns(
                start_s="min(start_s)",
                cleared_s="max(cleared_s)",
                points=f"sum(if({is_open}, warm_points, points_from_start))",
                peak_temperature="max(peak_temperature)",
            )
        )
        .filter("start_s IS NOT NULL")
        .drop("lane", "after_s")
    )


def record_highs(readings: DataFrame) -> DataFrame:
    """Return the readings that exceed every earlier temperature from the same device.

    Only the first reading at each temperature can be a record, so the rest are dropped before the
    shuffle. A remaining reading is a record if it precedes every hotter one.
    """
    window_args = ["device_id"], "temperature DESC"
    return (
        readings.filter("device_id IS NOT NULL AND temperature IS NOT NULL")
        .groupBy("device_id", "temperature")
        .agg(
            *named_columns(
                reading_id="min(reading_id)", epoch_s="min_by(epoch_s, reading_id)"
            )
        )
        .selectExpr(
            "*", f"min(reading_id) {over(*window_args, EARLIER_ROWS)} AS first_hotter"
        )
        .filter("first_hotter IS NULL OR reading_id < first_hotter")
        .selectExpr(
            "reading_id",
            "device_id",
            "epoch_s",
            "temperature",
            f"lead(temperature) {over(*window_args)} AS previous_record",
        )
    )


def merge_activity_spans(spans: DataFrame) -> DataFrame:
    """Merge ``first_at``/``last_at`` spans per device and six-hour ``slot``.

    A silence is longer than a slot, so these aggregates are all that :func:`detect_silences` needs.
    """
    return (
        spans.selectExpr(
            "*",
            f"{floor_div('unix_micros(first_at)', SILENCE_THRESHOLD_MICROS)} AS slot",
        )
        .groupBy("device_id", "slot")
        .agg(*named_columns(first_at="min(first_at)", last_at="max(last_at)"))
    )


def detect_silences(spans: DataFrame, now_micros: int) -> DataFrame:
    """Find reporting gaps longer than six hours; ``back_at`` is null for ongoing gaps."""
    return spans.selectExpr(
        "device_id",
        "last_at AS silent_since",
        f"lead(first_at) {over(['device_id'], 'slot')} AS back_at",
    ).filter(
        f"coalesce(unix_micros(back_at), {now_micros}) - unix_micros(silent_since)"
        f" > {SILENCE_THRESHOLD_MICROS}"
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_new_session = f"start_s - lag(end_s) {over(keys, 'start_s')} > {SESSION_GAP_S}"
    return (
        spans.selectExpr("*", f"{is_new_session} AS after_pause")
        .selectExpr(
            "*",
            f"count_if(after_pause) {over(keys, 'start_s', UP_TO_THIS_ROW)} AS number",
        )
        .groupBy(*keys, "number")
        .agg(
            *named_columns(
                start_s="min(start_s)",
                end_s="max(end_s)",
                data_points="sum(data_points)",
            )
        )
        .drop("number")
    )
