"""Per-device time series analyses. All take points and partition by device and time block."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.numbers import floor_div, floor_to
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import DAY_S, HOUR_S, utc_day
from heatledger.operators.skew import (
    EARLIER_ROWS,
    UP_TO_THIS_ROW,
    over,
    find_consecutive_runs,
    with_day_overlap,
)
from heatledger.schemas import DEVICE_DAY

SERIES_COLUMNS = ("device_id", "epoch_s", "temperature")

_DEVICE_BLOCK_WINDOW = over(["device_id", "block"], "epoch_s")


def rolling_temperature(points: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Compute per-device statistics over the trailing ``window_s`` seconds, current point included.

    A sliding frame would re-aggregate up to ``window_s`` rows for each point. Instead, time is
    split into blocks of the window length. Each window is then a prefix of the point's block plus a
    suffix of the previous block, and both are running aggregates that cost O(1) per point.
    """
    block_keys = ["device_id", "block"]
    prefix_window = over(block_keys, "second, is_own", UP_TO_THIS_ROW)
    suffix_window = over(block_keys, "second DESC, is_own DESC", EARLIER_ROWS)

    def build_partial_aggs(agg_func: str) -> tuple[str, str]:
        return (
            f"{agg_func}(own_degrees) {prefix_window}",
            f"{agg_func}(earlier_degrees) {suffix_window}",
        )

    return (
        points.selectExpr(*SERIES_COLUMNS, "explode(array(true, false)) AS is_own")
        .selectExpr(
            "*",
            f"{floor_div('epoch_s', window_s)} + if(is_own, 0, 1) AS block",
            f"pmod(epoch_s, {window_s}) AS second",
            "if(is_own, temperature, NULL) AS own_degrees",
            "if(is_own, NULL, temperature) AS earlier_degrees",
        )
        .selectExpr(
            *SERIES_COLUMNS,
            "is_own",
            "{} + {} AS window_points".format(*build_partial_aggs("count")),
            "least({}, {}) AS window_min".format(*build_partial_aggs("min")),
            "greatest({}, {}) AS window_max".format(*build_partial_aggs("max")),
            "{} + coalesce({}, 0) AS window_sum".format(*build_partial_aggs("sum")),
        )
        .filter("is_own")
        .selectExpr(
            "* EXCEPT (is_own, window_sum)", "window_sum / window_points AS window_mean"
        )
    )


def temperature_jumps(
    points: DataFrame, min_jump: int = 15, max_gap_s: int = 300
) -> DataFrame:
    """Return points that differ from the previous point by at least ``min_jump`` degrees.

    The two points must be at most ``max_gap_s`` seconds apart.
    """
    return (
        with_day_overlap(points.select(*SERIES_COLUMNS), max_gap_s)
        .selectExpr(
            "*",
            f"lag(temperature) {_DEVICE_BLOCK_WINDOW} AS previous_temperature",
            f"epoch_s - lag(epoch_s) {_DEVICE_BLOCK_WINDOW} AS gap_s",
        )
        .filter(f"is_own AND gap_s <= {max_gap_s}")
        .selectExpr(
            *SERIES_COLUMNS,
            "previous_temperature",
            "CAST(temperature AS BIGINT) - previous_temperature AS jump",
            "gap_s",
        )
        .filter(f"abs(jump) >= {min_jump}")
    )


def stuck_sensors(
    points: DataFrame, min_points: int = 10, min_span_s: int = HOUR_S
) -> DataFrame:
    """Find long runs of identical temperatures. Time gaps do not end a run."""
    is_long_run = f"run_rows >= {min_points} AND run_end - run_start >= {min_span_s}"
    return find_consecutive_runs(
        points, ["device_id"], "reading_day", "epoch_s", "temperature", is_long_run
    ).selectExpr(
        "device_id",
        "run_start AS start_s",
        "run_end AS end_s",
        "run_rows AS points",
        "temperature",
    )


def resample_temperature(
    points: DataFrame, step_s: int = 300, max_gap_s: int = 1800
) -> DataFrame:
    """Resample to a regular grid, interpolating linearly across gaps of up to ``max_gap_s``."""
    grid_start = floor_to(f"epoch_s + {step_s - 1}", step_s)
    grid_end = floor_to("coalesce(next_s - 1, epoch_s)", step_s)
    # The weighted sum is an exact integer, so only the final division introduces rounding.
    interpolation_expr = """(temperature * (next_s - grid_s) + next_temperature * (grid_s - epoch_s))
        / (next_s - epoch_s)"""
    return (
        _with_next_point(points, max_gap_s)
        .selectExpr(
            "*",
            f"explode(if({grid_start} <= {grid_end}, sequence({grid_start}, {grid_end}, {step_s}), NULL)) AS grid_s",
        )
        .selectExpr(
            "device_id",
            "grid_s",
            f"if(grid_s = epoch_s, CAST(temperature AS DOUBLE), {interpolation_expr}) AS temperature",
            "grid_s != epoch_s AS interpolated",
        )
    )


def time_weighted_temperature(
    points: DataFrame, max_hold_s: int = 1800, hot_threshold: int = 80
) -> DataFrame:
    """Compute daily time-weighted mean temperatures, so bursts of readings do not bias the mean."""
    first_day = floor_to("epoch_s", DAY_S)
    last_day = floor_to("until_s - 1", DAY_S)
    return (
        _with_next_point(points, max_hold_s)
        .selectExpr(
            *SERIES_COLUMNS, f"coalesce(next_s, epoch_s + {max_hold_s}) AS until_s"
        )
        .selectExpr(
            "*", f"explode(sequence({first_day}, {last_day}, {DAY_S})) AS midnight_s"
        )
        .selectExpr(
            "device_id",
            "temperature",
            f"{utc_day('midnight_s')} AS reading_day",
            f"least(until_s, midnight_s + {DAY_S}) - greatest(epoch_s, midnight_s) AS held_s",
        )
        .groupBy(*DEVICE_DAY)
        .agg(
            *named_columns(
                covered_s="sum(held_s)",
                mean_temperature="sum(held_s * temperature) / sum(held_s)",
                hot_s=f"sum(if(temperature >= {hot_threshold}, held_s, 0))",
            )
        )
    )


def _with_next_point(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Add ``next_s`` and ``next_temperature`` from the device's next point.

    ``next_s`` is null if no point follows within ``max_gap_s`` seconds.
    """
    return (
        with_day_overlap(points.select(*SERIES_COLUMNS), -max_gap_s)
        .selectExpr(
            "*",
            f"lead(epoch_s) {_DEVICE_BLOCK_WINDOW} AS following_s",
            f"lead(temperature) {_DEVICE_BLOCK_WINDOW} AS next_temperature",
        )
        .filter("is_own")
        .selectExpr(
            *SERIES_COLUMNS,
            f"if(following_s - epoch_s <= {max_gap_s}, following_s, NULL) AS next_s",
            "next_temperature",
        )
    )
