"""Distinguishing clock errors from long reporting gaps, using the arrival order of readings.

Days with readings are sessionised into *eras*, separated by gaps longer than the allowed lateness.
The era with the most reporting hours is the main era and is assumed correct. If another era arrived
out of order relative to it, either that era's clock was wrong or some hours arrived late. The
explanation that affects fewer hours is chosen, regardless of the length of the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import DAY_S
from heatledger.operators.points import with_hour
from heatledger.operators.skew import UP_TO_THIS_ROW, join_skewed, over
from heatledger.schemas import DEVICE_DAY
from heatledger.sources.workspace import materialize

# Allowed lateness: readings may arrive this many days out of order without implying a clock error.
LATE_DAYS = 7


def find_valid_clock_days(points: DataFrame) -> DataFrame:
    """Return each device's days whose event time is consistent with ``reading_id`` order.

    The order must hold across the fleet. A device's era must also either have arrived with the
    fleet's readings for the same hours or be in order within the device. A non-main era starting at
    the Unix epoch indicates an unset clock and is excluded regardless of arrival order.
    """
    by_hour = with_hour(points).groupBy(*DEVICE_DAY, "hour_s")
    aggregates = named_columns(
        first_id="min(reading_id)", last_id="max(reading_id)", readings="count(*)"
    )
    device_hours = materialize(by_hour.agg(*aggregates), "arrivals")
    # One row per calendar hour. Devices are weighted equally, so a high-volume one cannot dominate.
    fleet_hours = device_hours.groupBy("reading_day", "hour_s").agg(
        *named_columns(
            usual_id="percentile_approx(first_id, 0.5)",
            first_id="min(first_id)",
            last_id="max(last_id)",
            readings="sum(readings)",
            votes="count(*)",
            fleet="min(0)",
        )
    )
    lateness_frame = (
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {LATE_DAYS * DAY_S} PRECEDING"
    )
    arrival_bounds = _filter_in_order_hours(fleet_hours, ["fleet"]).selectExpr(
        "hour_s",
        f"last(usual_id) {over(['fleet'], 'hour_s', lateness_frame)} AS too_early",
        f"last(usual_id) {over(['fleet'], 'hour_s DESC', lateness_frame)} AS too_late",
    )
    device_hours = device_hours.selectExpr("*", "first_id AS usual_id", "1 AS votes")
    device_hours = join_skewed(device_hours, arrival_bounds, ["hour_s"], "inner")
    within_bounds = (
        "ifnull(first_id > too_early, true) AND ifnull(first_id < too_late, true)"
    )
    return (
        _filter_in_order_hours(device_hours, ["device_id"], within_bounds)
        .select(*DEVICE_DAY)
        .distinct()
    )


def _filter_in_order_hours(
    hours: DataFrame, keys: Sequence[str], on_time: str = "false"
) -> DataFrame:
    """Keep the main era and any era with more weight than the main-era hours out of order with it.

    An hour's arrival position is that of its first reading, except for the main era's last hour,
    which extends to its last reading. Hours matching ``on_time`` always count as in order.
    """
    gap_days = f"datediff(reading_day, lag(reading_day) {over(keys, 'hour_s')})"
    cumulative_window = over(keys, "hour_s", UP_TO_THIS_ROW)
    era_window = over([*keys, "era"])

    def sum_weights(condition: str, window: str) -> str:
        sums = (
            f"sum(if({condition}, {name}, 0)) {window} {name}"
            for name in ("votes", "readings")
        )
        return f"struct({', '.join(sums)})"

    era_stats = f"""struct({sum_weights("true", era_window)} AS weight, era, min(hour_s) {era_window} AS first_s,
        max(hour_s) {era_window} AS last_s, abs(unix_date(min(reading_day) {era_window})) <= 1 AS is_unset)"""
    main_before, main_after = (
        sum_weights("era = main.era", over(keys, by)) for by in ("began", "ended DESC")
    )
    return (
        hours.selectExpr("*", f"{gap_days} AS pause")
        .selectExpr("*", f"count_if(pause > {LATE_DAYS}) {cumulative_window} AS era")
        .selectExpr("*", f"{era_stats} AS own")
        .selectExpr("*", f"max(own) {over(keys)} AS main")
        .selectExpr(
            "*",
            "if(hour_s = main.first_s, first_id, usual_id) AS began",
            "if(hour_s = main.last_s, last_id, usual_id) AS ended",
        )
        .selectExpr(
            "*",
            f"{on_time} OR own.weight > if(era < main.era, {main_before}, {main_after}) AS fits",
        )
        .selectExpr("*", f"avg(int(fits)) {era_window} AS fitting")
        # Late arrival can put an earlier era's hours out of order, but never a later era's.
        .selectExpr("*", "if(era < main.era, fitting >= 0.5, fitting > 0.5) AS is_real")
        .filter("era = main.era OR is_real AND NOT own.is_unset")
    )
