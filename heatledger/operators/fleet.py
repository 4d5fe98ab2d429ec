"""Daily fleet-wide metrics. Window functions here process at most one row per device and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import utc_hour
from heatledger.operators.points import prepare_dated_readings
from heatledger.operators.rows import with_day
from heatledger.operators.skew import over
from heatledger.schemas import DEVICE_DAY

_DEVICE_DAY_WINDOW = over(["device_id"], "reading_day")


def fleet_activity(readings: DataFrame) -> DataFrame:
    """Count active, new, returning and newly silent devices for each day with readings."""
    device_days = (
        prepare_dated_readings(readings)
        .select(*DEVICE_DAY)
        .distinct()
        .selectExpr(
            "reading_day AS day",
            f"datediff(reading_day, lag(reading_day) {_DEVICE_DAY_WINDOW}) AS days_since",
            f"datediff(lead(reading_day) {_DEVICE_DAY_WINDOW}, reading_day) AS days_until",
        )
    )
    event_type = "CASE WHEN days_since IS NULL THEN 'new' WHEN days_since > 1 THEN 'back' ELSE 'on' END"
    events = device_days.selectExpr(
        f"""inline(array(
            struct(day AS reading_day, {event_type} AS event),
            struct(date_add(day, 1) AS reading_day, if(days_until = 1, NULL, 'off') AS event)))"""
    )
    return (
        events.groupBy("reading_day")
        .agg(
            *named_columns(
                active_devices="count_if(event != 'off')",
                new_devices="count_if(event = 'new')",
                returning_devices="count_if(event = 'back')",
                silent_devices="count_if(event = 'off')",
            )
        )
        .filter("active_devices > 0")
    )


def daily_peaks(points: DataFrame, zone: str) -> DataFrame:
    """Return each device's high per calendar day in ``zone``, with its first time and location."""
    # One sort key: highest temperature, then earliest time. Safe as a day is under 2^20 seconds.
    peak_sort_key = f"CAST(temperature AS BIGINT) * {2**20} - epoch_s"
    return (
        with_day(points, zone, "local_day")
        .groupBy("device_id", "local_day")
        .agg(
            *named_columns(
                points="count(*)",
                max_temperature="max(temperature)",
                peak_epoch_s=f"max_by(epoch_s, {peak_sort_key})",
                latitude=f"max_by(latitude, {peak_sort_key})",
                longitude=f"max_by(longitude, {peak_sort_key})",
            )
        )
    )


def hottest_devices_per_day(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's hottest devices, with their change from the previous calendar day.

    Spark applies the limit on ``place`` in every task before the shuffle, so each day's ranking
    receives ``top_n`` rows per task rather than the whole fleet.
    """
    is_consecutive_day = (
        f"datediff(reading_day, lag(reading_day) {_DEVICE_DAY_WINDOW}) = 1"
    )
    change = (
        f"CAST(max_temperature AS BIGINT) - lag(max_temperature) {_DEVICE_DAY_WINDOW}"
    )
    rank_window = over(["reading_day"], "max_temperature DESC, device_id")
    return (
        points.groupBy(*DEVICE_DAY)
        .agg(*named_columns(max_temperature="max(temperature)"))
        .selectExpr("*", f"if({is_consecutive_day}, {change}, NULL) AS day_change")
        .selectExpr(
            "reading_day",
            f"row_number() {rank_window} AS place",
            "device_id",
            "max_temperature",
            "day_change",
        )
        .filter(f"place <= {top_n}")
    )


def temperature_rollup(points: DataFrame) -> DataFrame:
    """Aggregate temperatures at the device-hour, device-day, device, day and fleet grains.

    Points are pre-aggregated by hour, so the five grouping sets expand only the hourly rows.
    """
    device = "device_id"
    day = "reading_day"
    hour = "reading_hour"
    hourly_stats = (
        points.selectExpr("*", f"{utc_hour('epoch_s')} AS {hour}")
        .groupBy(device, day, hour)
        .agg(
            *named_columns(
                points="count(*)",
                low="min(temperature)",
                high="max(temperature)",
                total="CAST(sum(temperature) AS DECIMAL(28, 0))",
            )
        )
        .selectExpr("*", f"{device} AS member")
    )
    grain = f"""CASE
        WHEN {hour} IS NOT NULL THEN 'device_hour'
        WHEN {device} IS NOT NULL THEN if({day} IS NULL, 'device', 'device_day')
        ELSE if({day} IS NULL, 'fleet', 'day') END"""
    grouping_sets = [[device, day, hour], [device, day], [device], [day], []]
    return (
        hourly_stats.groupingSets(grouping_sets, device, day, hour)
        .agg(
            *named_columns(
                points="sum(points)",
                devices="count(DISTINCT member)",
                min_temperature="min(low)",
                max_temperature="max(high)",
                mean_temperature="CAST(sum(total) AS DOUBLE) / sum(points)",
            )
        )
        .selectExpr(f"{grain} AS grain", "*")
    )
