"""Last-write-wins deduplication and overwrite metrics for append-only typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import valid_epoch_or_null
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.rows import flatten_readings
from heatledger.schemas import DEVICE_SECOND


def compact_readings(readings: DataFrame) -> DataFrame:
    """Return the last reading written per device and second, with the number of ``writes``."""
    return _aggregate_by_device_second(readings).drop("coolest", "hottest")


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Return each device's last reading to arrive; ``stale`` if another has a later event time."""
    latest_aggs = _last_reading_aggregates(
        "reading_id", "temperature", "latitude", "longitude", "epoch_s"
    )
    return (
        flatten_readings(readings.filter("device_id IS NOT NULL"))
        .groupBy("device_id")
        .agg(
            *named_columns(
                **latest_aggs, newest_epoch_s=f"max({valid_epoch_or_null('epoch_s')})"
            )
        )
        .selectExpr("*", "coalesce(epoch_s < newest_epoch_s, false) AS stale")
    )


def drop_superseded(readings: DataFrame) -> DataFrame:
    """Keep each device's last reading, plus all readings with a null or empty device id."""
    latest = last_write_wins(
        readings.filter("device_id != ''"), ["device_id"], ["reading_id"]
    )
    return latest.union(readings.filter("device_id IS NULL OR device_id = ''"))


def compute_overwrite_loss(readings: DataFrame) -> DataFrame:
    """Count overwritten readings per device and report the peak temperatures sent and stored."""
    return (
        _aggregate_by_device_second(readings)
        .groupBy("device_id")
        .agg(
            *named_columns(
                readings="sum(writes)",
                overwritten="sum(writes - 1)",
                conflicting_seconds="count_if(coolest < hottest)",
                max_sent="max(hottest)",
                max_stored="max(temperature)",
            )
        )
    )


def _aggregate_by_device_second(readings: DataFrame) -> DataFrame:
    return (
        flatten_readings(
            readings.filter("device_id IS NOT NULL AND epoch_s IS NOT NULL")
        )
        .distinct()
        .groupBy(*DEVICE_SECOND)
        .agg(
            *named_columns(
                **_last_reading_aggregates(
                    "reading_id", "temperature", "latitude", "longitude"
                ),
                writes="count(*)",
                coolest="min(temperature)",
                hottest="max(temperature)",
            )
        )
    )


def _last_reading_aggregates(*columns: str) -> dict[str, str]:
    """Build aggregates that take each column from the row with the highest ``reading_id``.

    Rows with the same ``reading_id`` are duplicates, so all values come from the same reading.
    """
    return {name: f"max_by({name}, reading_id)" for name in columns}
