"""Conversions between readings, messages and stored rows. None of them needs a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heatledger.functions.numbers import parse_cell_integer
from heatledger.functions.sql_text import literal
from heatledger.functions.times import (
    valid_epoch_or_null,
    to_local_timestamp,
    to_epoch_seconds,
    is_valid_epoch,
    parse_date_prefix,
    local_text,
    offset_text,
    utc_day,
)

# First and last second of the UTC years 1900 to 9998. Earlier zone offsets can include seconds, and
# later local times can overflow into the year 10000. The stored formats can represent neither.
ZONED_EPOCH_RANGE = (-2_208_988_800, 253_370_764_799)

# The text after the last underscore of a row key. Device ids may contain underscores themselves.
KEY_SUFFIX = "if(contains(row_key, '_'), substring_index(row_key, '_', -1), NULL)"


def flatten_readings(readings: DataFrame) -> DataFrame:
    """Flatten the ``coords`` struct into ``latitude`` and ``longitude`` columns."""
    return readings.selectExpr("*", "coords.latitude", "coords.longitude").drop(
        "coords"
    )


def with_raw_value(readings: DataFrame) -> DataFrame:
    """Add ``raw_value``: the reading as a flat message in compact JSON, omitting null fields."""
    fields = "device_id AS deviceId, temperature, coords AS location, epoch_s AS `time`"
    json_expr = f"to_json(struct({fields}), map('ignoreNullFields', 'true'))"
    return readings.withColumn("raw_value", expr(json_expr))


def encode_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize readings as topic records, keyed by device to preserve per-device ordering."""
    return with_raw_value(readings).selectExpr(
        *keep, "device_id AS msg_key", "raw_value AS msg_value"
    )


def with_row_key(readings: DataFrame) -> DataFrame:
    """Add ``row_key`` as ``<device_id>_<epoch_s>``, without padding; null if either is null."""
    return readings.withColumn(
        "row_key", expr("concat(device_id, '_', CAST(epoch_s AS STRING))")
    )


def with_local_time(
    readings: DataFrame, zone: str = "UTC", name: str = "time_text"
) -> DataFrame:
    """Add the time in ``zone`` as ``yyyy-MM-dd'T'HH:mm:ss.SSS``; null outside years 1 to 9999."""
    local_ts = to_local_timestamp(valid_epoch_or_null("epoch_s"), zone)
    return readings.withColumn(name, expr(local_text(local_ts)))


def with_offset_time(
    readings: DataFrame, zone: str = "UTC", name: str = "time_text"
) -> DataFrame:
    """Add the time in ``zone`` as ``yyyy-MM-dd'T'HH:mm:ssXXX``; null outside years 1 to 9999."""
    local_ts = to_local_timestamp(valid_epoch_or_null("epoch_s"), zone)
    return readings.withColumn(
        name, expr(offset_text(local_ts, _offset_minutes(local_ts)))
    )


def with_day(
    readings: DataFrame, zone: str = "UTC", name: str = "reading_day"
) -> DataFrame:
    """Add the calendar day of the reading in ``zone``; null outside years 1 to 9999."""
    return readings.withColumn(
        name, expr(utc_day(to_local_timestamp(valid_epoch_or_null("epoch_s"), zone)))
    )


def with_arrival_day(messages: DataFrame) -> DataFrame:
    """Add ``arrival_day``, the UTC date on which the broker received the message."""
    return messages.withColumn(
        "arrival_day", expr(utc_day(to_epoch_seconds("arrived_at")))
    )


def with_key_day(stored_rows: DataFrame) -> DataFrame:
    """Add ``key_day``, the UTC date of the row key's epoch suffix; null if missing or invalid."""
    epoch_s = valid_epoch_or_null(parse_cell_integer(KEY_SUFFIX, "BIGINT"))
    return stored_rows.withColumn("key_day", expr(utc_day(epoch_s)))


def explode_time_zones(readings: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Return one row per reading and zone, with ``local_text``, ``offset_text`` and ``local_day``."""
    epoch_s = "if(epoch_s BETWEEN {} AND {}, epoch_s, NULL)".format(*ZONED_EPOCH_RANGE)
    zone_structs = ", ".join(
        f"struct({literal(zone)} AS zone_name, {to_local_timestamp(epoch_s, zone)} AS clock)"
        for zone in zones
    )
    return (
        readings.selectExpr("*", f"inline(array({zone_structs}))")
        .selectExpr(
            "*",
            f"{local_text('clock')} AS local_text",
            f"{offset_text('clock', _offset_minutes('clock'))} AS offset_text",
            f"{utc_day('clock')} AS local_day",
        )
        .drop("clock")
    )


def checked_readings(readings: DataFrame) -> DataFrame:
    """Validate typed readings for storage, adding a rejection ``reason`` that is null if valid."""
    reason_expr = f"""CASE WHEN device_id IS NULL THEN 'no_device' WHEN coords IS NULL THEN 'no_location'
        WHEN NOT {is_valid_epoch("epoch_s")} THEN 'bad_time' END"""
    return readings.withColumn("reason", expr(reason_expr))


def as_decoded(readings: DataFrame) -> DataFrame:
    """Flatten typed readings to match ingest's decoding; null temperatures and times become 0."""
    return flatten_readings(with_raw_value(readings)).fillna(
        0, ["temperature", "epoch_s"]
    )


def with_zoned_time(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``time_text`` like :func:`with_offset_time`, but null outside ``ZONED_EPOCH_RANGE``."""
    time_expr = "if(epoch_s BETWEEN {} AND {}, time_text, NULL)".format(
        *ZONED_EPOCH_RANGE
    )
    return with_offset_time(readings, zone).withColumn("time_text", expr(time_expr))


TIME_PATTERNS = {"local": with_local_time, "offset": with_zoned_time}


def to_text_rows(
    readings: DataFrame, zone: str = "UTC", pattern: str = "local"
) -> DataFrame:
    """Convert flat readings to keyed text-store rows; missing coordinates become ``"null"``."""
    return TIME_PATTERNS[pattern](with_row_key(readings), zone).withColumns(
        {
            "temperature": expr("CAST(temperature AS STRING)"),
            "latitude": expr("coalesce(CAST(latitude AS STRING), 'null')"),
            "longitude": expr("coalesce(CAST(longitude AS STRING), 'null')"),
        }
    )


def from_text_rows(stored_rows: DataFrame) -> DataFrame:
    """Parse text rows into typed columns so numbers sort numerically. Invalid cells become null."""
    return stored_rows.selectExpr(
        "row_key",
        "raw_value",
        "device_id",
        f"{parse_cell_integer('temperature', 'INT')} AS temperature",
        f"{parse_cell_integer('latitude', 'BIGINT')} AS latitude",
        f"{parse_cell_integer('longitude', 'BIGINT')} AS longitude",
        f"{parse_cell_integer(KEY_SUFFIX, 'BIGINT')} AS epoch_s",
        f"{parse_date_prefix('time_text')} AS reading_day",
    )


def filter_day(df: DataFrame, day: date) -> DataFrame:
    """Filter to one calendar day, using ``reading_day`` if present and ``time_text`` otherwise.

    Either predicate is pushed down to the Parquet scan.
    """
    if "reading_day" in df.columns:
        return df.filter(f"reading_day = DATE '{day.isoformat()}'")
    return df.filter(f"startswith(time_text, '{day.isoformat()}')")


def _offset_minutes(local_ts: str) -> str:
    return f"(({local_ts} - epoch_s) DIV 60)"
