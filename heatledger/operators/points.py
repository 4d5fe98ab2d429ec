"""Cleaned time series used as input to the analyses.

A *point* is a device's deduplicated temperature for one second. A *fix* is its precise position for
one second. There is at most one of each per device and second, so a device-day never exceeds 86,400
rows regardless of message volume. This bound lets operators safely partition by device and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.geo import is_valid_coordinate
from heatledger.functions.numbers import floor_to
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S, is_valid_epoch, utc_day
from heatledger.operators.decode import (
    filter_accepted,
    decode_enveloped,
    extract_payload,
)
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.rows import flatten_readings
from heatledger.schemas import ARRIVAL_ORDER, DEVICE_SECOND, READING_FIELDS

# Temperatures outside this range are fault codes or glitches and should not be used for training.
IS_PLAUSIBLE = "temperature BETWEEN -100 AND 200"

_READING_DAY = f"{utc_day('epoch_s')} AS reading_day"


def prepare_dated_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID and valid timestamp, flatten them and add their UTC day."""
    valid_readings = readings.filter(
        f"device_id IS NOT NULL AND {is_valid_epoch('epoch_s')}"
    )
    return flatten_readings(valid_readings).selectExpr("*", _READING_DAY)


def points(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest reading per device and second, dropping it if its temperature is null."""
    dated = prepare_dated_readings(readings).drop("reading_day")
    latest = last_write_wins(dated, DEVICE_SECOND, ["reading_id"])
    return latest.filter("temperature IS NOT NULL").selectExpr(
        *keep, *READING_FIELDS, _READING_DAY
    )


def filter_plausible(points: DataFrame) -> DataFrame:
    """Drop points with out-of-range temperatures (fault codes and glitches)."""
    return points.filter(IS_PLAUSIBLE)


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_s``, the start of the reading's hour in epoch seconds."""
    return df.selectExpr("*", f"{floor_to('epoch_s', HOUR_S)} AS hour_s")


def fixes(envelope_messages: DataFrame) -> DataFrame:
    """Return the latest enveloped reading per device and second, if its coordinates are valid.

    Coordinates (0, 0) are excluded because receivers report them when they have no signal.
    """
    decoded = filter_accepted(decode_enveloped(extract_payload(envelope_messages)))
    return (
        last_write_wins(decoded, DEVICE_SECOND, ARRIVAL_ORDER)
        .filter(
            f"{is_valid_coordinate('latitude', 'longitude')} AND (latitude != 0 OR longitude != 0)"
        )
        .selectExpr(*READING_FIELDS, _READING_DAY)
    )


def get_home_locations(points: DataFrame) -> DataFrame:
    """Return each device's most frequent location as the struct ``home``.

    Ties are broken by lowest latitude, then lowest longitude.
    """
    return (
        points.filter(is_valid_coordinate("latitude", "longitude"))
        .groupBy("device_id", "latitude", "longitude")
        .agg(*named_columns(visits="count(*)"))
        .groupBy("device_id")
        .agg(
            *named_columns(
                home="min_by(struct(latitude, longitude), (-visits, latitude, longitude))"
            )
        )
    )
