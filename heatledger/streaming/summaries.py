"""Streaming jobs that maintain aggregate tables, handling overwritten and late readings.

A maximum cannot be retracted incrementally, so jobs that compute one store deduplicated readings per
device and second in ``<table>_seconds`` and recompute the affected groups from there. Each group spans
at most one device-hour, and the tables are indexed so that a batch reads little unrelated data.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.geo import is_valid_coordinate
from heatledger.functions.numbers import floor_to
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S, to_epoch_seconds, utc_day
from heatledger.operators.decode import (
    filter_accepted,
    decode_readings,
    extract_payload,
    clear_accepted_raw_value,
)
from heatledger.operators.matching import decode_both_formats, match_formats
from heatledger.operators.points import prepare_dated_readings, with_hour
from heatledger.operators.readings import latest_per_device
from heatledger.operators.rows import with_day
from heatledger.schemas import ARRIVAL_ORDER, DEVICE_DAY, DEVICE_SECOND, POSITION
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.stores import ARRIVAL_COLUMNS, DEVICE_INDEX
from heatledger.sources.workspace import meanwhile
from heatledger.streaming.runner import DEFAULT_INTERVAL, start, start_with_quarantine

# Allowed lateness: an hourly window closes this many seconds after it ends.
GRACE_S = 600

WINDOW_S = HOUR_S
SLIDE_S = 900

_SECOND = "device_id string, epoch_s bigint, temperature int, reading_day date"
_PLACE = ("latitude", "longitude")
_DEVICE_HOUR = (*DEVICE_DAY, "hour_s")

_BY_HOUR = {"hour_s": f"hour_s DIV {HOUR_S}"}
_BY_PANE = {"pane_s": f"pane_s DIV {SLIDE_S}"}
_BY_PLACE = {name: name for name in _PLACE}

LATEST_READINGS = Layout(
    "device_id string, reading_id bigint, temperature int, latitude bigint, longitude bigint, "
    "epoch_s bigint, newest_epoch_s bigint, stale boolean",
    key=["device_id"],
)
DAILY_SUMMARY = Layout(
    "device_id string, reading_day date, data_points bigint, max_temperature int",
    key=DEVICE_DAY,
    day="reading_day",
)
HOURLY_CLOSE = Layout(
    "device_id string, hour_s bigint, data_points bigint, max_temperature int, "
    "late_messages bigint, reading_day date",
    key=["device_id", "hour_s"],
    day="reading_day",
)
LATE_MESSAGES = Layout(
    f"{ARRIVAL_COLUMNS}, raw_value string, hour_s bigint, {_SECOND}",
    key=POSITION,
    day="reading_day",
    index=_BY_HOUR | DEVICE_INDEX,
)
SLIDING_WINDOWS = Layout(
    "latitude bigint, longitude bigint, window_start_s bigint, points bigint, devices bigint, "
    "max_temperature int, mean_temperature double, reading_day date",
    key=[*_PLACE, "window_start_s"],
    day="reading_day",
    index={"window_start_s": f"window_start_s DIV {SLIDE_S}"} | _BY_PLACE,
)
VERDICTS = Layout(
    "msg_partition bigint, msg_offset bigint, device_id string, epoch_s bigint, temperature int, "
    "flat_temperature int, verdict string, reading_day date",
    key=POSITION,
    day="reading_day",
)

_MESSAGE_SECONDS = Layout(
    f"{ARRIVAL_COLUMNS}, hour_s bigint, {_SECOND}",
    key=DEVICE_SECOND,
    version=ARRIVAL_ORDER,
    day="reading_day",
    index=_BY_HOUR | DEVICE_INDEX,
)
_HOURS = Layout(
    f"{DAILY_SUMMARY.columns}, hour_s bigint",
    key=_DEVICE_HOUR,
    day="reading_day",
    index=DEVICE_INDEX,
)
_PLACED_SECONDS = Layout(
    f"reading_id bigint, latitude bigint, longitude bigint, pane_s bigint, {_SECOND}",
    key=DEVICE_SECOND,
    version=["reading_id"],
    day="reading_day",
    index=_BY_PANE | DEVICE_INDEX,
)
_PANES = Layout(
    "device_id string, pane_s bigint, latitude bigint, longitude bigint, points bigint, "
    "total bigint, high int, reading_day date",
    key=["device_id", "pane_s", *_PLACE],
    day="reading_day",
    index=_BY_PANE | DEVICE_INDEX,
)
_PANES_BY_PLACE = replace(_PANES, index=_BY_PANE | _BY_PLACE)
_BOTH_TOPICS = Layout(
    f"is_enveloped boolean, {ARRIVAL_COLUMNS}, {_SECOND}",
    key=["is_enveloped", *POSITION],
    day="reading_day",
    index={"epoch_s": f"epoch_s DIV {SLIDE_S}"} | DEVICE_INDEX,
)


def latest_readings(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the latest reading for each device, by arrival order.

    The state is one row per device and never needs recomputing, so it lives in Spark's state store.
    """
    write_batch = KeyedTable(readings.sparkSession, table, LATEST_READINGS).upsert
    return start(
        latest_per_device(readings),
        write_batch,
        "latest-readings",
        checkpoint,
        interval,
    )


def daily_summary(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the data point count and maximum temperature per device and day."""
    spark = messages.sparkSession
    summary_table = KeyedTable(spark, table, DAILY_SUMMARY)
    seconds_table = KeyedTable(
        spark, companion_path(table, "seconds"), _MESSAGE_SECONDS
    )
    hours_table = KeyedTable(spark, companion_path(table, "hours"), _HOURS)

    def write_batch(readings: DataFrame) -> None:
        _, current = seconds_table.upsert_groups(
            with_hour(with_day(readings)), _DEVICE_HOUR
        )
        aggs = named_columns(data_points="count(*)", max_temperature="max(temperature)")
        _, current = hours_table.upsert_groups(
            current.groupBy(*_DEVICE_HOUR).agg(*aggs), DEVICE_DAY
        )
        aggs = named_columns(
            data_points="sum(data_points)", max_temperature="max(max_temperature)"
        )
        summary_table.upsert(current.groupBy(*DEVICE_DAY).agg(*aggs), unique=True)

    decoded = clear_accepted_raw_value(decode_readings(extract_payload(messages)))
    return start_with_quarantine(
        decoded, write_batch, "daily-summary", table, checkpoint, interval
    )


def hourly_close(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain hourly aggregates that are finalised ten minutes after the hour ends.

    Late messages go to ``<table>_late`` and are only counted. Lateness is based on each message's
    arrival time, because one device with a fast clock would advance a watermark for all devices.
    """
    spark = messages.sparkSession
    hourly_table = KeyedTable(spark, table, HOURLY_CLOSE)
    late_table = KeyedTable(spark, companion_path(table, "late"), LATE_MESSAGES)
    seconds_table = KeyedTable(
        spark, companion_path(table, "seconds"), _MESSAGE_SECONDS
    )
    is_late = f"{to_epoch_seconds('arrived_at')} >= hour_s + {HOUR_S + GRACE_S}"

    def write_batch(readings: DataFrame) -> None:
        dated = with_hour(with_day(readings))
        is_initial_load = seconds_table.is_new and late_table.is_new
        with meanwhile(spark, late_table.upsert, dated.filter(is_late)):
            seconds_table.upsert(dated.filter(f"NOT {is_late}"))
        on_time = seconds_table.last_written()
        late = late_table.last_written()
        if not is_initial_load:
            affected_hours = (
                on_time.select(*_DEVICE_HOUR)
                .union(late.select(*_DEVICE_HOUR))
                .distinct()
            )
            on_time = seconds_table.lookup(affected_hours)
            late = late_table.lookup(affected_hours)
        flagged = on_time.selectExpr(
            *_DEVICE_HOUR, "temperature", "false AS is_late"
        ).union(late.selectExpr(*_DEVICE_HOUR, "NULL", "true"))
        aggs = named_columns(
            data_points="count_if(NOT is_late)",
            max_temperature="max(temperature)",
            late_messages="count_if(is_late)",
        )
        hourly_table.upsert(flagged.groupBy(*_DEVICE_HOUR).agg(*aggs), unique=True)

    decoded = decode_readings(extract_payload(messages))
    return start_with_quarantine(
        decoded, write_batch, "hourly-close", table, checkpoint, interval
    )


def sliding_windows(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain temperature statistics per location over one-hour windows sliding every 15 minutes.

    Points are pre-aggregated by device, location and 15-minute *pane*, so only panes are exploded into
    the four overlapping windows. Grouping by device until the last step limits skew from hot locations.
    """
    spark = readings.sparkSession
    windows_table = KeyedTable(spark, table, SLIDING_WINDOWS)
    seconds_table = KeyedTable(spark, companion_path(table, "seconds"), _PLACED_SECONDS)
    panes_table = KeyedTable(spark, companion_path(table, "panes"), _PANES)
    places_table = KeyedTable(spark, companion_path(table, "places"), _PANES_BY_PLACE)
    pane_key = [*DEVICE_DAY, "pane_s"]

    def write_batch(batch: DataFrame) -> None:
        affected_keys, current = seconds_table.upsert_groups(batch, pane_key)
        valid_points = current.filter(
            f"temperature IS NOT NULL AND {is_valid_coordinate(*_PLACE)}"
        )
        # An overwrite can change a point's location. Retain the previous pane even if it is now empty,
        # so that a retry of this batch can still identify the windows to recompute.
        previous = panes_table.lookup(affected_keys).selectExpr(
            *pane_key, *_PLACE, "NULL AS temperature"
        )
        aggs = named_columns(
            points="count(temperature)",
            total="sum(temperature)",
            high="max(temperature)",
        )
        grouped = (
            valid_points.select(previous.columns)
            .union(previous)
            .groupBy(*pane_key, *_PLACE)
        )
        panes_table.upsert(grouped.agg(*aggs), unique=True)
        changed = panes_table.last_written()
        if places_table.is_new:
            with meanwhile(spark, partial(places_table.upsert, unique=True), changed):
                windows_table.upsert(_window_statistics(changed), unique=True)
            return
        places_table.upsert(changed, unique=True)
        windows = (
            _explode_windows(changed)
            .select(*_PLACE, "window_start_s", "reading_day")
            .distinct()
        )
        statistics = _window_statistics(
            places_table.lookup(_panes_for_windows(windows))
        )
        windows_table.replace_groups(
            windows, statistics.join(windows, windows.columns, "left_semi")
        )

    stream = prepare_dated_readings(readings).selectExpr(
        "*", f"{floor_to('epoch_s', SLIDE_S)} AS pane_s"
    )
    return start(stream, write_batch, "sliding-windows", checkpoint, interval)


def match_topics(
    flat_messages: DataFrame,
    envelope_messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Reconcile the topics, recording whether each enveloped reading reached the flat topic unchanged.

    A verdict is written immediately and updated if the matching message arrives in a later batch.
    """
    spark = flat_messages.sparkSession
    verdicts_table = KeyedTable(spark, table, VERDICTS)
    messages_table = KeyedTable(spark, companion_path(table, "messages"), _BOTH_TOPICS)

    def write_batch(batch: DataFrame) -> None:
        _, current = messages_table.upsert_groups(
            batch, [*DEVICE_SECOND, "reading_day"]
        )
        verdicts_table.upsert(with_day(match_formats(current)), unique=True)

    readings = with_day(
        filter_accepted(decode_both_formats(flat_messages, envelope_messages))
    )
    stream = readings.drop("topic", "raw_value", *_PLACE)
    return start(stream, write_batch, "match-topics", checkpoint, interval)


def _explode_windows(panes: DataFrame) -> DataFrame:
    """Return one row per pane and containing window, with ``reading_day`` set from the window start."""
    starts = f"sequence(pane_s - {WINDOW_S - SLIDE_S}, pane_s, {SLIDE_S})"
    return (
        panes.drop("reading_day")
        .selectExpr("*", f"explode({starts}) AS window_start_s")
        .selectExpr("*", f"{utc_day('window_start_s')} AS reading_day")
    )


def _panes_for_windows(windows: DataFrame) -> DataFrame:
    starts = (
        f"sequence(window_start_s, window_start_s + {WINDOW_S - SLIDE_S}, {SLIDE_S})"
    )
    panes = windows.selectExpr(*_PLACE, f"explode({starts}) AS pane_s").distinct()
    return panes.selectExpr("*", f"{utc_day('pane_s')} AS reading_day")


def _window_statistics(panes: DataFrame) -> DataFrame:
    return (
        _explode_windows(panes.filter("points > 0"))
        .groupBy(*_PLACE, "window_start_s", "reading_day")
        .agg(
            *named_columns(
                points="sum(points)",
                devices="count(DISTINCT device_id)",
                max_temperature="max(high)",
                mean_temperature="sum(CAST(total AS DOUBLE)) / sum(points)",
            )
        )
    )
