"""Jobs that track each device over time. A late reading can insert, update or delete a row.

Each job stores a few state rows per device and day, and uses them to rebuild the full history of
the devices in a batch. Only changed rows are written to the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.ranges import within
from heatledger.operators import episodes
from heatledger.operators.decode import (
    filter_accepted,
    decode_readings,
    extract_payload,
)
from heatledger.operators.points import prepare_dated_readings
from heatledger.schemas import DEVICE_DAY, DEVICE_SECOND
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.stores import DEVICE_INDEX
from heatledger.sources.workspace import staged
from heatledger.streaming.runner import DEFAULT_INTERVAL, BatchWriter, start

SESSIONS = Layout(
    "device_id string, start_s bigint, end_s bigint, data_points bigint",
    key=["device_id", "start_s"],
    index=DEVICE_INDEX,
)
HEAT_EPISODES = Layout(
    "device_id string, start_s bigint, cleared_s bigint, points bigint, peak_temperature int",
    key=["device_id", "start_s"],
    index=DEVICE_INDEX,
)
RECORD_HIGHS = Layout(
    "reading_id bigint, device_id string, epoch_s bigint, temperature int, previous_record int",
    key=["device_id", "reading_id"],
    index=DEVICE_INDEX,
)
SILENCES = Layout(
    "device_id string, silent_since timestamp, back_at timestamp",
    key=["device_id", "silent_since"],
    index=DEVICE_INDEX,
)

_POINTS_LAYOUT = Layout(
    "device_id string, epoch_s bigint, reading_id bigint, temperature int, reading_day date",
    key=DEVICE_SECOND,
    version=["reading_id"],
    day="reading_day",
    index=DEVICE_INDEX,
)
_PARTIAL_SESSIONS = Layout(
    f"{SESSIONS.columns}, reading_day date",
    key=[*DEVICE_DAY, "start_s"],
    index=DEVICE_INDEX,
)
_PARTIAL_HEAT_EPISODES = Layout(
    "device_id string, reading_day date, first_s bigint, start_s bigint, cleared_s bigint, "
    "warm_points bigint, points_from_start bigint, peak_temperature int, at_edge boolean",
    key=[*DEVICE_DAY, "first_s"],
    index=DEVICE_INDEX,
)
_ACTIVITY_SPANS = Layout(
    "device_id string, slot bigint, first_at timestamp, last_at timestamp",
    key=["device_id", "slot"],
    index=DEVICE_INDEX,
)
_LAST_SEEN = Layout(
    "heard_micros bigint, device_id string", key=["heard_micros", "device_id"]
)
_TOPIC_CLOCK = Layout("name string, micros bigint", key=["name"])

_READING_COLUMNS = ("reading_id", "device_id", "epoch_s", "temperature")

Transform = Callable[[DataFrame], DataFrame]


def reporting_sessions(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each device's online sessions. A late reading can merge two sessions."""
    partials = KeyedTable(
        readings.sparkSession, companion_path(table, "pieces"), _PARTIAL_SESSIONS
    )
    result = KeyedTable(readings.sparkSession, table, SESSIONS)
    write = _make_incremental_writer(
        episodes.session_pieces, partials, episodes.sessions, result
    )
    return start(
        _select_dated_readings(readings), write, "sessions", checkpoint, interval
    )


def heat_episodes(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each device's overheating episodes, including any ongoing episode."""
    partials = KeyedTable(
        readings.sparkSession, companion_path(table, "pieces"), _PARTIAL_HEAT_EPISODES
    )
    result = KeyedTable(readings.sparkSession, table, HEAT_EPISODES)
    write = _make_incremental_writer(
        episodes.heat_pieces, partials, episodes.heat_episodes, result
    )
    return start(
        _select_dated_readings(readings), write, "heat-episodes", checkpoint, interval
    )


def record_highs(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each device's history of record high temperatures.

    A reading that is not a record high never becomes one, so the result table is the only state.
    """
    result = KeyedTable(readings.sparkSession, table, RECORD_HIGHS)

    def write(batch: DataFrame) -> None:
        stored = result.lookup(batch.select("device_id").distinct())
        result.replace(
            stored, episodes.record_highs(batch.union(stored.select(*_READING_COLUMNS)))
        )

    return start(
        readings.select(*_READING_COLUMNS), write, "record-highs", checkpoint, interval
    )


def silent_devices(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each device's inactivity periods longer than six hours, with their end times.

    The clock is the topic's latest arrival time rather than wall-clock time, so a replay raises the
    same alerts. Each batch recomputes the devices it contains, plus those that cross the six-hour
    threshold as the clock advances.
    """
    spark = messages.sparkSession
    result = KeyedTable(spark, table, SILENCES)
    spans = KeyedTable(spark, companion_path(table, "spans"), _ACTIVITY_SPANS)
    last_seen = KeyedTable(spark, companion_path(table, "heard"), _LAST_SEEN)
    clock = KeyedTable(spark, companion_path(table, "clock"), _TOPIC_CLOCK)

    def write(batch: DataFrame) -> None:
        with staged(batch, checkpoint) as staged_df:
            previous, now = _advance_topic_clock(clock, staged_df)
            if now is None:
                return
            _upsert_activity_spans(filter_accepted(staged_df), spans)
        span_ends = spans.last_written().selectExpr(
            "unix_micros(last_at) AS heard_micros", "device_id"
        )
        last_seen.upsert(span_ends, unique=True)
        devices = span_ends.select("device_id")
        if previous is not None:
            cutoffs = (
                previous - episodes.SILENCE_THRESHOLD_MICROS,
                now - episodes.SILENCE_THRESHOLD_MICROS,
            )
            timed_out_df = last_seen.lookup_where(within("heard_micros", [cutoffs]))
            devices = devices.union(timed_out_df.select("device_id"))
        devices = devices.distinct()
        result.replace_groups(
            devices, episodes.detect_silences(spans.lookup(devices), now)
        )
        # Commit the clock last so that a replay of this batch covers the same time range.
        clock.upsert(
            spark.sql(f"SELECT 'latest_arrival' AS name, {now}L AS micros"), unique=True
        )

    stream = decode_readings(extract_payload(messages)).select(
        "device_id", "arrived_at", "reason"
    )
    return start(stream, write, "silent-devices", checkpoint, interval)


def _advance_topic_clock(
    clock: KeyedTable, batch: DataFrame
) -> tuple[int | None, int | None]:
    """Return the latest arrival time before and after this batch, in microseconds."""
    stored = clock.read().selectExpr("micros AS saved", "micros")
    arrival_times = batch.selectExpr("NULL", "unix_micros(arrived_at)")
    return stored.union(arrival_times).selectExpr("max(saved)", "max(micros)").first()


def _upsert_activity_spans(readings: DataFrame, spans: KeyedTable) -> None:
    arrivals = readings.selectExpr(
        "device_id", "arrived_at AS first_at", "arrived_at AS last_at"
    )
    new_spans = episodes.merge_activity_spans(arrivals)
    combined_df = new_spans.union(
        spans.lookup(new_spans.select("device_id", "slot"))
    ).drop("slot")
    spans.upsert(episodes.merge_activity_spans(combined_df), unique=True)


def _select_dated_readings(readings: DataFrame) -> DataFrame:
    return prepare_dated_readings(readings).select(*_READING_COLUMNS, "reading_day")


def _make_incremental_writer(
    build_partials: Transform,
    partials: KeyedTable,
    merge_partials: Transform,
    result: KeyedTable,
) -> BatchWriter:
    """Build a writer that recomputes affected daily partials and merges all partials per device."""
    points = KeyedTable(
        result.spark, companion_path(result.path, "seconds"), _POINTS_LAYOUT
    )

    def write(batch: DataFrame) -> None:
        affected_days, current_points = points.upsert_groups(batch, DEVICE_DAY)
        is_first_batch = partials.is_new
        partials.replace_groups(affected_days, build_partials(current_points))
        devices = affected_days.select("device_id").distinct()
        result.replace_groups(
            devices,
            merge_partials(
                partials.read() if is_first_batch else partials.lookup(devices)
            ),
        )

    return write
