"""Ingestion jobs that decode topic messages, add row keys and upsert them into stores."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.analyst import run_analyst_query
from heatledger.operators.decode import (
    decode_enveloped,
    decode_readings,
    decode_readings_strict,
    extract_payload,
)
from heatledger.operators.matching import COMMON_COORDINATE_TYPE, decode_both_formats
from heatledger.operators.offsets import committed_offsets, end_offsets
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.rows import (
    with_day,
    with_offset_time,
    with_row_key,
    with_zoned_time,
)
from heatledger.schemas import ARRIVAL_ORDER, DEVICE_SECOND, POSITION
from heatledger.sources.catalog import register_table
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.mapped_table import MappedTable, TableMapping, device_mapping
from heatledger.sources.stores import (
    ARRIVAL_COLUMNS,
    ENVELOPED_STORE,
    TEXT_STORE,
    TYPED_STORE,
    to_store_rows,
    open_quarantine,
    open_text_store,
    quarantine_rejected,
    split_accepted_rejected,
)
from heatledger.sources.topics import Topic
from heatledger.sources.workspace import meanwhile
from heatledger.streaming.runner import (
    staged_and_counted,
    start,
    start_with_quarantine,
    store_or_quarantine,
)

CATCH_UP = "catch-up"

DEVICE_TABLE_MAPPING = device_mapping("time_text", "string")

BOTH_FORMATS = Layout(
    "device_id string, epoch_s bigint, message_format string, raw_value string, temperature int, "
    f"latitude {COMMON_COORDINATE_TYPE}, longitude {COMMON_COORDINATE_TYPE}, is_enveloped boolean, {ARRIVAL_COLUMNS}, "
    "reading_day date",
    key=DEVICE_SECOND,
    version=["arrived_at", "is_enveloped", *POSITION],
    day="reading_day",
)

PROGRESS = Layout(
    "reader string, msg_partition bigint, next_offset bigint, committed_at timestamp",
    key=["reader", "msg_partition"],
    version=["next_offset"],
)


def ingest_stream(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    interval: str | None = "1 second",
    zone: str = "UTC",
    pattern: str = "local",
) -> StreamingQuery:
    """Start the main job, which upserts the latest message per device and second to a text store.

    ``time_text`` is formatted in ``zone``, either as ``local`` time with milliseconds or with its
    UTC ``offset``. Use the same ``zone`` and ``pattern`` for all writes to a store.
    """
    table = KeyedTable(messages.sparkSession, store, TEXT_STORE)
    write = _make_text_writer(table, "ingest", zone, pattern)
    decoded = decode_readings(extract_payload(messages))
    return start_with_quarantine(decoded, write, "ingest", store, checkpoint, interval)


def ingest_enveloped(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    interval: str | None = "1 second",
    zone: str = "UTC",
) -> StreamingQuery:
    """Ingest enveloped messages, storing precise coordinates and timestamps with UTC offsets."""
    table = KeyedTable(messages.sparkSession, store, ENVELOPED_STORE)

    def write(readings: DataFrame) -> None:
        keyed_df = with_day(with_row_key(_latest(readings)), name="key_day")
        table.upsert(with_zoned_time(keyed_df, zone), unique=True)

    decoded = decode_enveloped(extract_payload(messages))
    return start_with_quarantine(
        decoded, write, "enveloped-ingest", store, checkpoint, interval
    )


def ingest_and_report(
    messages: DataFrame, store: str, day: date, name: str = "readings"
) -> DataFrame:
    """Run the main ingestion as a batch job, then run the three analyst queries on the store."""
    spark = messages.sparkSession
    table = KeyedTable(spark, store, TEXT_STORE)
    accepted_df, rejected_df = split_accepted_rejected(
        decode_readings(extract_payload(messages))
    )
    with meanwhile(
        spark, quarantine_rejected, rejected_df, open_quarantine(spark, store)
    ):
        _make_text_writer(table, "ingest")(accepted_df)
    register_table(table, name)
    return run_analyst_query(table, "device_report", day)


def catch_up_ingest(
    topic: Topic,
    saved_offsets: DataFrame,
    reader: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Bring a text store up to date, starting from the last offsets committed by ``reader``.

    After each write, the new offsets are also upserted into ``<store>_progress`` for monitoring.
    """
    spark = saved_offsets.sparkSession
    table = open_text_store(spark, store)
    quarantine = open_quarantine(spark, store)
    progress = KeyedTable(spark, companion_path(store, "progress"), PROGRESS)

    def write(batch: DataFrame) -> None:
        with staged_and_counted(batch, checkpoint) as (staged_df, counts):
            store_or_quarantine(
                staged_df, counts, _make_text_writer(table, CATCH_UP), quarantine
            )
            audit_cols = {"reader": lit(reader), "committed_at": current_timestamp()}
            progress.upsert(end_offsets(staged_df).withColumns(audit_cols), unique=True)

    messages = topic.stream_from(
        spark, checkpoint, committed_offsets(saved_offsets, reader)
    )
    decoded = decode_readings(extract_payload(messages))
    return start(decoded, write, CATCH_UP, checkpoint, interval)


def resume_ingest(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    interval: str | None = "30 seconds",
) -> StreamingQuery:
    """Ingest into a typed store partitioned by day, resuming from the checkpoint if one exists."""
    table = KeyedTable(messages.sparkSession, store, TYPED_STORE)

    def write(readings: DataFrame) -> None:
        table.upsert(with_day(with_row_key(_latest(readings))), unique=True)

    decoded = decode_readings(extract_payload(messages))
    return start_with_quarantine(
        decoded, write, "typed-ingest", store, checkpoint, interval
    )


def device_table_stream(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = "30 seconds",
    mapping: TableMapping = DEVICE_TABLE_MAPPING,
) -> StreamingQuery:
    """Strictly decode messages and upsert the latest per device into a column-family table.

    Messages without a row key are written to ``<table>_quarantine``.
    """
    decoded = decode_readings_strict(extract_payload(messages))
    devices = MappedTable(table, mapping, with_offset_time(decoded), ARRIVAL_ORDER)
    validated_df = decoded.selectExpr(
        "*", f"if({devices.keyless}, 'no_row_key', NULL) AS reason"
    )

    def write(readings: DataFrame) -> None:
        devices.upsert(with_offset_time(readings))

    return start_with_quarantine(
        validated_df, write, "device-table", table, checkpoint, interval
    )


def ingest_both_formats(
    flat_messages: DataFrame,
    envelope_messages: DataFrame,
    store: str,
    checkpoint: str,
    interval: str | None = "30 seconds",
) -> StreamingQuery:
    """Merge both topics into one typed row per device and second; enveloped messages win ties."""
    table = KeyedTable(flat_messages.sparkSession, store, BOTH_FORMATS)

    def write(readings: DataFrame) -> None:
        format_expr = "if(is_enveloped, 'enveloped', 'flat') AS message_format"
        table.upsert(readings.selectExpr("*", format_expr).transform(with_day))

    decoded = decode_both_formats(flat_messages, envelope_messages)
    return start_with_quarantine(
        decoded, write, "both-formats", store, checkpoint, interval
    )


def _latest(readings: DataFrame) -> DataFrame:
    return last_write_wins(readings, DEVICE_SECOND, ARRIVAL_ORDER)


def _make_text_writer(
    store: KeyedTable, job: str, *time_format: str
) -> Callable[[DataFrame], None]:
    """Build a writer that deduplicates before formatting, to shuffle numbers instead of strings."""
    return lambda df: store.upsert(
        to_store_rows(_latest(df), job, *time_format), unique=True
    )
