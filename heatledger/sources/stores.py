"""Keyed tables shared across jobs: the text store, the typed store and the quarantine.

Each stored reading records its message's arrival time, partition and offset. For a given device and
second, the latest arrival wins regardless of write order, so replays are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from heatledger.functions.times import parse_date_prefix
from heatledger.operators.decode import filter_rejected
from heatledger.operators.rows import (
    to_text_rows,
    with_arrival_day,
    with_day,
    with_key_day,
)
from heatledger.schemas import (
    ARRIVAL_ORDER,
    DEVICE_DAY,
    POSITION,
    TEXT_COLUMNS,
    TEXT_ROWS,
)
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.tables import write_table
from heatledger.sources.workspace import work_folder

ARRIVAL_COLUMNS = "arrived_at timestamp, msg_partition bigint, msg_offset bigint"
DEVICE_INDEX = {"device_id": "hash(device_id)"}

# ``revision`` counts batch corrections since the row was last ingested from a topic, and
# ``written_by`` names the job that wrote it. ``key_day`` is the UTC date of the epoch seconds in the
# row key; the date in ``time_text`` depends on the writer's time zone.
TEXT_STORE = Layout(
    f"{TEXT_ROWS}, {ARRIVAL_COLUMNS}, revision int, written_by string, key_day date",
    key=["row_key"],
    version=[*ARRIVAL_ORDER, "revision"],
    day="key_day",
    reported_day=parse_date_prefix("time_text"),
)

# Daily rollups of a text store's expired rows. Late-arriving rows can spread a day across several
# expiry runs. A rollup is valid only once the store has committed its ``expiry`` as complete.
DAILY_SUMMARIES = Layout(
    "device_id string, reading_day date, expiry int, data_points bigint, min_temperature int, "
    "max_temperature int",
    key=[*DEVICE_DAY, "expiry"],
    day="reading_day",
)
EXPIRIES = "expiries"

ENVELOPED_STORE = Layout(
    "row_key string, raw_value string, device_id string, temperature int, "
    "latitude decimal(18, 15), longitude decimal(18, 15), time_text string, "
    f"{ARRIVAL_COLUMNS}, key_day date",
    key=["row_key"],
    version=ARRIVAL_ORDER,
    day="key_day",
    reported_day=parse_date_prefix("time_text"),
)

TYPED_STORE = Layout(
    "row_key string, raw_value string, device_id string, temperature int, latitude bigint, "
    f"longitude bigint, epoch_s bigint, reading_day date, {ARRIVAL_COLUMNS}",
    key=["row_key"],
    version=ARRIVAL_ORDER,
    day="reading_day",
)

QUARANTINE = Layout(
    f"topic string, {ARRIVAL_COLUMNS}, raw_value string, reason string, arrival_day date",
    key=["topic", *POSITION],
    day="arrival_day",
)


def to_store_rows(
    readings: DataFrame,
    job_name: str,
    time_zone: str = "UTC",
    time_format: str = "local",
) -> DataFrame:
    """Convert flat readings to text store rows, recording ``job_name`` as the writer."""
    return _with_write_metadata(
        with_day(to_text_rows(readings, time_zone, time_format), name="key_day"),
        job_name,
    )


def load_text_store(stored_rows: DataFrame, path: str) -> KeyedTable:
    """Load an export with unique keys into a text store. Any later write takes precedence."""
    store = KeyedTable(stored_rows.sparkSession, path, TEXT_STORE)
    with_null_arrival = stored_rows.withColumns(
        {name: lit(None) for name in ARRIVAL_ORDER}
    )
    store.load(_with_write_metadata(with_key_day(with_null_arrival), "load"))
    return store


def open_text_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open an existing text store. Raise if the table is missing or has a different layout."""
    return KeyedTable.open(spark, path, TEXT_STORE)


def read_text_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the text store without its metadata columns."""
    return open_text_store(spark, path).read().select(*TEXT_COLUMNS)


def open_summaries(store: KeyedTable) -> KeyedTable:
    """Open a text store's daily summary table, creating it if it does not exist."""
    return KeyedTable(store.spark, companion_path(store.path, "daily"), DAILY_SUMMARIES)


def expired_summaries(store: KeyedTable, day: date | None = None) -> DataFrame | None:
    """Return summaries of expired rows, optionally for one day, or None if nothing has expired."""
    if not (last_expiry := store.commit.notes.get(EXPIRIES)):
        return None
    summaries = open_summaries(store)
    return (summaries.read_day(day) if day else summaries.read()).filter(
        f"expiry <= {last_expiry}"
    )


def open_quarantine(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the quarantine table for ``table_path``, creating it if it does not exist."""
    return KeyedTable(spark, companion_path(table_path, "quarantine"), QUARANTINE)


def split_accepted_rejected(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted and rejected messages, materialized as partitions so decoding runs once."""
    labeled = decoded.selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'rejected') AS verdict"
    )
    materialized = write_table(
        labeled, work_folder(decoded.sparkSession, "decoded"), "verdict"
    )
    conditions = ("verdict = 'accepted'", "verdict = 'rejected'")
    return tuple(
        materialized.filter(condition).drop("verdict") for condition in conditions
    )


def quarantine_rejected(decoded: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert rejected messages into the quarantine with their raw payload, position and reason."""
    quarantine.upsert(with_arrival_day(filter_rejected(decoded)))


def _with_write_metadata(rows: DataFrame, job_name: str) -> DataFrame:
    return rows.withColumns({"revision": lit(0), "written_by": lit(job_name)})
