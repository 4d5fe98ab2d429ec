"""Jobs that encode, key, timestamp and deduplicate typed readings."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import readings, rows
from heatledger.operators.decode import filter_accepted
from heatledger.plans.shared_sql import (
    IN_VALID_EPOCH_RANGE,
    ENCODED_READING,
    TEXT_CELLS,
    day_of,
    utc_text,
)
from heatledger.schemas import READING_FIELDS, TEXT_COLUMNS
from heatledger.sources import mapped_table
from heatledger.sources.tables import read_input, write_table
from heatledger.sources.topics import FolderTopic
from heatledger.sources.workspace import work_folder
from heatledger.streaming import relays

ZONES = ("Europe/Berlin", "Australia/Adelaide")


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each reading as a flat JSON message keyed by device ID."""
    return rows.encode_readings(_readings(spark, data_dir), keep=["reading_id"])


ENCODE_READINGS_SQL = f"""
SELECT reading_id, device_id AS msg_key, {ENCODED_READING} AS msg_value FROM sensor_readings"""


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading to a new topic, keyed by device, and read the topic back."""
    topic = FolderTopic(f"{work_folder(spark, 'publish')}/topic")
    relays.publish_readings(_readings(spark, data_dir), topic)
    return topic.forwarded(spark).select("msg_key", "msg_value")


PUBLISH_READINGS_SQL = f"SELECT msg_key, msg_value FROM ({ENCODE_READINGS_SQL})"


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's raw JSON payload and flatten its coordinates into top-level columns."""
    flattened_df = rows.flatten_readings(
        rows.with_raw_value(_readings(spark, data_dir))
    )
    return flattened_df.select("reading_id", "raw_value", *READING_FIELDS)


FLATTEN_READINGS_SQL = f"""
SELECT reading_id, {ENCODED_READING} AS raw_value, device_id, temperature,
       coords.latitude AS latitude, coords.longitude AS longitude, epoch_s
FROM sensor_readings"""


def to_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid readings to the store's all-string schema, without deduplicating by row key."""
    valid_df = filter_accepted(rows.checked_readings(_readings(spark, data_dir)))
    return rows.to_text_rows(rows.as_decoded(valid_df)).select(
        "reading_id", *TEXT_COLUMNS
    )


_IS_STORABLE = f"device_id IS NOT NULL AND coords IS NOT NULL AND coalesce(epoch_s, 0) {IN_VALID_EPOCH_RANGE}"

TO_TEXT_ROWS_SQL = f"""
SELECT reading_id, {TEXT_CELLS} FROM (
    SELECT * REPLACE (coalesce(temperature, 0) AS temperature, coalesce(epoch_s, 0) AS epoch_s)
    FROM ({FLATTEN_READINGS_SQL} WHERE {_IS_STORABLE}))"""


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's row key, or null if the reading fails validation."""
    checked_df = rows.checked_readings(_readings(spark, data_dir)).selectExpr(
        "*", "epoch_s AS sent_s"
    )
    return rows.with_row_key(rows.as_decoded(checked_df)).selectExpr(
        "reading_id",
        "device_id",
        "sent_s AS epoch_s",
        "if(reason IS NULL, row_key, NULL) AS row_key",
    )


WITH_ROW_KEY_SQL = f"""
SELECT reading_id, device_id, epoch_s,
       if({_IS_STORABLE}, device_id || '_' || coalesce(epoch_s, 0), NULL) AS row_key
FROM sensor_readings"""


def with_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's UTC timestamp in the store's format, with milliseconds and no offset."""
    return rows.with_local_time(_read_epoch_seconds(spark, data_dir))


WITH_LOCAL_TIME_SQL = f"""
SELECT reading_id, epoch_s, {utc_text("epoch_s", ".000")} AS time_text FROM sensor_readings"""


def with_offset_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's UTC timestamp, formatted with a zone offset."""
    return rows.with_offset_time(_read_epoch_seconds(spark, data_dir))


WITH_OFFSET_TIME_SQL = f"""
SELECT reading_id, epoch_s, {utc_text("epoch_s", "Z")} AS time_text FROM sensor_readings"""


def with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's UTC date."""
    return rows.with_day(_read_epoch_seconds(spark, data_dir))


WITH_DAY_SQL = f"""
SELECT reading_id, epoch_s, {day_of(f"if(epoch_s {IN_VALID_EPOCH_RANGE}, epoch_s, NULL)")} AS reading_day
FROM sensor_readings"""


def format_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's local time, time with offset and date in Berlin and Adelaide."""
    return rows.explode_time_zones(
        _read_epoch_seconds(spark, data_dir).distinct(), ZONES
    ).drop("epoch_s")


FORMAT_READING_TIMES_SQL = f"""
WITH zoned AS (
    SELECT DISTINCT reading_id, unnest({list(ZONES)}) AS zone_name,
           if(epoch_s BETWEEN -2208988800 AND 253370764799, epoch_s, NULL) AS s
    FROM sensor_readings),
clocks AS (
    SELECT *, timezone(zone_name, make_timestamptz(s * 1000000)) AS clock,
           (epoch_us(clock) // 1000000 - s) // 60 AS minutes
    FROM zoned)
SELECT reading_id, zone_name, strftime(clock, '%Y-%m-%dT%H:%M:%S.000') AS local_text,
       strftime(clock, '%Y-%m-%dT%H:%M:%S') || printf('+%02d:%02d', minutes // 60, minutes % 60)
           AS offset_text,
       CAST(clock AS DATE) AS local_day
FROM clocks"""


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest reading per device and second, and write the result."""
    deduplicated_df = readings.compact_readings(_readings(spark, data_dir))
    return write_table(deduplicated_df, work_folder(spark, "compacted-readings"))


LAST_WRITE_WINS_SQL = """
SELECT device_id, epoch_s, reading_id, temperature,
       coords.latitude AS latitude, coords.longitude AS longitude, count(*) OVER second AS writes
FROM (SELECT DISTINCT * FROM sensor_readings WHERE device_id IS NOT NULL AND epoch_s IS NOT NULL)
WINDOW second AS (PARTITION BY device_id, epoch_s)
QUALIFY reading_id = max(reading_id) OVER second"""


def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last received reading, marked stale if another has a later event time."""
    return readings.latest_per_device(_readings(spark, data_dir))


LATEST_PER_DEVICE_SQL = f"""
SELECT device_id, reading_id, temperature,
       coords.latitude AS latitude, coords.longitude AS longitude, epoch_s,
       max(if(epoch_s {IN_VALID_EPOCH_RANGE}, epoch_s, NULL)) OVER (PARTITION BY device_id) AS newest_epoch_s,
       coalesce(epoch_s < newest_epoch_s, false) AS stale
FROM sensor_readings WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reading_id DESC) = 1"""


def overwrite_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overwritten readings per device, and compare sent and stored peak temperatures."""
    return readings.compute_overwrite_loss(_readings(spark, data_dir))


OVERWRITE_LOSS_REPORT_SQL = """
WITH marked AS (
    SELECT *, reading_id = max(reading_id) OVER second AS survives,
           count(DISTINCT temperature) OVER second > 1 AS conflicts
    FROM (SELECT DISTINCT * FROM sensor_readings)
    WHERE device_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW second AS (PARTITION BY device_id, epoch_s))
SELECT device_id, count(*) AS readings, count(*) FILTER (NOT survives) AS overwritten,
       count(*) FILTER (survives AND conflicts) AS conflicting_seconds,
       max(temperature) AS max_sent, max(temperature) FILTER (survives) AS max_stored
FROM marked GROUP BY device_id"""


def write_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's latest reading to a column-family table using a column mapping."""
    latest_df = readings.drop_superseded(_readings(spark, data_dir))
    return mapped_table.write_mapped(
        rows.flatten_readings(rows.with_raw_value(latest_df)),
        mapped_table.device_mapping("epoch_s", "bigint"),
        f"{work_folder(spark, 'write-mapped')}/devices",
        version=["reading_id"],
    )


WRITE_MAPPED_SQL = f"""
SELECT device_id AS row_key, {{'rawValue': raw_value}} AS rawdata,
       {{'deviceId': device_id, 'temperature': temperature, 'latitude': latitude,
         'longitude': longitude, 'time': epoch_s}} AS data
FROM ({FLATTEN_READINGS_SQL}) WHERE device_id != ''
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reading_id DESC) = 1"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sensor_readings")


def _read_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select("reading_id", "epoch_s")
