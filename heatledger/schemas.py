"""Explicit schemas for the message formats and input tables. Schema inference is never used."""

from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

FLAT_MESSAGE = (
    StructType()
    .add("deviceId", StringType())
    .add("temperature", IntegerType())
    .add(
        "location",
        StructType().add("latitude", LongType()).add("longitude", LongType()),
    )
    .add("time", LongType())
)

PRECISE_COORDINATE_TYPE = DecimalType(18, 15)

ENVELOPED_MESSAGE = StructType().add(
    "data",
    StructType()
    .add("deviceId", StringType())
    .add("temperature", IntegerType())
    .add(
        "location",
        StructType()
        .add("latitude", PRECISE_COORDINATE_TYPE)
        .add("longitude", PRECISE_COORDINATE_TYPE),
    )
    .add("time", LongType()),
)

# Messages as consumed from a topic. A message may be delivered more than once.
MESSAGES = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key string, msg_value string, "
    "arrived_at timestamp, stamp_type int"
)

# Typed readings in arrival order, before deduplication.
READINGS = (
    "reading_id bigint, device_id string, temperature int, "
    "coords struct<latitude: bigint, longitude: bigint>, epoch_s bigint"
)

# The store that analysts query: one row per device and second, with all columns as strings.
TEXT_ROWS = (
    "row_key string, raw_value string, device_id string, temperature string, latitude string, "
    "longitude string, time_text string"
)

# Cell-level export of the same store, including all versions.
CELLS = "row_key string, col_family string, qualifier string, written_at timestamp, cell_value string"

# Consumer offsets per partition, saved after each batch.
SAVED_OFFSETS = (
    "batch_id bigint, reader string, msg_partition bigint, next_offset bigint, "
    "committed_at timestamp"
)

# Maps each text row column to its cell's (column family, qualifier).
COLUMN_TO_CELL = {
    "raw_value": ("rawdata", "rawValue"),
    "device_id": ("data", "deviceId"),
    "temperature": ("data", "temperature"),
    "latitude": ("data", "latitude"),
    "longitude": ("data", "longitude"),
    "time_text": ("data", "time"),
}

TEXT_COLUMNS = ("row_key", *COLUMN_TO_CELL)
READING_FIELDS = ("device_id", "temperature", "latitude", "longitude", "epoch_s")

# A message's unique key within its topic, and the sort key for arrival order.
POSITION = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION)

DEVICE_SECOND = ("device_id", "epoch_s")
DEVICE_DAY = ("device_id", "reading_day")
