"""Queries that run the ingest jobs, each writing to a new store."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators.analyst import run_analyst_query
from heatledger.plans.analyst import REPORT_DAY
from heatledger.plans.inputs import (
    run_job_and_read,
    copy_of_store,
    envelope_topic,
    flat_topic,
    run_job_to_table,
)
from heatledger.plans.messages import EXTRACT_PAYLOAD_SQL, STRICT_DECODING
from heatledger.plans.shared_sql import (
    ENVELOPED,
    FLAT,
    ORDER_BY_LATEST_ARRIVAL,
    MESSAGES,
    TEXT_CELLS,
    day_of,
    utc_text,
)
from heatledger.schemas import DEVICE_DAY, DEVICE_SECOND, POSITION, TEXT_COLUMNS
from heatledger.sources import topics
from heatledger.sources.catalog import register_table
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.tables import read_input
from heatledger.sources.workspace import work_folder
from heatledger.streaming import ingest
from heatledger.streaming.relays import deliver_payloads

SUBSCRIBED_AT = datetime(2020, 4, 4, tzinfo=timezone.utc)
STORE_READER = "store_writer"
ZONE = "Europe/Berlin"


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flat topic into a text store with one row per device and second."""
    return run_job_and_read(
        ingest.ingest_stream, flat_topic(data_dir).stream(spark)
    ).select(*TEXT_COLUMNS)


INGEST_STREAM_SQL = f"WITH {FLAT} SELECT {TEXT_CELLS} FROM winners"


def ingest_as_specified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enveloped topic into a store with Berlin timestamps, then register and read it."""
    store = run_job_to_table(
        ingest.ingest_enveloped, envelope_topic(data_dir).stream(spark), zone=ZONE
    )
    return register_table(store, "enveloped_readings")


INGEST_AS_SPECIFIED_SQL = f"""WITH {ENVELOPED},
clocks AS (
    SELECT *, if(epoch_s BETWEEN -2208988800 AND 253370764799, epoch_s, NULL) AS s,
           timezone('{ZONE}', make_timestamptz(s * 1000000)) AS clock,
           (epoch_us(clock) // 1000000 - s) // 60 AS minutes
    FROM opened WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s {ORDER_BY_LATEST_ARRIVAL}) = 1)
SELECT device_id || '_' || epoch_s AS row_key, raw_value, device_id, temperature, latitude,
       longitude, strftime(clock, '%Y-%m-%dT%H:%M:%S')
           || printf('+%02d:%02d', minutes // 60, minutes % 60) AS time_text
FROM clocks"""


def device_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flat topic via a column mapping into a table of each device's latest message."""
    return run_job_and_read(
        ingest.device_table_stream, flat_topic(data_dir).stream(spark)
    ).selectExpr(
        "row_key AS device_id",
        "rawdata.rawValue AS raw_value",
        "data.temperature",
        "data.latitude",
        "data.longitude",
        "data.time AS time_text",
    )


DEVICE_TABLE_STREAM_SQL = f"""WITH {STRICT_DECODING}
SELECT device_id, raw_value, temperature, latitude, longitude,
       {utc_text("epoch_s", "Z")} AS time_text
FROM strictly WHERE device_id != ''
QUALIFY row_number() OVER (PARTITION BY device_id {ORDER_BY_LATEST_ARRIVAL}) = 1"""


def ask_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enveloped, typed and per-device tables, and run three analyst queries on each."""
    flat = flat_topic(data_dir).stream(spark)
    enveloped = envelope_topic(data_dir).stream(spark)
    tables = {
        "enveloped": run_job_to_table(ingest.ingest_enveloped, enveloped, zone=ZONE),
        "typed": run_job_to_table(ingest.resume_ingest, flat),
        "device": run_job_to_table(ingest.device_table_stream, flat),
    }

    def summarize_table(layout: str, table: KeyedTable) -> DataFrame:
        register_table(table, f"{layout}_readings")
        daily_max = run_analyst_query(table, "daily_max_temperature")
        return (
            daily_max.selectExpr(
                f"'{layout}' AS layout", *DEVICE_DAY, "max_temperature AS max_on_day"
            )
            .join(run_analyst_query(table, "count_per_device"), "device_id")
            .join(run_analyst_query(table, "max_temperature_per_device"), "device_id")
            .select(
                "layout", *DEVICE_DAY, "max_on_day", "data_points", "max_temperature"
            )
        )

    return reduce(DataFrame.union, map(summarize_table, tables, tables.values()))


ASK_TYPED_TABLES_SQL = f"""
WITH readings AS (
    SELECT 'enveloped' AS layout, device_id, left(time_text, 10)::DATE AS reading_day, temperature
    FROM ({INGEST_AS_SPECIFIED_SQL})
    UNION ALL SELECT 'typed', device_id, left(time_text, 10)::DATE, temperature::INT
    FROM ({INGEST_STREAM_SQL})
    UNION ALL SELECT 'device', device_id, left(time_text, 10)::DATE, temperature
    FROM ({DEVICE_TABLE_STREAM_SQL}))
SELECT layout, device_id, reading_day, max(temperature) AS max_on_day,
       CAST(sum(count(*)) OVER device AS BIGINT) AS data_points,
       max(max(temperature)) OVER device AS max_temperature
FROM readings GROUP BY 1, 2, 3 WINDOW device AS (PARTITION BY layout, device_id)"""


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat topic into a store and run the analyst queries on it."""
    store_path = f"{work_folder(spark, 'ingest-and-report')}/store"
    return ingest.ingest_and_report(
        flat_topic(data_dir).read(spark), store_path, REPORT_DAY
    )


INGEST_AND_REPORT_SQL = f"""WITH {FLAT}
SELECT device_id, count(*) AS data_points, max(temperature) AS max_temperature,
       max(temperature) FILTER ({day_of("epoch_s")} = DATE '{REPORT_DAY}') AS max_on_day
FROM winners GROUP BY device_id"""


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the flat topic from the earliest offsets and return every payload."""
    return _read_delivered_payloads(spark, data_dir, "earliest")


READ_TOPIC_SQL = EXTRACT_PAYLOAD_SQL


def read_topic_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the flat topic from the latest offsets as of ``SUBSCRIBED_AT``."""
    return _read_delivered_payloads(spark, data_dir, "latest")


READ_TOPIC_FROM_LATEST_SQL = f"""WITH {MESSAGES}
SELECT msg_partition, msg_offset, raw_value FROM messages
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (arrived_at < TIMESTAMPTZ '{SUBSCRIBED_AT}')
                 OVER (PARTITION BY msg_partition), true)"""


def catch_up_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into a copy of the store from its writer's last committed offsets."""
    store = copy_of_store(spark, data_dir, "catch-up")
    ingest.catch_up_ingest(
        flat_topic(data_dir),
        read_input(spark, data_dir, "saved_offsets"),
        STORE_READER,
        store.path,
        companion_path(store.path, "checkpoint"),
    ).awaitTermination()
    return store.read().selectExpr(
        *TEXT_COLUMNS, f"written_by = '{ingest.CATCH_UP}' AS from_topic"
    )


CATCH_UP_INGEST_SQL = f"""WITH {FLAT},
starts AS (
    SELECT msg_partition, arg_max(next_offset, batch_id) AS next_offset FROM saved_offsets
    WHERE reader = '{STORE_READER}' AND committed_at IS NOT NULL GROUP BY msg_partition),
written AS (
    SELECT {TEXT_CELLS} FROM accepted LEFT JOIN starts USING (msg_partition)
    WHERE coalesce(msg_offset >= next_offset, true)
    QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s {ORDER_BY_LATEST_ARRIVAL}) = 1)
SELECT *, true AS from_topic FROM written
UNION ALL SELECT *, false FROM stored_rows ANTI JOIN written USING (row_key)"""


def stream_both_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a single typed table with one row per device and second."""
    streams = flat_topic(data_dir).stream(spark), envelope_topic(data_dir).stream(spark)
    return run_job_and_read(ingest.ingest_both_formats, *streams).select(
        *DEVICE_SECOND,
        "message_format",
        "raw_value",
        "temperature",
        "latitude",
        "longitude",
    )


STREAM_BOTH_FORMATS_SQL = f"""WITH {FLAT}, {ENVELOPED}
SELECT device_id, epoch_s, message_format, raw_value, temperature,
       CAST(latitude AS DECIMAL(34, 15)) AS latitude,
       CAST(longitude AS DECIMAL(34, 15)) AS longitude
FROM (SELECT *, 'flat' AS message_format FROM accepted
      UNION ALL BY NAME SELECT *, 'enveloped' AS message_format FROM opened WHERE opened.accepted)
QUALIFY row_number() OVER (
    PARTITION BY device_id, epoch_s
    ORDER BY arrived_at DESC, message_format, msg_partition DESC, msg_offset DESC) = 1"""


def _read_delivered_payloads(
    spark: SparkSession, data_dir: str, starting: str
) -> DataFrame:
    work_dir = work_folder(spark, "payloads")
    table_path = f"{work_dir}/table"
    checkpoint = f"{work_dir}/checkpoint"
    messages = topics.read_topic(
        spark, flat_topic(data_dir), checkpoint, starting, SUBSCRIBED_AT
    )
    deliver_payloads(messages, table_path, checkpoint, interval=None).awaitTermination()
    return KeyedTable.open(spark, table_path).read().select(*POSITION, "raw_value")
