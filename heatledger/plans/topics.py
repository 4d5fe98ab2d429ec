"""Health checks for the flat topic and its consumers, and jobs that forward messages."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import offsets, traffic
from heatledger.operators.census import profile_fields
from heatledger.operators.skew import estimate_num_partitions
from heatledger.plans.inputs import run_job_and_read, envelope_topic, flat_topic
from heatledger.plans.shared_sql import (
    ENVELOPED,
    FLAT,
    LENIENT_TEXT,
    MESSAGES,
    encode_reading_sql,
    json_object,
    floor_to_multiple,
    replace_fractions,
)
from heatledger.schemas import POSITION
from heatledger.sources.archive import Archive
from heatledger.sources.tables import read_input
from heatledger.sources.topics import FolderTopic
from heatledger.sources.workspace import work_folder
from heatledger.streaming import relays

_ARRIVAL_DAY = "CAST(make_timestamp(epoch_us(arrived_at)) AS DATE)"


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into JSON Lines files partitioned by arrival day, and read them back."""
    work_dir = work_folder(spark, "archive")
    archive = Archive(f"{work_dir}/archive")
    messages_df = flat_topic(data_dir).stream(spark)
    relays.archive_topic(
        messages_df, archive.path, f"{work_dir}/checkpoint", None
    ).awaitTermination()
    return archive.forwarded(spark).select(
        *POSITION, "topic", "msg_key", "msg_value", "arrived_at", "arrival_day"
    )


ARCHIVE_TOPIC_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, topic, msg_key, msg_value, arrived_at,
       {_ARRIVAL_DAY} AS arrival_day
FROM device_messages"""


def stream_bridge_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the enveloped topic in the flat format, and read the new topic back."""
    work_dir = work_folder(spark, "bridge")
    target_topic = FolderTopic(f"{work_dir}/topic")
    messages_df = envelope_topic(data_dir).stream(spark)
    relays.bridge_envelopes(
        messages_df, target_topic, f"{work_dir}/checkpoint", None
    ).awaitTermination()
    return target_topic.forwarded(spark).selectExpr(
        "msg_partition AS source_partition",
        "msg_offset AS source_offset",
        "msg_key",
        "msg_value",
    )


STREAM_BRIDGE_ENVELOPES_SQL = f"""WITH {ENVELOPED}
SELECT msg_partition AS source_partition, msg_offset AS source_offset, device_id AS msg_key,
       {encode_reading_sql("true", "round(latitude)::BIGINT", "round(longitude)::BIGINT")} AS msg_value
FROM opened WHERE accepted"""


def rekey_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the flat topic by payload device ID into a 12-partition topic, and read it back."""
    target_topic = FolderTopic(f"{work_folder(spark, 'rekey')}/topic", partitions=12)
    rekeyed_df = relays.rekey_topic(flat_topic(data_dir).read(spark), target_topic)
    messages_df = target_topic.read(spark)
    num_partitions = estimate_num_partitions(messages_df)
    offset_map_df = rekeyed_df.select("source_partition", "source_offset", *POSITION)
    offset_map_df, messages_df = (
        df.repartition(num_partitions, *POSITION) for df in (offset_map_df, messages_df)
    )
    return offset_map_df.join(messages_df, list(POSITION)).select(
        *offset_map_df.columns, "msg_key", "msg_value", "arrived_at"
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table, deduplicating redeliveries and producer retries."""
    deduplicated_df = run_job_and_read(
        relays.drop_retries, flat_topic(data_dir).stream(spark)
    )
    return deduplicated_df.select(*POSITION, "msg_key", "msg_value", "arrived_at")


STREAM_DROP_RETRIES_SQL = f"""WITH {MESSAGES}
SELECT msg_partition, msg_offset, msg_key, msg_value, arrived_at FROM messages
QUALIFY msg_value IS NULL OR coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
    PARTITION BY msg_value ORDER BY arrived_at, msg_partition, msg_offset) > 60000000, true)"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the topic."""
    return offsets.offset_gaps(read_input(spark, data_dir, "device_messages"))


OFFSET_GAPS_SQL = f"""WITH {MESSAGES}
SELECT msg_partition, lag(msg_offset) OVER along + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
       lag(arrived_at) OVER along AS before_at, arrived_at AS after_at
FROM messages WINDOW along AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0"""


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition and count unread messages that are no longer available."""
    messages_df = read_input(spark, data_dir, "device_messages")
    return offsets.reader_lag(messages_df, read_input(spark, data_dir, "saved_offsets"))


READER_LAG_SQL = f"""WITH {MESSAGES},
owed AS (
    SELECT *, unnest((SELECT list(DISTINCT reader) FROM saved_offsets)) AS reader FROM messages),
standing AS (
    SELECT reader, msg_partition, arg_max(next_offset, batch_id) AS next_offset
    FROM saved_offsets WHERE committed_at IS NOT NULL GROUP BY ALL)
SELECT reader, msg_partition, next_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
       min(arrived_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread_at,
       greatest(0, last_offset - next_offset + 1 - unread) AS lost
FROM owed LEFT JOIN standing USING (reader, msg_partition)
GROUP BY reader, msg_partition, next_offset"""


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's daily load, hottest key and count of incorrectly keyed messages."""
    return traffic.partition_load(flat_topic(data_dir).read(spark))


PARTITION_LOAD_SQL = f"""WITH {FLAT},
delivered AS (
    SELECT msg_partition, {_ARRIVAL_DAY} AS arrival_day, count(*) AS deliveries
    FROM device_messages GROUP BY ALL),
loads AS (
    SELECT msg_partition, {_ARRIVAL_DAY} AS arrival_day, count(*) AS messages,
           CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS payload_bytes,
           count(*) FILTER (msg_key IS NULL) AS keyless,
           count(*) FILTER (msg_key != device_id) AS wrong_key
    FROM decoded GROUP BY ALL),
busiest AS (
    SELECT msg_partition, {_ARRIVAL_DAY} AS arrival_day, msg_key, count(*) AS times
    FROM messages WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, arrival_day ORDER BY times DESC, msg_key) = 1)
SELECT msg_partition, arrival_day, messages, deliveries - messages AS redelivered, payload_bytes,
       keyless, wrong_key, msg_key AS top_key, coalesce(times, 0) AS top_key_messages
FROM loads JOIN delivered USING (msg_partition, arrival_day)
LEFT JOIN busiest USING (msg_partition, arrival_day)"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and value types, with message counts and first and last seen times."""
    return profile_fields(flat_topic(data_dir).read(spark))


PAYLOAD_FIELD_CENSUS_SQL = f"""WITH RECURSIVE {MESSAGES},
members AS (
    SELECT msg_partition, msg_offset, arrived_at, NULL::VARCHAR AS field_path,
           {json_object(replace_fractions(LENIENT_TEXT, " 0.5"))} AS member
    FROM messages
    UNION ALL
    SELECT msg_partition, msg_offset, arrived_at, concat_ws('.', field_path, name),
           json_extract(member, '/' || name)
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members))
SELECT field_path,
       CASE json_type(member) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'whole'
            WHEN 'UBIGINT' THEN 'whole'
            WHEN 'DOUBLE' THEN if(TRY_CAST(member AS DOUBLE) % 1 = 0, 'whole', 'fraction')
            ELSE lower(json_type(member)) END AS value_type,
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members WHERE field_path IS NOT NULL GROUP BY ALL"""


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics and out-of-order message counts per device."""
    return traffic.arrival_delay(flat_topic(data_dir).read(spark))


ARRIVAL_DELAY_SQL = f"""WITH {FLAT},
delays AS (
    SELECT device_id, {floor_to_multiple("epoch_us(arrived_at)", 10**6)} // 1000000 - epoch_s AS delay,
           epoch_s < max(epoch_s) OVER (
               PARTITION BY device_id ORDER BY arrived_at, msg_partition, msg_offset) AS overtaken
    FROM accepted WHERE epoch_s != 0)
SELECT device_id, count(*) AS messages, min(delay) AS min_delay_s,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_s,
       max(delay) AS max_delay_s, count(*) FILTER (overtaken) AS out_of_order
FROM delays GROUP BY device_id"""
