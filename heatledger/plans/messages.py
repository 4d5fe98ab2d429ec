"""Queries that decode the flat and enveloped topics."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import decode, maintenance
from heatledger.plans.inputs import envelope_topic, flat_topic
from heatledger.plans.shared_sql import (
    IS_BLANK,
    ENVELOPED,
    FLAT,
    ORDER_BY_LATEST_ARRIVAL,
    MESSAGES,
    decode_enveloped_sql,
    json_object,
    quote_member_names,
)
from heatledger.schemas import POSITION, READING_FIELDS
from heatledger.sources.stores import (
    open_quarantine,
    quarantine_rejected,
    split_accepted_rejected,
)
from heatledger.sources.workspace import work_folder


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat topic's payloads, deduplicated to one row per partition and offset."""
    return _select_payloads(flat_topic(data_dir).read(spark)).distinct()


EXTRACT_PAYLOAD_SQL = (
    f"WITH {MESSAGES} SELECT msg_partition, msg_offset, raw_value FROM messages"
)


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each flat message leniently and flag whether it can be stored."""
    return _deduplicate_decoded(
        decode.decode_readings(_select_payloads(flat_topic(data_dir).read(spark)))
    )


DECODE_READINGS_SQL = f"""WITH {FLAT}
SELECT msg_partition, msg_offset, reason IS NULL AS accepted,
       device_id, temperature, latitude, longitude, epoch_s
FROM decoded"""


def decode_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flat messages with the typed schema, keeping payloads and flagging malformed ones."""
    return decode.decode_readings_strict(
        _select_payloads(flat_topic(data_dir).read(spark))
    ).distinct()


def _strict_integer_sql(json_path: str, sql_type: str) -> str:
    is_integer = f"json_type(doc, '{json_path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST(doc ->> '{json_path}' AS {sql_type}), NULL)"


_STRICT_OBJECT = json_object(quote_member_names(r"''(\w+)''"))

STRICT_DECODING = f"""{MESSAGES},
strictly AS (
    SELECT *, doc ->> '$.deviceId' AS device_id,
           {_strict_integer_sql("$.temperature", "INT")} AS temperature,
           {_strict_integer_sql("$.location.latitude", "BIGINT")} AS latitude,
           {_strict_integer_sql("$.location.longitude", "BIGINT")} AS longitude,
           {_strict_integer_sql("$.time", "BIGINT")} AS epoch_s
    FROM (SELECT *, {_STRICT_OBJECT} AS doc FROM messages))"""

DECODE_READINGS_STRICT_SQL = f"""WITH {STRICT_DECODING}
SELECT msg_partition, msg_offset, raw_value,
       doc IS NULL AND NOT {IS_BLANK}
       OR coalesce(json_type(doc, '$.location') NOT IN ('OBJECT', 'NULL'), false)
       OR (doc ->> '$.temperature') IS NOT NULL AND temperature IS NULL
       OR (doc ->> '$.location.latitude') IS NOT NULL AND latitude IS NULL
       OR (doc ->> '$.location.longitude') IS NOT NULL AND longitude IS NULL
       OR (doc ->> '$.time') IS NOT NULL AND epoch_s IS NULL AS flagged,
       device_id, temperature, latitude, longitude, epoch_s
FROM strictly"""


def decode_enveloped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each enveloped message, preserving coordinates as exact decimals."""
    return _deduplicate_decoded(
        decode.decode_enveloped(_select_payloads(envelope_topic(data_dir).read(spark)))
    )


DECODE_ENVELOPED_SQL = f"""WITH {ENVELOPED}
SELECT msg_partition, msg_offset, accepted, device_id, temperature, latitude, longitude, epoch_s
FROM opened"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to the quarantine table and return them with rejection reasons."""
    quarantine = open_quarantine(spark, f"{work_folder(spark, 'quarantine')}/store")
    messages = decode.extract_payload(flat_topic(data_dir).read(spark))
    quarantine_rejected(decode.decode_readings(messages), quarantine)
    return quarantine.read().select(*POSITION, "raw_value", "reason")


QUARANTINE_MESSAGES_SQL = f"""WITH {FLAT}
SELECT msg_partition, msg_offset, raw_value, reason FROM decoded WHERE reason IS NOT NULL"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined enveloped messages that were sent to the flat topic."""
    work_dir = work_folder(spark, "replay-quarantine")
    quarantine = open_quarantine(spark, f"{work_dir}/store")
    messages = decode.extract_payload(flat_topic(data_dir).read(spark))
    decoded = decode.clear_accepted_raw_value(decode.decode_readings(messages))
    accepted, rejected = split_accepted_rejected(
        decoded.drop("temperature", "latitude", "longitude")
    )
    quarantine_rejected(rejected, quarantine)
    return maintenance.replay_quarantine(quarantine, accepted, f"{work_dir}/recovered")


REPLAY_QUARANTINE_SQL = f"""WITH {FLAT},
refused AS (
    SELECT msg_partition, msg_offset, arrived_at, raw_value FROM decoded WHERE reason IS NOT NULL)
SELECT device_id, epoch_s, msg_partition, msg_offset, temperature, latitude, longitude,
       EXISTS (SELECT 1 FROM winners w WHERE w.device_id = r.device_id AND w.epoch_s = r.epoch_s)
           AS already_ingested
FROM {decode_enveloped_sql("refused")} r WHERE r.accepted
QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s {ORDER_BY_LATEST_ARRIVAL}) = 1"""


def _select_payloads(messages: DataFrame) -> DataFrame:
    return decode.extract_payload(messages).select(*POSITION, "raw_value")


def _deduplicate_decoded(decoded: DataFrame) -> DataFrame:
    """Drop redelivered messages after decoding to avoid shuffling raw payloads."""
    return decoded.selectExpr(
        *POSITION, "reason IS NULL AS accepted", *READING_FIELDS
    ).distinct()
