"""Jobs that forward messages to a table, an archive or another topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import utc_day
from heatledger.operators.decode import (
    decode_enveloped,
    decode_readings,
    extract_payload,
    clear_accepted_raw_value,
)
from heatledger.operators.rows import encode_readings, with_arrival_day
from heatledger.operators.skew import (
    TASK_ROWS,
    broadcast_if_small,
    repartition_by_range,
)
from heatledger.operators.traffic import (
    RETRY_WINDOW_S,
    get_first_attempt_positions,
    with_retry_slot,
)
from heatledger.schemas import ARRIVAL_ORDER, POSITION
from heatledger.sources.archive import Archive
from heatledger.sources.files import Folder, companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.stores import ARRIVAL_COLUMNS
from heatledger.sources.topics import Topic
from heatledger.sources.workspace import cached, materialize
from heatledger.streaming.runner import DEFAULT_INTERVAL, start, start_with_quarantine


def _position_keyed_layout(*columns: str, **index: str) -> Layout:
    schema_ddl = ", ".join([ARRIVAL_COLUMNS, *columns, "arrival_day date"])
    return Layout(schema_ddl, key=POSITION, day="arrival_day", index=index)


PAYLOADS = _position_keyed_layout("raw_value string")
CLEANED_MESSAGES = _position_keyed_layout("msg_key string", "msg_value string")
_SEEN_TEXTS = _position_keyed_layout(
    "digest binary", "slot bigint", slot="slot", digest="hash(digest)"
)
_SENT_POSITIONS = _position_keyed_layout(
    msg_partition="msg_partition", msg_offset="msg_offset DIV 1024"
)


class DeduplicatingForwarder:
    """Appends each message exactly once to a target that has no unique key.

    A narrow table of sent positions (partition and offset) filters out redeliveries. A crash
    between the append and the commit to that table would send a batch twice. To prevent this, each
    batch first writes a marker with its pending commit number, and a batch that finds its own
    marker is also deduplicated against the target. The first batch is checked the same way, since
    the target may predate the checkpoint.

    A single shuffle of the payloads both co-locates duplicates and groups messages by arrival day.
    """

    def __init__(
        self, spark: SparkSession, target: Topic | Archive, checkpoint: str
    ) -> None:
        self._target = target
        self._checkpoint = Folder(spark, checkpoint)
        self._sent = KeyedTable(spark, f"{checkpoint}/sent", _SENT_POSITIONS)

    def __call__(self, messages: DataFrame) -> None:
        next_commit = str(self._sent.commit.number + 1)
        marker = self._checkpoint.has("sending") and self._checkpoint.read_text(
            "sending"
        )
        if marker != next_commit:
            self._checkpoint.write_text("sending", next_commit)
        df = with_arrival_day(messages)
        if not self._sent.is_new:
            df = _exclude_known_positions(
                df, self._sent.lookup(df.select(*POSITION, "arrival_day"))
            )
        with cached(
            repartition_by_range(df, ["arrival_day", *POSITION]).distinct()
        ) as new_df:
            unsent_df = (
                self._not_in_target(new_df) if next_commit in (marker, "1") else new_df
            )
            self._target.forward(unsent_df.drop("arrival_day"))
            self._sent.upsert(new_df)

    def _not_in_target(self, messages: DataFrame) -> DataFrame:
        days = [day for (day,) in messages.select("arrival_day").distinct().collect()]
        target_df = self._target.forwarded(messages.sparkSession)
        if "arrival_day" not in target_df.columns:
            target_df = with_arrival_day(target_df)
        return _exclude_known_positions(
            messages, target_df.filter(col("arrival_day").isin(days))
        )


def _exclude_known_positions(messages: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join on partition and offset, broadcasting a small lookup to avoid a payload shuffle."""
    positions = materialize(existing_df.select(*POSITION), "positions")
    return messages.join(broadcast_if_small(positions), list(POSITION), "left_anti")


def deliver_payloads(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert every raw payload, valid or not, keyed by partition and offset."""
    payloads = KeyedTable(messages.sparkSession, table, PAYLOADS)
    stream = with_arrival_day(extract_payload(messages)).drop("topic")
    return start(stream, payloads.upsert, "payloads", checkpoint, interval)


def publish_readings(readings: DataFrame, target: Topic) -> None:
    """Publish typed readings, ordered by ``reading_id`` for each device."""
    target.publish(encode_readings(readings, keep=["reading_id"]), order=["reading_id"])


def rekey_topic(messages: DataFrame, target: Topic) -> DataFrame | None:
    """Deduplicate messages and republish them in arrival order, keyed by the payload's device ID.

    Unparseable messages keep their original key. For a ``FolderTopic``, return the published
    messages with their source partitions and offsets.
    """
    # Redeliveries are rare, so dropping them before the shuffle is not worth sorting each split.
    deduplicated_df = repartition_by_range(messages, POSITION).dropDuplicates(
        list(POSITION)
    )
    rekeyed_df = decode_readings(deduplicated_df, "msg_value").selectExpr(
        "msg_partition AS source_partition",
        "msg_offset AS source_offset",
        "coalesce(device_id, msg_key) AS msg_key",
        "msg_value",
        "arrived_at",
    )
    order_cols = ["arrived_at", "source_partition", "source_offset"]
    return target.publish(materialize(rekeyed_df, "rekeyed"), order_cols)


def publish_stream(
    readings: DataFrame,
    target: Topic,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of typed readings at least once. Ingestion handles any replay duplicates."""
    write = partial(publish_readings, target=target)
    return start(readings, write, "publish", checkpoint, interval)


def archive_topic(
    messages: DataFrame,
    archive: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Archive a topic as JSON Lines files partitioned by arrival day, without duplicates."""
    write = DeduplicatingForwarder(messages.sparkSession, Archive(archive), checkpoint)
    return start(messages, write, "archive", checkpoint, interval)


def bridge_envelopes(
    envelope_messages: DataFrame,
    target: Topic,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Republish enveloped messages in the flat format, with coordinates rounded to whole degrees.

    Rejected messages are written to ``<checkpoint>_quarantine``.
    """
    forward = DeduplicatingForwarder(envelope_messages.sparkSession, target, checkpoint)
    coords_expr = """struct(
        CAST(round(latitude) AS BIGINT) AS latitude, CAST(round(longitude) AS BIGINT) AS longitude
    ) AS coords"""

    def write(readings: DataFrame) -> None:
        forward(
            encode_readings(readings.selectExpr("*", coords_expr), keep=ARRIVAL_ORDER)
        )

    decoded = clear_accepted_raw_value(
        decode_enveloped(extract_payload(envelope_messages))
    )
    return start_with_quarantine(
        decoded, write, "bridge", checkpoint, checkpoint, interval
    )


def drop_retries(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of messages with redeliveries and producer retries removed.

    Partitions are consumed at different rates, so a message may only be identified as a retry when
    its original is read in a later batch. The retry is then deleted from the table.

    The join and both writes reuse the partitioning from the deduplication shuffle. A replayed batch
    may find its own messages in the ``seen`` table, which does not affect retry detection.
    """
    spark = messages.sparkSession
    result = KeyedTable(spark, table, CLEANED_MESSAGES)
    seen_table = KeyedTable(spark, companion_path(table, "seen"), _SEEN_TEXTS)
    key_cols = list(POSITION)
    retry_cols = [*ARRIVAL_ORDER, "digest", "slot", "arrival_day"]

    def write(batch: DataFrame) -> None:
        deduplicated_df = batch.dropDuplicates(key_cols).sortWithinPartitions(key_cols)
        with cached(with_arrival_day(with_retry_slot(deduplicated_df))) as new_df:
            seen_df = seen_table.lookup(_adjacent_retry_slots(new_df))
            observation = Observation()
            # This write populates the cache. Otherwise each scan in the next write would try to.
            observed_df = new_df.observe(
                observation, *named_columns(messages="count(*)")
            )
            seen_table.upsert(observed_df.filter("digest IS NOT NULL"), unique=True)

            originals = get_first_attempt_positions(
                new_df.select(*retry_cols).unionByName(seen_df)
            )
            joined_df = new_df.join(originals.alias("original"), key_cols, "left")
            clean_df = joined_df.filter(
                "digest IS NULL OR original.msg_offset IS NOT NULL"
            )
            if observation.get["messages"] <= TASK_ROWS:
                # Rebalance small batches to avoid writing one tiny file per shuffle partition.
                clean_df = clean_df.hint("rebalance", *key_cols)
            result.upsert(
                clean_df,
                unique=True,
                delete=seen_df.join(originals, key_cols, "left_anti"),
            )

    stream = messages.select(*ARRIVAL_ORDER, "msg_key", "msg_value")
    return start(stream, write, "drop-retries", checkpoint, interval)


def _adjacent_retry_slots(df: DataFrame) -> DataFrame:
    """Return lookup keys for possible originals or retries: same digest, same or adjacent slot."""
    slots = df.selectExpr(
        "digest", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    return slots.selectExpr(
        "*", f"{utc_day(f'slot * {RETRY_WINDOW_S}')} AS arrival_day"
    )
