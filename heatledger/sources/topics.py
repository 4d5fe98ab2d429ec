"""Message topics backed by a Kafka cluster or by a Parquet directory that emulates one.

Both return the :data:`heatledger.schemas.MESSAGES` schema, so jobs can use either backend.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from heatledger.operators.offsets import end_offsets, filter_from_offsets
from heatledger.operators.skew import join_skewed, with_row_numbers
from heatledger.schemas import MESSAGES
from heatledger.sources.files import Folder, companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.tables import appending, stream_files

# Maximum messages per core in a micro-batch, to bound batch size when processing a backlog.
_BATCH_MESSAGES_PER_CORE = 2_000_000

# Partition by message key, falling back to the message value when the key is null.
_PARTITION_KEY_EXPR = "coalesce(msg_key, msg_value)"

_OFFSETS = Layout("msg_partition bigint, next_offset bigint", key=["msg_partition"])


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Messages are appended as new files."""

    path: str
    partitions: int = 16
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGES).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        return stream_files(spark, self.path, MESSAGES, self.files_per_batch)

    def stream_from_latest(
        self,
        spark: SparkSession,
        checkpoint: str,
        subscribed_at: datetime | None = None,
    ) -> DataFrame:
        """Stream from the topic's end offsets as of ``subscribed_at`` (default: now)."""
        existing_df = self.read(spark)
        if subscribed_at is not None:
            existing_df = existing_df.filter(col("arrived_at") < subscribed_at)
        return self.stream_from(spark, checkpoint, end_offsets(existing_df))

    def stream_from(
        self, spark: SparkSession, checkpoint: str, offsets: DataFrame
    ) -> DataFrame:
        """Stream from each partition's ``next_offset``, or its earliest offset if not listed."""
        return filter_from_offsets(
            self.stream(spark), _pin_start_offsets(offsets, checkpoint)
        )

    def publish(self, records: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Append ``msg_key``/``msg_value`` records and return them with partitions and offsets.

        Offsets are assigned consecutively within each partition, sorted by the ``order`` columns.
        End offsets are committed to ``<topic>_ends`` first, so a crash can leave a gap but never a
        duplicate offset. If ``arrived_at`` is missing, it defaults to the current timestamp.
        """
        spark = records.sparkSession
        partition_cols = ["msg_partition"]
        offsets_table = KeyedTable(spark, companion_path(self.path, "ends"), _OFFSETS)
        if offsets_table.is_new and Folder(spark, self.path).has():
            offsets_table.upsert(end_offsets(self.read(spark)), unique=True)
        if "arrived_at" not in records.columns:
            records = records.withColumn("arrived_at", current_timestamp())
        partition_expr = f"pmod(xxhash64({_PARTITION_KEY_EXPR}), {self.partitions})"
        assigned_df = records.selectExpr("*", f"{partition_expr} AS msg_partition")
        ranked_df = with_row_numbers(
            assigned_df, partition_cols, order or ["msg_value"], "_place"
        )
        messages = join_skewed(
            ranked_df, offsets_table.read(), partition_cols, "left"
        ).selectExpr(
            *assigned_df.columns, "ifnull(next_offset, 0) + _place AS msg_offset"
        )
        offsets_table.upsert(end_offsets(messages), unique=True)
        self.forward(messages)
        return messages

    def forward(self, messages: DataFrame) -> None:
        """Append messages from another topic, preserving partition, offset and arrival time."""
        topic_col = lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic")
        ts_type = lit(1).alias("stamp_type")
        output_df = messages.select(
            "msg_offset",
            "msg_partition",
            topic_col,
            "msg_key",
            "msg_value",
            "arrived_at",
            ts_type,
        )
        appending(output_df).parquet(self.path)

    def forwarded(self, spark: SparkSession) -> DataFrame:
        """Read forwarded messages with their source partition, offset and arrival time."""
        Folder(spark, self.path).create()
        return self.read(spark)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. ``partitions``, the topic's partition count,
    is required to start from specific offsets.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, spark: SparkSession, **start: str) -> DataFrame:
        """Stream the topic from its earliest message, unless overridden by ``start`` options."""
        max_offsets = spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.source_options(**start),
        }
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def stream_from_latest(
        self,
        spark: SparkSession,
        checkpoint: str,
        subscribed_at: datetime | None = None,
    ) -> DataFrame:
        """Stream from the topic's end offsets as of ``subscribed_at`` (default: now)."""
        if subscribed_at is None:
            return self.stream(spark, startingOffsets="latest")
        return self.stream(
            spark,
            startingTimestamp=str(int(subscribed_at.timestamp() * 1000)),
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream_from(
        self, spark: SparkSession, checkpoint: str, offsets: DataFrame
    ) -> DataFrame:
        """Stream from each partition's ``next_offset``, or its earliest offset if not listed."""
        if self.partitions is None:
            raise ValueError(
                f"add ?partitions=N to the address of {self.name} to start at offsets"
            )
        return self.stream(spark, startingOffsets=self.starting_offsets(offsets))

    def publish(self, records: DataFrame, order: Sequence[str] = ()) -> None:
        """Publish ``msg_key``/``msg_value`` records.

        Kafka only preserves order per producer, so with ``order`` each key is sent by one task.
        """
        if order:
            records = records.repartition(
                expr(_PARTITION_KEY_EXPR)
            ).sortWithinPartitions(*order)
        self._send(to_kafka(records))

    def forward(self, messages: DataFrame) -> None:
        """Publish messages from another topic, with source metadata in the ``origin`` header."""
        self._send(to_kafka(messages, with_origin=True))

    def forwarded(self, spark: SparkSession) -> DataFrame:
        """Read forwarded messages with their source partition, offset and arrival time."""
        options = {**self.source_options(), "includeHeaders": "true"}
        return origins_from_kafka(spark.read.format("kafka").options(**options).load())

    def source_options(self, **start: str) -> dict[str, str]:
        """Build the connector's read options. By default, expired offsets do not fail the query."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            **(start or {"startingOffsets": "earliest"}),
            **self.options,
        }

    def starting_offsets(self, offsets: DataFrame) -> str:
        """Build the ``startingOffsets`` JSON. It must list every partition; -2 means earliest."""
        valid_offsets = offsets.filter(
            f"msg_partition BETWEEN 0 AND {self.partitions - 1}"
        )
        offset_map = dict(
            valid_offsets.select("msg_partition", "next_offset").collect()
        )
        return json.dumps(
            {self.name: {p: offset_map.get(p, -2) for p in range(self.partitions)}}
        )

    def _send(self, records: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[?option=value]`` or a directory."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    name = url.path.strip("/")
    options = dict(parse_qsl(url.query))
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    partitions = options.pop("partitions", None)
    return KafkaTopic(
        url.netloc, name, options, int(partitions) if partitions else None
    )


def read_topic(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    starting: str = "earliest",
    subscribed_at: datetime | None = None,
) -> DataFrame:
    """Subscribe to a topic from its ``earliest`` or ``latest`` offsets.

    ``starting`` applies only to the first run; a restart resumes from the checkpoint.
    """
    if starting == "earliest":
        return topic.stream(spark)
    if starting == "latest":
        return topic.stream_from_latest(spark, checkpoint, subscribed_at)
    raise ValueError(f"starting must be 'earliest' or 'latest', got {starting!r}")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.selectExpr(
        "`offset` AS msg_offset",
        "CAST(`partition` AS BIGINT) AS msg_partition",
        "topic",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
        "`timestamp` AS arrived_at",
        "timestampType AS stamp_type",
    )


def to_kafka(messages: DataFrame, with_origin: bool = False) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    columns = ["CAST(msg_key AS BINARY) AS key", "CAST(msg_value AS BINARY) AS value"]
    if with_origin:
        origin_expr = (
            "concat_ws(',', msg_partition, msg_offset, unix_micros(arrived_at))"
        )
        header_expr = f"struct('origin' AS key, CAST({origin_expr} AS BINARY) AS value)"
        columns.append(f"array({header_expr}) AS headers")
    return messages.selectExpr(*columns)


def origins_from_kafka(records: DataFrame) -> DataFrame:
    """Restore messages from records with an ``origin`` header; the inverse of :func:`to_kafka`."""
    header_expr = "get(filter(headers, header -> header.key = 'origin'), 0).value"
    return (
        records.selectExpr(
            "key", "value", f"split(CAST({header_expr} AS STRING), ',') AS origin"
        )
        .filter("size(origin) = 3")
        .selectExpr(
            "try_cast(origin[0] AS BIGINT) AS msg_partition",
            "try_cast(origin[1] AS BIGINT) AS msg_offset",
            "timestamp_micros(try_cast(origin[2] AS BIGINT)) AS arrived_at",
            "CAST(key AS STRING) AS msg_key",
            "CAST(value AS STRING) AS msg_value",
        )
    )


def _pin_start_offsets(offsets: DataFrame, checkpoint: str) -> DataFrame:
    """Save the first run's starting offsets with the checkpoint and return them on every run."""
    table = KeyedTable(offsets.sparkSession, f"{checkpoint}/start_offsets", _OFFSETS)
    if table.is_new:
        table.upsert(offsets, unique=True)
    return table.read()
