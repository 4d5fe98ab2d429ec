"""Tests for topics. No broker is running, so the Kafka tests cover options and column mappings."""

import json
import re
from datetime import date, datetime, timezone
from itertools import groupby
from unittest.mock import MagicMock

import pytest

from heatledger.operators import offsets
from heatledger.plans.shared_sql import FLAT
from heatledger.schemas import MESSAGES
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.tables import read_input, stream_input
from heatledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    origins_from_kafka,
    read_topic,
    to_kafka,
)
from heatledger.streaming.ingest import ingest_and_report
from heatledger.streaming.relays import (
    deliver_payloads,
    publish_readings,
    publish_stream,
)
from tests.odd_tables import append_data_file
from tests.support import (
    QUERIES,
    assert_same_rows,
    run_duckdb_query,
    make_input_df,
    get_physical_plan,
    settings,
)


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    topic = open_topic("kafka://one:9092,two:9092/flat?partitions=3&minPartitions=64")
    assert topic == KafkaTopic("one:9092,two:9092", "flat", {"minPartitions": "64"}, 3)
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://one:9092")


def test_kafka_source_defaults_to_earliest_offset_and_tolerates_data_loss():
    topic = KafkaTopic("one:9092", "flat")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "flat",
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
    }
    assert "startingOffsets" not in topic.source_options(startingTimestamp="0")


def test_kafka_starting_offsets_include_every_partition(spark):
    offsets_df = spark.sql(
        "VALUES (1L, 4294967296L), (7L, 5L) AS t(msg_partition, next_offset)"
    )
    offsets_json = KafkaTopic("one:9092", "flat", partitions=2).starting_offsets(
        offsets_df
    )
    assert json.loads(offsets_json) == {"flat": {"0": -2, "1": 2**32}}


@pytest.mark.parametrize(
    ("starting", "subscribed_at", "expected"),
    [
        ("earliest", None, {"startingOffsets": "earliest"}),
        ("latest", None, {"startingOffsets": "latest"}),
        (
            "latest",
            datetime(2020, 4, 4, tzinfo=timezone.utc),
            {
                "startingTimestamp": "1585958400000",
                "startingOffsetsByTimestampStrategy": "latest",
            },
        ),
    ],
)
def test_starting_position_is_passed_to_kafka_connector(
    starting, subscribed_at, expected
):
    mock_spark = MagicMock(**{"sparkContext.defaultParallelism": 2})
    read_topic(
        mock_spark, KafkaTopic("one:9092", "flat"), "unused", starting, subscribed_at
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_spark.readStream.format.return_value.options.call_args.kwargs
    assert {
        name: value for name, value in options.items() if name.startswith("start")
    } == expected


def test_publish_writes_to_configured_kafka_topic():
    mock_df = MagicMock()
    KafkaTopic("one:9092", "flat").publish(mock_df)
    mock_options = mock_df.selectExpr.return_value.write.format.return_value.options
    mock_options.assert_called_once_with(
        **{"kafka.bootstrap.servers": "one:9092", "topic": "flat"}
    )
    mock_options.return_value.save.assert_called_once()


def test_messages_round_trip_through_kafka_schema(spark):
    rows = [(2**40, 3, "flat", "é", "🌡", 7, 1), (0, 0, "flat", None, None, -1, 1)]
    messages_df = make_input_df(spark, "device_messages", rows)
    sent_df = to_kafka(messages_df, with_origin=True)
    assert_same_rows(
        origins_from_kafka(sent_df),
        messages_df.select(origins_from_kafka(sent_df).columns),
    )
    received_df = from_kafka(
        sent_df.selectExpr(
            "*",
            "'flat' AS topic",
            "3 AS partition",
            "9L AS offset",
            "timestamp_micros(7) AS timestamp",
            "1 AS timestampType",
        )
    )
    assert received_df.dtypes == spark.createDataFrame([], MESSAGES).dtypes
    assert_same_rows(
        received_df.select("msg_key", "msg_value"), [("é", "🌡"), (None, None)]
    )


def test_publish_partitions_by_key_with_contiguous_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for batch_label in ("first", "second"):
        records_df = spark.range(200).selectExpr(
            "string(id % 9) AS msg_key", f"'{batch_label}' AS msg_value"
        )
        topic.publish(records_df)
    messages = topic.read(spark).orderBy("msg_partition", "msg_offset").collect()
    for _, partition_messages in groupby(
        messages, lambda message: message.msg_partition
    ):
        msg_offsets, batch_labels = zip(
            *((message.msg_offset, message.msg_value) for message in partition_messages)
        )
        assert list(msg_offsets) == list(range(len(msg_offsets))) and list(
            batch_labels
        ) == sorted(batch_labels)
    assert (
        len(messages) == 400
        and len({(m.msg_key, m.msg_partition) for m in messages}) == 9
    )


def test_latest_reading_is_kept_regardless_of_source_file(spark, tmp_path):
    for ids in (range(200, 300), range(100), range(100, 200)):
        append_data_file(
            tmp_path, "sensor_readings", [(i, "a", 300 - i, (1, 2), 5) for i in ids]
        )
    topic = FolderTopic(f"{tmp_path}/topic")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish_readings(read_input(spark, tmp_path, "sensor_readings"), topic)
    report_df = ingest_and_report(
        topic.read(spark), f"{tmp_path}/store", date(1970, 1, 1)
    )
    assert_same_rows(report_df, [("a", 1, 1, 1)])
    assert offsets.offset_gaps(topic.read(spark)).count() == 0


def test_rekey_topic_partitions_by_device_in_arrival_order(spark, odd_dir):
    rekeyed_df = QUERIES["rekey_topic"](spark, odd_dir)
    expected_sql = f"""WITH {FLAT}
        SELECT msg_partition AS source_partition, msg_offset AS source_offset,
               coalesce(device_id, msg_key) AS msg_key, msg_value, arrived_at FROM decoded"""
    assert_same_rows(
        rekeyed_df.drop("msg_partition", "msg_offset"),
        run_duckdb_query(odd_dir, expected_sql),
    )
    window_spec = "PARTITION BY msg_partition ORDER BY arrived_at, source_partition, source_offset"
    ranked_df = rekeyed_df.selectExpr(
        "msg_offset", f"row_number() OVER ({window_spec}) - 1 AS place"
    )
    assert ranked_df.filter("msg_offset != place").count() == 0
    assignments = (
        rekeyed_df.select("msg_key", "msg_partition").dropna().distinct().collect()
    )
    assert len(dict(assignments)) == len(assignments) and all(
        0 <= partition < 12 for _, partition in assignments
    )


@pytest.mark.parametrize("pushed", [1, offsets.PUSHED_PARTITIONS])
def test_starting_offsets_are_pushed_down_to_scan(spark, tmp_path, monkeypatch, pushed):
    monkeypatch.setattr(offsets, "PUSHED_PARTITIONS", pushed)
    positions = [(offset, partition) for partition in range(700) for offset in range(4)]
    path = append_data_file(
        tmp_path, "device_messages", [(*pos, "t", None, "", 0, 1) for pos in positions]
    )
    offsets_df = spark.range(1, 650, 2).selectExpr(
        "id AS msg_partition", "id % 5 AS next_offset"
    )
    messages_df = offsets.filter_from_offsets(FolderTopic(path).read(spark), offsets_df)
    expected = [(o, p) for o, p in positions if p not in range(1, 650, 2) or o >= p % 5]
    assert_same_rows(messages_df.select("msg_offset", "msg_partition"), expected)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,1\)",
        get_physical_plan(messages_df),
    )


def test_offset_comparisons_stay_bounded_with_many_partitions(spark, tmp_path):
    included = [(p * 10 + 5, p) for p in range(200)] + [
        (0, -1),
        (None, 7),
        (0, 7),
        (None, 200),
    ]
    excluded = [(p * 10 + 4, p) for p in range(200) if p != 7] + [
        (None, 3),
        (9999, None),
    ]
    rows = 2 * [(*pos, "t", None, None, 0, 1) for pos in included + excluded]
    topic = FolderTopic(append_data_file(tmp_path, "device_messages", rows))
    next_offset_expr = "if(id = 7, NULL, id * 10 + 5) AS next_offset"
    offsets_df = spark.range(200).selectExpr("id AS msg_partition", next_offset_expr)
    messages_df = offsets.filter_from_offsets(topic.read(spark), offsets_df)
    assert (
        0
        < len(re.findall(r"msg_offset#\d+L >= \d", get_physical_plan(messages_df)))
        <= 8
    )
    assert_same_rows(messages_df.select("msg_offset", "msg_partition"), 2 * included)


def test_kafka_stream_from_offsets_requires_partition_count(spark):
    with pytest.raises(ValueError, match="partitions=N"):
        KafkaTopic("one:9092", "flat").stream_from(spark, "unused", spark.range(0))


def test_readings_are_published_as_a_stream(spark, tmp_path):
    append_data_file(tmp_path, "sensor_readings", [(1, "a", 5, None, None)])
    readings_df = stream_input(spark, tmp_path, "sensor_readings")
    topic = FolderTopic(f"{tmp_path}/t")
    publish_stream(readings_df, topic, f"{tmp_path}/c", None).awaitTermination()
    published_df = topic.read(spark).select("msg_key", "msg_value")
    assert_same_rows(published_df, [("a", '{"deviceId":"a","temperature":5}')])


def test_starting_from_latest_does_not_skip_messages_on_restart(spark, tmp_path):
    table_path = f"{tmp_path}/t"
    checkpoint_path = f"{tmp_path}/c"
    for offset, expected in [(10, []), (11, [(11,)])]:
        path = append_data_file(
            tmp_path, "device_messages", [(offset, 0, "flat", None, "", 0, 1)]
        )
        messages_df = read_topic(spark, FolderTopic(path), checkpoint_path, "latest")
        deliver_payloads(
            messages_df, table_path, checkpoint_path, None
        ).awaitTermination()
        assert_same_rows(
            KeyedTable.open(spark, table_path).read().select("msg_offset"), expected
        )


def test_invalid_starting_position_is_rejected(spark):
    with pytest.raises(ValueError, match="'earliest' or 'latest'"):
        read_topic(spark, FolderTopic("unused"), "unused", "middle")
