"""Streaming results match batch results regardless of micro-batch boundaries or failure points."""

import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heatledger.plans import ingest as ingest_plans
from heatledger.plans import inputs
from heatledger.plans import topics as topic_plans
from heatledger.plans.shared_sql import ENVELOPED, FLAT
from heatledger.sources import tables
from heatledger.sources.archive import Archive
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.topics import FolderTopic
from heatledger.sources.workspace import meanwhile
from heatledger.streaming import alerts, ingest, relays, runner, summaries
from tests.odd_tables import (
    APRIL_4_EPOCH_SECONDS,
    FILES_PER_TABLE,
    append_data_file,
    make_flat_message,
)
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    to_sorted_tuples,
)

# Query name -> number of writes per micro-batch.
STREAMS = {
    "ingest_stream": 2,
    "ingest_as_specified": 2,
    "device_table_stream": 2,
    "catch_up_ingest": 3,
    "read_topic_from_latest": 1,
    "archive_topic": 2,
    "stream_both_formats": 2,
    "stream_bridge_envelopes": 3,
    "stream_drop_retries": 2,
    "stream_latest_per_device": 1,
    "stream_daily_summary": 4,
    "stream_hourly_close": 4,
    "stream_sliding_windows": 4,
    "stream_reporting_sessions": 3,
    "stream_heat_episodes": 3,
    "stream_record_highs": 1,
    "stream_silent_devices": 4,
    "stream_match_topics": 2,
}

SELECT_OFFSETS_SQL = "SELECT topic, msg_partition, msg_offset FROM"
REJECTED_MESSAGES_SQL = (
    f"WITH {FLAT} {SELECT_OFFSETS_SQL} decoded WHERE reason IS NOT NULL"
)
REJECTED_ENVELOPES_SQL = (
    f"WITH {ENVELOPED} {SELECT_OFFSETS_SQL} opened WHERE NOT accepted"
)

# Query name -> (side output table, SQL for its expected rows).
SIDE_OUTPUTS = {
    "ingest_stream": ("table_quarantine", REJECTED_MESSAGES_SQL),
    "stream_daily_summary": ("table_quarantine", REJECTED_MESSAGES_SQL),
    "stream_both_formats": (
        "table_quarantine",
        f"({REJECTED_MESSAGES_SQL}) UNION ALL ({REJECTED_ENVELOPES_SQL})",
    ),
    "stream_bridge_envelopes": ("checkpoint_quarantine", REJECTED_ENVELOPES_SQL),
    "device_table_stream": (
        "table_quarantine",
        f"""SELECT msg_partition, msg_offset FROM ({REFERENCE_SQL["decode_readings_strict"]})
        WHERE coalesce(device_id, '') = ''""",
    ),
    "stream_hourly_close": (
        "table_late",
        f"""WITH {FLAT} SELECT msg_partition, msg_offset, raw_value FROM accepted
        WHERE epoch_us(arrived_at) >= (floor(epoch_s / 3600)::BIGINT * 3600 + 4200) * 1000000""",
    ),
}


class CrashInjector:
    """Fail the second micro-batch after its first write, its retry after the second, and so on."""

    def __init__(self, monkeypatch, work_dir: Path) -> None:
        self.folder = work_dir
        self.count = 0
        self.writes = 0
        write_methods = {
            KeyedTable: "_append",
            Archive: "forward",
            FolderTopic: "forward",
        }
        for sink_cls, method in write_methods.items():
            monkeypatch.setattr(
                sink_cls, method, self._fragile(getattr(sink_cls, method))
            )

    @property
    def batches_done(self) -> int:
        return len(list(self.folder.glob("*checkpoint/commits/[0-9]")))

    def _fragile(self, write):
        def write_and_maybe_fail(*args):
            result = write(*args)
            self.writes += self.batches_done == 1
            if self.writes > self.count:
                self.count, self.writes = self.count + 1, 0
                raise RuntimeError("crash made up for the test")
            return result

        return write_and_maybe_fail


@contextmanager
def one_after_the_other(_, write, *args):
    """Run normally concurrent writes sequentially so they can be counted deterministically."""
    yield
    write(*args)


def test_background_write_failure_fails_batch(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, divmod, 1, 0):
        pass


@pytest.mark.parametrize("name", STREAMS)
def test_multi_batch_stream_recovers_from_crash_after_each_write(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    for module in (inputs, ingest_plans, topic_plans):
        monkeypatch.setattr(module, "work_folder", lambda *_: str(tmp_path))
    if name == "catch_up_ingest":
        store = inputs.copy_of_store(spark, odd_dir, name)
        monkeypatch.setattr(ingest_plans, "copy_of_store", lambda *_: store)
    for module in (runner, summaries):
        monkeypatch.setattr(module, "meanwhile", one_after_the_other)
    injector = CrashInjector(monkeypatch, tmp_path)

    for _ in range(STREAMS[name]):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            QUERIES[name](spark, odd_dir)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_duckdb_query(odd_dir, REFERENCE_SQL[name])
    )
    assert injector.batches_done == FILES_PER_TABLE

    if name in SIDE_OUTPUTS:
        table, sql = SIDE_OUTPUTS[name]
        expected = run_duckdb_query(odd_dir, sql)
        stored_df = KeyedTable.open(spark, str(tmp_path / table)).read()
        assert_same_rows(stored_df.select(expected.column_names), expected)


def make_message_row(
    offset, temperature, epoch_s=APRIL_4_EPOCH_SECONDS, device_id="a", arrived_s=None
):
    payload = make_flat_message(device_id, temperature, (1, 2), epoch_s)
    return offset, 0, "flat", device_id, payload, (arrived_s or epoch_s) * 10**6, 1


class StreamHarness:
    """Append messages to a topic, run a job until it catches up, and return its output rows."""

    def __init__(self, spark, work_dir: Path, job, *columns: str) -> None:
        self.spark = spark
        self.folder = work_dir
        self.job = job
        self.columns = columns

    def __call__(self, *messages: tuple) -> list[tuple]:
        topic = FolderTopic(
            append_data_file(self.folder, "device_messages", list(messages))
        )
        query = self.job(
            topic.stream(self.spark), f"{self.folder}/t", f"{self.folder}/c", None
        )
        query.awaitTermination()
        self.rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        output_df = KeyedTable.open(self.spark, f"{self.folder}/t").read()
        return to_sorted_tuples(output_df.selectExpr(*self.columns))


def test_restart_reads_only_new_input_and_replay_is_idempotent(spark, tmp_path):
    run_stream = StreamHarness(
        spark, tmp_path, ingest.resume_ingest, "temperature", "msg_offset"
    )
    initial_messages = [make_message_row(0, 99), make_message_row(1, "broken")]
    assert run_stream(*initial_messages) == [(99, 0)]
    assert run_stream(make_message_row(2, 85)) == [(85, 2)]
    assert run_stream.rows_read == 1
    assert run_stream(*initial_messages) == [(85, 2)]
    quarantine_df = KeyedTable.open(spark, f"{tmp_path}/t_quarantine").read()
    assert to_sorted_tuples(quarantine_df.select("msg_offset", "reason")) == [
        (1, "bad_temperature")
    ]


def test_upsert_can_lower_published_maximum(spark, tmp_path):
    run_stream = StreamHarness(
        spark, tmp_path, summaries.daily_summary, "data_points", "max_temperature"
    )
    assert run_stream(
        make_message_row(0, 99), make_message_row(1, 20, APRIL_4_EPOCH_SECONDS + 1)
    ) == [(2, 99)]
    assert run_stream(make_message_row(2, 10)) == [(2, 20)]


def test_silence_alert_opens_on_other_traffic_and_closes_when_device_reports(
    spark, tmp_path
):
    run_stream = StreamHarness(
        spark, tmp_path, alerts.silent_devices, "device_id", "unix_seconds(back_at)"
    )
    six_hours_later = APRIL_4_EPOCH_SECONDS + 6 * 3600
    assert (
        run_stream(
            make_message_row(0, 1),
            make_message_row(1, "broken", arrived_s=six_hours_later),
        )
        == []
    )
    assert run_stream(make_message_row(2, "broken", arrived_s=six_hours_later + 1)) == [
        ("a", None)
    ]
    assert run_stream(make_message_row(3, 1, arrived_s=six_hours_later + 9)) == [
        ("a", six_hours_later + 9)
    ]
    assert run_stream(make_message_row(4, 1, arrived_s=APRIL_4_EPOCH_SECONDS + 9)) == []


def test_duplicate_is_retracted_when_original_arrives_late(spark, tmp_path):
    run_stream = StreamHarness(spark, tmp_path, relays.drop_retries, "msg_offset")
    assert run_stream(make_message_row(5, 1, arrived_s=APRIL_4_EPOCH_SECONDS + 30)) == [
        (5,)
    ]
    assert run_stream(make_message_row(4, 1, arrived_s=APRIL_4_EPOCH_SECONDS - 30)) == [
        (4,)
    ]


def test_ingest_stays_active_with_processing_time_trigger(spark, tmp_path):
    topic = FolderTopic(append_data_file(tmp_path, "device_messages", []))
    query = ingest.ingest_stream(
        topic.stream(spark), f"{tmp_path}/t", f"{tmp_path}/c", zone="Europe/Berlin"
    )
    try:
        time.sleep(1)
        topic.publish(
            spark.sql(
                f"SELECT 'a' AS msg_key, '{make_message_row(0, 21)[4]}' AS msg_value"
            )
        )
        query.processAllAvailable()
        assert query.isActive and query.name.startswith("ingest-")
    finally:
        query.stop()
    stored_df = (
        KeyedTable.open(spark, f"{tmp_path}/t").read().select("row_key", "time_text")
    )
    assert to_sorted_tuples(stored_df) == [
        (f"a_{APRIL_4_EPOCH_SECONDS}", "2020-04-04T02:00:00.000")
    ]


def test_archive_ignores_uncommitted_staging_files(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    # Simulate output left by a task that finished but whose job never committed.
    staging_dir = (
        archive_dir
        / "_temporary/0/task_202001010000_0001_m_000000/arrival_day=2020-04-04"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.json").write_text('{"msg_offset":0,"msg_partition":0}\n')
    messages = [
        make_message_row(0, 1),
        make_message_row(0, 1),
        make_message_row(1, 1),
        make_message_row(2, 1, APRIL_4_EPOCH_SECONDS - 1),
    ]
    topic = FolderTopic(append_data_file(tmp_path, "device_messages", messages))
    query = relays.archive_topic(
        topic.stream(spark), str(archive_dir), f"{tmp_path}/c", None
    )
    query.awaitTermination()
    rows_per_partition = Counter(
        path.parent.name
        for path in archive_dir.glob("*/*.json")
        for _ in path.read_text().splitlines()
    )
    assert rows_per_partition == {
        "arrival_day=2020-04-03": 1,
        "arrival_day=2020-04-04": 2,
    }
