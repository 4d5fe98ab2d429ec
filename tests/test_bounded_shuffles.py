"""Test that shuffle task size stays bounded as input grows, regardless of configured partitions."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from heatledger.operators import skew
from heatledger.plans.inputs import flat_topic
from heatledger.sources import keyed_table, workspace
from heatledger.sources.keyed_table import KeyedTable
from heatledger.streaming import ingest, runner, summaries
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, append_data_file, make_flat_message
from tests.support import QUERIES, REFERENCE_SQL, assert_same_rows, run_duckdb_query

TASK_ROWS = 50

# Allow headroom because hash partitioning is only approximately uniform.
MAX_ROWS_PER_TASK = 2 * TASK_ROWS


@pytest.fixture
def narrow(spark, tmp_path, monkeypatch):
    """Return a session with one shuffle partition and a target of 50 rows per task."""
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(runner, "TASK_BYTES", 2**10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(workspace, "_shared_root", lambda _: f"{tmp_path}/work")
    return session


def append_messages(
    input_dir: Path, device_numbers: range, temperature: int = 20
) -> None:
    """Append a synthetic message per device to both topics; higher temperatures arrive later."""
    arrival_us = (APRIL_4_EPOCH_SECONDS + temperature) * 10**6
    base_offset = temperature * 10**6
    for table, template in {
        "device_messages": "{}",
        "envelope_messages": '{{"data":{}}}',
    }.items():
        payloads = {
            n: make_flat_message(f"d{n}", temperature, (1, 2), APRIL_4_EPOCH_SECONDS)
            for n in device_numbers
        }
        rows = [
            (
                base_offset + n,
                0,
                table,
                None,
                template.format(payloads[n]),
                arrival_us,
                1,
            )
            for n in device_numbers
        ]
        append_data_file(input_dir, table, rows)


def count_rows_per_file(root_dir: Path) -> list[int]:
    """Return the row count of each task's output file in the keyed tables named ``table``."""
    files = root_dir.glob("**/table/data/*/*/*.parquet")
    return [pq.read_metadata(path).num_rows for path in files]


def get_max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())


def test_each_layout_is_written_in_bounded_tasks(narrow, tmp_path):
    append_messages(tmp_path, range(400))
    result_df = QUERIES["ask_typed_tables"](narrow, str(tmp_path))
    assert_same_rows(
        result_df, run_duckdb_query(tmp_path, REFERENCE_SQL["ask_typed_tables"])
    )
    assert sum(count_rows_per_file(tmp_path)) == 3 * 400
    assert max(count_rows_per_file(tmp_path)) <= MAX_ROWS_PER_TASK
    assert narrow.conf.get("spark.sql.shuffle.partitions") == "1"
    assert (
        narrow.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )


def test_batches_with_many_devices_are_joined_in_bounded_tasks(
    narrow, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "APPENDS_PER_FOLD", 2)
    for temperature, device_numbers in enumerate(
        [range(200), range(150, 400), range(10)]
    ):
        append_messages(tmp_path, device_numbers, temperature)
    messages_df = replace(flat_topic(tmp_path), files_per_batch=1).stream(narrow)
    table_path = f"{tmp_path}/table"
    ingest.device_table_stream(
        messages_df, table_path, f"{tmp_path}/checkpoint", None
    ).awaitTermination()
    device_table = KeyedTable.open(narrow, table_path)
    assert len(device_table.commit.appends) == 2
    expected = [(f"d{n}", 2 if n < 10 else int(n >= 150)) for n in range(400)]
    assert_same_rows(
        device_table.read().select("row_key", "data.temperature"), expected
    )
    assert max(count_rows_per_file(tmp_path)) <= MAX_ROWS_PER_TASK


def test_multi_batch_store_is_read_in_bounded_tasks(narrow, tmp_path):
    append_messages(tmp_path, range(300), 20)
    append_messages(tmp_path, range(200, 400), 21)
    messages_df = replace(flat_topic(tmp_path), files_per_batch=1).stream(narrow)
    table_path = f"{tmp_path}/table"
    ingest.ingest_stream(
        messages_df, table_path, f"{tmp_path}/checkpoint", None
    ).awaitTermination()
    stored_df = KeyedTable.open(narrow, table_path).read()
    expected = [(f"d{n}", str(20 + (n >= 200))) for n in range(400)]
    assert_same_rows(stored_df.select("device_id", "temperature"), expected)
    assert get_max_partition_size(stored_df) <= MAX_ROWS_PER_TASK


def test_hourly_aggregates_are_computed_and_updated_in_bounded_tasks(narrow, tmp_path):
    table_path = f"{tmp_path}/table"
    checkpoint_path = f"{tmp_path}/checkpoint"
    for temperature in (20, 21):
        append_messages(tmp_path, range(400), temperature)
        messages_df = flat_topic(tmp_path).stream(narrow)
        summaries.hourly_close(
            messages_df, table_path, checkpoint_path, None
        ).awaitTermination()
    hourly_df = KeyedTable.open(narrow, table_path).read().drop("reading_day")
    assert_same_rows(
        hourly_df, run_duckdb_query(tmp_path, REFERENCE_SQL["stream_hourly_close"])
    )
    assert sum(count_rows_per_file(tmp_path)) == 2 * 400
    assert max(count_rows_per_file(tmp_path)) <= MAX_ROWS_PER_TASK


def test_replay_into_compacted_store_is_read_in_bounded_tasks(narrow, tmp_path):
    table_path = f"{tmp_path}/table"
    checkpoint_path = f"{tmp_path}/checkpoint"

    def append_and_ingest() -> KeyedTable:
        append_messages(tmp_path, range(400))
        messages_df = flat_topic(tmp_path).stream(narrow)
        ingest.resume_ingest(
            messages_df, table_path, checkpoint_path, None
        ).awaitTermination()
        return KeyedTable.open(narrow, table_path)

    append_and_ingest().compact()
    stored_df = append_and_ingest().read()
    assert_same_rows(
        stored_df.select("device_id", "temperature"),
        [(f"d{n}", 20) for n in range(400)],
    )
    assert get_max_partition_size(stored_df) <= MAX_ROWS_PER_TASK
