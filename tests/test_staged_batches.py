"""Tests that staging keeps any one streaming task from holding a whole decompressed input split."""

import pytest

from heatledger.plans.inputs import flat_topic
from heatledger.sources import workspace
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.workspace import staged
from heatledger.streaming import runner
from heatledger.streaming.ingest import resume_ingest
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, append_data_file, make_flat_message
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    count_stream_input_rows,
)

STAGING_QUERIES = [
    "stream_both_formats",
    "ask_typed_tables",
    "device_table_stream",
    "ingest_stream",
    "stream_hourly_close",
]


@pytest.fixture
def topics_dir(tmp_path):
    """Return a directory with one file of 400 synthetic messages for each of the two topics."""
    for table, template in {
        "device_messages": "{}",
        "envelope_messages": '{{"data":{}}}',
    }.items():
        payloads = (
            template.format(
                make_flat_message(f"d{n % 7}", n, (1, 2), APRIL_4_EPOCH_SECONDS + n)
            )
            for n in range(400)
        )
        messages = [
            (n, 0, table, None, payload, APRIL_4_EPOCH_SECONDS * 10**6, 1)
            for n, payload in enumerate(payloads)
        ]
        append_data_file(tmp_path, table, messages)
    return str(tmp_path)


@pytest.fixture
def task_rows(monkeypatch):
    """Limit staged files to 100 rows and record the per-task row counts of each decoded batch."""
    monkeypatch.setattr(workspace, "STAGED_FILE_ROWS", 100)
    monkeypatch.setattr(runner, "TASK_BYTES", 2**16)
    original_store = runner.store_or_quarantine
    row_counts = []

    def count_and_store(decoded_df, *args):
        task_counts_df = (
            decoded_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        row_counts.extend(count for _, count in task_counts_df.collect())
        original_store(decoded_df, *args)

    monkeypatch.setattr(runner, "store_or_quarantine", count_and_store)
    return row_counts


@pytest.mark.parametrize("name", STAGING_QUERIES)
def test_single_input_file_is_split_into_bounded_tasks(
    spark, topics_dir, task_rows, name
):
    assert_same_rows(
        QUERIES[name](spark, topics_dir),
        run_duckdb_query(topics_dir, REFERENCE_SQL[name]),
    )
    assert max(task_rows) == 100


def test_failed_write_cleans_up_only_staged_files(spark, tmp_path):
    (tmp_path / "offsets").write_text("kept")
    with pytest.raises(ZeroDivisionError), staged(
        spark.range(5), str(tmp_path)
    ) as staged_df:
        divmod(staged_df.count(), 0)
    assert [path.name for path in tmp_path.iterdir()] == ["offsets"]


def test_restarted_ingest_keeps_tasks_bounded(spark, topics_dir, task_rows):
    store_path = f"{topics_dir}/store"
    checkpoint_path = f"{topics_dir}/checkpoint"
    for _ in range(2):
        messages_df = flat_topic(topics_dir).stream(spark)
        resume_ingest(messages_df, store_path, checkpoint_path, None).awaitTermination()
    assert task_rows == [100] * 4


@pytest.mark.parametrize(("good", "bad"), [(40, 10), (40, 0), (0, 10), (0, 0)])
def test_staged_batch_is_not_rescanned_to_count_rows(spark, tmp_path, good, bad):
    # Each synthetic message is delivered twice. Invalid messages have a null or empty payload.
    payloads = [
        make_flat_message("a", n, (1, 2), APRIL_4_EPOCH_SECONDS + n)
        for n in range(good)
    ]
    payloads += [None, ""] * (bad // 2)
    messages = 2 * [
        (n, 0, "t", None, payload, 0, 1) for n, payload in enumerate(payloads)
    ]
    append_data_file(tmp_path, "device_messages", messages)
    query = resume_ingest(
        flat_topic(tmp_path).stream(spark), f"{tmp_path}/t", f"{tmp_path}/c", None
    )
    assert count_stream_input_rows(spark, query) <= (3 if bad else 2) * len(messages)
    assert KeyedTable.open(spark, f"{tmp_path}/t").read().count() == good
    assert KeyedTable.open(spark, f"{tmp_path}/t_quarantine").read().count() == bad
