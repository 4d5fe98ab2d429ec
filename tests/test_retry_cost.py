"""Tests that retry deduplication shuffles each payload once and avoids recomputation.

All messages are synthetic.
"""

import random

import pytest

from heatledger.operators.traffic import get_first_attempt_positions, with_retry_slot
from heatledger.plans.inputs import flat_topic
from heatledger.sources.keyed_table import KeyedTable
from heatledger.streaming import relays
from tests.odd_tables import append_data_file
from tests.support import (
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    make_input_df,
    get_physical_plan,
    settings,
    get_stage_metrics,
)


def run_cleaning_job(spark, data_dir, *messages: tuple):
    """Append (offset, payload, epoch seconds) messages and run the deduplication job.

    Return the job's stage metrics and its output table as a DataFrame.
    """
    rows = [
        (offset, 0, "t", None, payload, epoch_s * 10**6, 1)
        for offset, payload, epoch_s in messages
    ]
    append_data_file(data_dir, "device_messages", rows)
    query = relays.drop_retries(
        flat_topic(data_dir).stream(spark), f"{data_dir}/t", f"{data_dir}/c", None
    )
    query.awaitTermination()
    return (
        get_stage_metrics(spark, query.runId),
        KeyedTable.open(spark, f"{data_dir}/t").read(),
    )


def test_large_batch_shuffles_payloads_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relays, "TASK_ROWS", 100, raising=False)
    messages = [(n, random.Random(n).randbytes(1000).hex(), n) for n in range(200)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages, deduplicated_df = run_cleaning_job(spark, tmp_path, *messages)
    assert deduplicated_df.count() == 200
    assert sum(stage.shuffleWriteBytes() > 200 * 1000 for stage in stages) == 1
    caching_stages = [
        s for s in stages if not (s.shuffleWriteRecords() or s.outputRecords())
    ]
    assert sum(stage.numCompleteTasks() > 0 for stage in caching_stages) == 1


def test_small_batch_writes_one_file(spark, tmp_path):
    _, deduplicated_df = run_cleaning_job(
        spark, tmp_path, *[(n, str(n), n) for n in range(200)]
    )
    assert len(deduplicated_df.inputFiles()) == 1


@pytest.mark.parametrize("task_rows", [0, 100])
def test_handles_null_payloads_duplicates_and_late_first_attempts(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(relays, "TASK_ROWS", task_rows, raising=False)
    initial_messages = [
        (1, None, 0),
        (2, None, 0),
        (3, "", -1),
        (4, "", 59),
        (5, "", 120),
        (6, "a", 60),
    ]
    for batch in (
        2 * initial_messages,
        [],
        [*initial_messages[:4], (0, "a", 0), (7, "A", 0)],
    ):
        _, deduplicated_df = run_cleaning_job(spark, tmp_path, *batch)
        expected = run_duckdb_query(tmp_path, REFERENCE_SQL["stream_drop_retries"])
        assert_same_rows(deduplicated_df.select(expected.column_names), expected)


def test_first_attempts_use_partial_aggregation_and_one_shuffle(spark):
    retry_burst = [(n, 0, "t", None, "a", n * 10**5, 1) for n in range(1000)]
    other_rows = [(0, 1, "t", None, "a", 0, 1), (1, 1, "t", None, "a", 160 * 10**6, 1)]
    messages_df = make_input_df(
        spark,
        "device_messages",
        [*retry_burst, *other_rows, (2, 1, "t", None, None, 0, 1)],
    )
    first_attempts_df = get_first_attempt_positions(with_retry_slot(messages_df))
    plan = get_physical_plan(first_attempts_df)
    assert plan.count(") Exchange") == 1 and plan.index("partial_min") < plan.index(
        ") Exchange"
    )
    assert_same_rows(first_attempts_df, [(0, 0), (1, 1)])
