"""Test that archiving shuffles each payload once and limits the number of output files."""

from heatledger.operators import skew
from heatledger.sources import archive
from heatledger.streaming.relays import DeduplicatingForwarder
from tests.odd_tables import APRIL_4_EPOCH_SECONDS
from tests.support import assert_same_rows, make_input_df, get_physical_plan, settings


def test_overlapping_batches_are_archived_once_with_one_shuffle(
    spark, tmp_path, monkeypatch
):
    original_appending, plans = archive.appending, []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_appending(df)

    monkeypatch.setattr(archive, "appending", capture_plan)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    # Synthetic messages with arrival times spread round-robin across three days.
    messages = [
        (n, 0, "t", None, f"m{n}", (APRIL_4_EPOCH_SECONDS + n % 3 * 86_400) * 10**6, 1)
        for n in range(300)
    ]
    target = archive.Archive(f"{tmp_path}/archive")
    forwarder = DeduplicatingForwarder(spark, target, f"{tmp_path}/checkpoint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch in (messages[:200] * 2, messages[100:]):
            forwarder(make_input_df(spark, "device_messages", batch))
    assert len(plans) == 2
    assert not any("REBALANCE" in plan or "SortMergeJoin" in plan for plan in plans)
    archived_df = target.forwarded(spark)
    assert len(archived_df.inputFiles()) <= 9
    assert_same_rows(
        archived_df.select("msg_offset", "msg_value"), [(m[0], m[4]) for m in messages]
    )
