"""Tests for physical plan and working directory properties that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from heatledger.operators import skew
from heatledger.sources.workspace import materialize, short_lived_tables, work_folder
from tests.support import QUERIES, get_physical_plan, settings


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("count_per_device", "device_id:string"),
        ("max_temperature_per_device", "device_id:string,temperature:string"),
        (
            "daily_max_temperature",
            "device_id:string,temperature:string,time_text:string",
        ),
        (
            "max_temperature_on_day",
            "device_id:string,temperature:string,time_text:string",
        ),
    ],
)
def test_analyst_queries_prune_columns_and_shuffle_once(
    spark, sample_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_day_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(QUERIES["max_temperature_on_day"](spark, sample_dir))
    assert "StringStartsWith(time_text,2020-04-04)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "rolling_temperature",
        "temperature_jumps",
        "stuck_sensors",
        "resample_temperature",
        "time_weighted_temperature",
        "readings_with_position",
        "offset_gaps",
    ],
)
def test_window_queries_do_not_partition_by_series_key_alone(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "Window" in plan and "Python" not in plan and "coords" not in plan
    assert not re.search(r"SinglePartition|hashpartitioning\(\w+#\w+, \d+\)", plan)


@pytest.mark.parametrize(
    "name", ["sample_per_device", "hottest_devices_per_day", "temperature_map"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew.join_skewed(
            skewed_df, key_counts_df, ["key"], "inner"
        ).distinct()
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("words", [1, skew.BITMAP_WORDS])
def test_semi_join_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "BITMAP_WORDS", words)
    matched_df = skew.semi_join(spark.range(-3000, 3000), spark.range(-5000, 5000, 7))
    assert sorted(row.id for row in matched_df.collect()) == list(range(-2998, 3000, 7))


def test_semi_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew.semi_join(spark.range(3), spark.range(3).selectExpr("int(id)"))


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expected in [(5, True), (6, False)]:
            joined_df = spark.range(9).join(
                skew.broadcast_if_small(spark.range(row_count)), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_cleanup_removes_only_short_lived_tables(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_tables(spark):
        temp_file = Path(
            urlsplit(materialize(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert temp_file.exists()
    assert not temp_file.parent.exists() and retained_df.count() == 3


def make_fake_session(master, **conf):
    """Return a stub SparkSession, since no cluster is available in tests."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(session, "job").startswith("hdfs:///shared/job-")
    assert work_folder(session, "job") != work_folder(session, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(make_fake_session(master), "job")


def test_work_folder_defaults_to_temp_dir_in_local_mode():
    assert "heatledger-" in work_folder(make_fake_session("local[2]"), "job")
