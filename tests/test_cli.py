"""Test the CLI, from publishing readings to querying the store."""

import pytest

from heatledger.cli import STREAM_JOBS, build_parser, main
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, append_data_file
from tests.support import assert_same_rows


def test_missing_topic_prints_usage(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["device-table"])
    assert exc_info.value.code != 0
    stderr = capsys.readouterr().err
    assert (
        stderr.startswith("usage: heatledger device-table")
        and "required: topic" in stderr
    )


@pytest.mark.parametrize(
    ("words", "interval"),
    [
        (["ingest"], "1 second"),
        (["device-table"], "30 seconds"),
        (["ingest", "--interval", "5 minutes"], "5 minutes"),
        (["ingest", "--once"], None),
    ],
)
def test_batch_intervals(words, interval):
    args = build_parser().parse_args([*words, "in", "out", "--checkpoint", "c"])
    assert args.interval == interval


def test_unknown_time_zone_is_rejected_before_stream_starts(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "in", "out", "--checkpoint", "c", "--zone", "Mars/Olympus"])
    assert "unknown time zone Mars/Olympus" in capsys.readouterr().err


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in STREAM_JOBS)


def test_missing_store_is_reported_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["ask", str(tmp_path), "count_per_device"], spark)
    assert capsys.readouterr().err == f"heatledger ask: no keyed table at {tmp_path}\n"


def test_store_lifecycle(spark, tmp_path, capsys):
    def run_cli(*argv):
        main(list(argv), spark)
        return capsys.readouterr().out

    rows = [
        (1, "a", 99, APRIL_4_EPOCH_SECONDS),
        (2, "a", 85, APRIL_4_EPOCH_SECONDS),
        (3, "a", 9, APRIL_4_EPOCH_SECONDS + 1),
        (4, "b", 1, 0),
    ]
    readings_path = append_data_file(
        tmp_path, "sensor_readings", [(*row[:3], (1, 2), row[3]) for row in rows]
    )
    topic_path, store_path, output_path = (
        f"{tmp_path}/{name}" for name in ("topic", "store", "answer")
    )

    run_cli("publish", readings_path, topic_path)
    run_cli(
        "ingest",
        topic_path,
        store_path,
        "--checkpoint",
        f"{tmp_path}/c",
        "--once",
        "--zone",
        "Asia/Tokyo",
    )
    run_cli(
        "ask",
        store_path,
        "device_report",
        "--day",
        "2020-04-04",
        "--output",
        output_path,
    )
    assert_same_rows(
        spark.read.parquet(output_path), [("a", 2, 85, 85), ("b", 1, 1, None)]
    )

    assert "1970-01-01" in run_cli("expire", store_path, "--before", "2000-01-01")
    run_cli("migrate-times", store_path)
    assert "2020-04-04T09:00:00+09:00" in run_cli(
        "sql", store_path, "SELECT min(time_text) FROM readings"
    )
    assert run_cli("compact", store_path).count(f"{store_path}/data/") == 2
    run_cli(
        "sql",
        store_path,
        "SELECT sum(data_points) AS n FROM readings_daily",
        "--output",
        f"{output_path}2",
    )
    assert spark.read.parquet(f"{output_path}2").first().n == 3
