"""Test that rows scanned per micro-batch stay roughly constant as unrelated state grows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from heatledger.cli import STREAM_JOBS
from heatledger.sources import keyed_table
from heatledger.sources.tables import stream_input
from heatledger.sources.topics import FolderTopic
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, append_data_file, make_flat_message
from tests.support import count_stream_input_rows

SOURCE_TABLES = {
    "readings": "sensor_readings",
    "topic": "device_messages",
    "flat_topic": "device_messages",
    "envelope_topic": "envelope_messages",
}
STATEFUL_JOBS = (
    "sessions heat-episodes record-highs silent-devices daily-summary hourly-close sliding-windows "
    "match-topics drop-retries archive bridge"
).split()
PAGE_ROWS = 100


def append_readings(input_dir: Path, device_numbers: range) -> None:
    """Append one synthetic reading per device to each source table, all in the same minute."""
    readings = [
        (n, f"d{n}", 85, (n % 90, n // 90 % 180), APRIL_4_EPOCH_SECONDS + n % 60)
        for n in device_numbers
    ]
    append_data_file(input_dir, "sensor_readings", readings)
    for table, template in {
        "device_messages": "{}",
        "envelope_messages": '{{"data":{}}}',
    }.items():
        payloads = (
            template.format(make_flat_message(*reading[1:])) for reading in readings
        )
        messages = [
            (n, 0, "t", None, payload, APRIL_4_EPOCH_SECONDS * 10**6, 1)
            for n, payload in zip(device_numbers, payloads)
        ]
        append_data_file(input_dir, table, messages)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_rows_scanned_stay_bounded_when_state_grows_tenfold(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(keyed_table, "PAGE_ROWS", PAGE_ROWS)
    job, inputs = STREAM_JOBS[name]

    def count_rows_scanned_for_one_reading(num_devices: int) -> int:
        run_dir = tmp_path / str(num_devices)
        target = FolderTopic(f"{run_dir}/out") if name == "bridge" else f"{run_dir}/out"
        for device_numbers in (range(num_devices), range(10**6, 10**6 + 1)):
            append_readings(run_dir, device_numbers)
            streams = (
                stream_input(spark, run_dir, SOURCE_TABLES[source]) for source in inputs
            )
            rows_scanned = count_stream_input_rows(
                spark, job(*streams, target, f"{run_dir}/checkpoint", None)
            )
        return rows_scanned

    with ThreadPoolExecutor() as pool:
        small_state_cost, large_state_cost = pool.map(
            count_rows_scanned_for_one_reading, (1_000, 10_000)
        )
    assert 0 < large_state_cost <= small_state_cost + 8 * PAGE_ROWS
