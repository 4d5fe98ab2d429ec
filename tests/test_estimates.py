"""Test that estimates stay within their error bounds on inputs that saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from heatledger.operators import sketches
from heatledger.operators.points import prepare_dated_readings
from heatledger.plans import estimates
from heatledger.plans.inputs import read_points
from heatledger.sources.tables import read_input
from tests.odd_tables import APRIL_4_EPOCH_SECONDS
from tests.support import assert_same_rows, collect_device_series, to_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(spark, odd_dir, tmp_path_factory):
    """Write the edge-case tables plus many synthetic devices, one with a third of the rows."""
    output_dir = tmp_path_factory.mktemp("large")
    synthetic_df = spark.range(150_000).selectExpr(
        "id + 1000000 AS reading_id",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 59 = 0 THEN 'above one percent'
            WHEN id % 151 = 0 THEN 'below half a percent'
            ELSE string(id % 50021) END AS device_id""",
        "int(pmod(hash(id), 5000)) AS temperature",
        f"{APRIL_4_EPOCH_SECONDS} + id DIV 6 * 40 AS epoch_s",
    )
    extra_dfs = {
        "sensor_readings": synthetic_df,
        "device_messages": synthetic_df.selectExpr("device_id AS msg_key"),
        "stored_rows": synthetic_df.selectExpr("device_id", "string(temperature)"),
    }
    for name, extra_df in extra_dfs.items():
        combined_df = read_input(spark, odd_dir, name).unionByName(
            extra_df, allowMissingColumns=True
        )
        combined_df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_devices(spark, data_dir):
    dated_df = prepare_dated_readings(read_input(spark, data_dir, "sensor_readings"))
    devices_by_day = {}
    for day, device in to_sorted_tuples(dated_df.select("reading_day", "device_id")):
        devices_by_day.setdefault(day, set()).add(device)
    rows = estimates.approx_active_devices(spark, data_dir).collect()
    assert sorted(row.reading_day for row in rows) == sorted(devices_by_day)
    for day, daily_estimate, weekly_estimate in rows:
        week_device_sets = [
            devices_by_day[d]
            for d in devices_by_day
            if timedelta(0) <= day - d < timedelta(7)
        ]
        assert is_within_tolerance(daily_estimate, len(devices_by_day[day]))
        assert is_within_tolerance(weekly_estimate, len(set().union(*week_device_sets)))


def test_count_per_device(spark, data_dir):
    readings = to_sorted_tuples(
        read_input(spark, data_dir, "sensor_readings")[
            ["device_id", "epoch_s"]
        ].dropna()
    )
    distinct_seconds = Counter(device for device, _ in set(readings))
    rows = to_sorted_tuples(estimates.approx_count_per_device(spark, data_dir))
    assert {device: count for device, count, _ in rows} == Counter(
        device for device, _ in readings
    )
    assert all(
        is_within_tolerance(estimate, distinct_seconds[device])
        for device, _, estimate in rows
    )


def test_quantiles(spark, data_dir):
    typed_df = estimates.from_text_rows(read_input(spark, data_dir, "stored_rows"))
    temperatures_by_device = {}
    for device, value in to_sorted_tuples(
        typed_df[["device_id", "temperature"]].dropna(subset="temperature")
    ):
        temperatures_by_device.setdefault(device, []).append(value)
    rows = to_sorted_tuples(estimates.approx_temperature_quantiles(spark, data_dir))
    assert len(rows) == len(temperatures_by_device)
    for device, count, *quantiles in rows:
        values = sorted(temperatures_by_device[device])
        assert count == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (q + 0.01) * count
                and upper_rank >= (q - 0.01) * count
            )


def test_heavy_hitter_keys(spark, data_dir):
    counts = Counter(
        to_sorted_tuples(read_input(spark, data_dir, "device_messages")[["msg_key"]])
    )
    expected = [(key, counts[key,]) for key in ("hot", "above one percent")]
    assert_same_rows(estimates.approx_chatty_devices(spark, data_dir), expected)


def test_sample_size_is_capped_per_device(spark, data_dir):
    series = collect_device_series(read_points(spark, data_dir))
    sample = collect_device_series(estimates.sample_per_device(spark, data_dir))
    sample_sizes = {
        device: len(set(sampled_points)) for device, sampled_points in sample.items()
    }
    assert sample_sizes == {
        device: min(50, len(points)) for device, points in series.items()
    }
    assert all(len(s) <= 50 and set(s) <= set(series[d]) for d, s in sample.items())


def test_sampling_is_uniform_over_time_and_deterministic_per_seed(spark):
    points_df = spark.range(80_000).selectExpr(
        "string(id DIV 400) AS device_id", "id % 400 AS epoch_s", "0 AS temperature"
    )
    sample = to_sorted_tuples(sketches.sample_per_device(points_df))
    bucket_counts = Counter(epoch_s // 100 for _, epoch_s, _ in sample)
    assert all(
        abs(bucket_counts[bucket] / len(sample) - 0.25) < 0.02 for bucket in range(4)
    )
    assert (
        to_sorted_tuples(sketches.sample_per_device(points_df.orderBy("epoch_s")))
        == sample
    )
    assert to_sorted_tuples(sketches.sample_per_device(points_df, seed=1)) != sample
