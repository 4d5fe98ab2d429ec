"""Tests for fitted models against exact solutions, held-out hours and injected faults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from heatledger.operators.anomalies import compute_anomaly_scores
from heatledger.operators.forecast import forecast_hourly_max
from heatledger.operators.outages import estimate_missing_hours
from heatledger.operators.points import filter_plausible
from heatledger.operators.points import points as points_of
from heatledger.operators.rows import with_day
from heatledger.plans import models
from heatledger.plans.inputs import read_points
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, INT_MAX
from tests.support import (
    assert_same_rows,
    write_readings_data_dir,
    make_input_df,
    make_points_df,
    make_reading_rows,
    collect_device_series,
    to_sorted_tuples,
)

HOUR, DAY = 3600, 86_400
TRAIN_CUTOFF_SECONDS = int(models.TRAIN_BEFORE.timestamp())


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


def rms(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_daily_cycle_fit_matches_least_squares(spark, odd_dir, sample_dir, tmp_path):
    extra_series = {
        f"sample {d}": s
        for d, s in collect_device_series(read_points(spark, sample_dir)).items()
    }
    extra_series |= {
        f"{n} hours": [(h * HOUR, 200) for h in range(-3, n - 3)] for n in (11, 12)
    }
    data_dir = write_readings_data_dir(tmp_path, extra_series, odd_dir)
    expected = []
    for device, series in collect_device_series(
        filter_plausible(read_points(spark, data_dir))
    ).items():
        timestamps, temperatures = np.array(series).T
        if len(set(timestamps % DAY // HOUR)) >= 12:
            angle = 2 * np.pi * (timestamps % DAY) / DAY
            design_matrix = np.column_stack(
                [np.ones_like(angle), np.cos(angle), np.sin(angle)]
            )
            weights = np.linalg.lstsq(design_matrix, temperatures)[0]
            rmse = rms(design_matrix @ weights - temperatures)
            expected.append((device, len(series), *weights.tolist(), rmse))
    assert_same_rows(models.daily_cycle_fit(spark, data_dir), expected, 1e-6)


def test_forecast_holdout_rmse_is_comparable_to_baseline(spark, larger_dir):
    baseline = {}
    for device, series in collect_device_series(
        filter_plausible(read_points(spark, larger_dir))
    ).items():
        hourly_max = {}
        for epoch_s, temperature in series:
            hour = epoch_s - epoch_s % HOUR
            hourly_max[hour] = max(temperature, hourly_max.get(hour, temperature))
        for hour in hourly_max:
            if hour >= TRAIN_CUTOFF_SECONDS and hour - HOUR in hourly_max:
                historical_mean = np.mean(
                    [value for h, value in hourly_max.items() if h < hour]
                )
                previous_max = hourly_max[hour - HOUR]
                baseline[device, hour, hourly_max[hour], previous_max] = (
                    0.75 * previous_max + 0.25 * historical_mean
                )
    rows = to_sorted_tuples(models.forecast_hourly_max(spark, larger_dir))
    assert len(rows) >= 300 and sorted(row[:4] for row in rows) == sorted(baseline)
    baseline_rmse = rms(prediction - key[2] for key, prediction in baseline.items())
    assert rms(row[4] - row[2] for row in rows) <= 1.05 * baseline_rmse


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, larger_dir):
    points_df = filter_plausible(read_points(spark, larger_dir))
    change_start_s = TRAIN_CUTOFF_SECONDS + DAY
    modified_df = points_df.selectExpr(
        "device_id",
        "epoch_s",
        f"if(epoch_s >= {change_start_s}, -50, temperature) AS temperature",
    )
    before_df, after_df = (
        forecast_hourly_max(df, TRAIN_CUTOFF_SECONDS)
        .filter(f"hour_s <= {change_start_s}")
        .drop("actual_max")
        for df in (points_df, modified_df)
    )
    assert before_df.filter(f"hour_s = {change_start_s}").count() > 0
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize("history_hours", [0, 30])
def test_forecast_handles_empty_or_constant_history(spark, history_hours):
    series = {
        "new": [(TRAIN_CUTOFF_SECONDS, 10), (TRAIN_CUTOFF_SECONDS + HOUR, 12)],
        "still": [
            (TRAIN_CUTOFF_SECONDS - (h + 5) * HOUR, 4) for h in range(history_hours)
        ],
    }
    forecast_df = forecast_hourly_max(
        make_points_df(spark, series), TRAIN_CUTOFF_SECONDS
    )
    assert_same_rows(forecast_df, [("new", TRAIN_CUTOFF_SECONDS + HOUR, 12, 10, 10.0)])


def test_single_training_example_affects_forecast(spark):
    series = {
        "a": [
            (TRAIN_CUTOFF_SECONDS - 9 * HOUR, 0),
            (TRAIN_CUTOFF_SECONDS - 8 * HOUR, 30),
        ],
        "b": [(TRAIN_CUTOFF_SECONDS, 5), (TRAIN_CUTOFF_SECONDS + HOUR, 5)],
    }
    (row,) = forecast_hourly_max(
        make_points_df(spark, series), TRAIN_CUTOFF_SECONDS
    ).collect()
    assert row.predicted_max == pytest.approx(5 + 30 / 301)


def assert_good_clusters(spark, data_dir):
    rows = to_sorted_tuples(models.cluster_devices(spark, data_dir))
    points_df = read_points(spark, data_dir)
    sorted_temps = {
        d: sorted(t for _, t in s)
        for d, s in collect_device_series(points_df).items()
        if len(s) >= 20
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (d, *(v[-(-len(v) * p // 10) - 1] for p in (1, 5, 9)))
            for d, v in sorted_temps.items()
        ],
    )
    profiles = np.array([row[1:4] for row in rows], float)
    labels = np.array([r[4] for r in rows])
    distinct_count = len({row[1:4] for row in rows})
    assert set(labels) == set(range(min(4, distinct_count)))
    assert len({row[1:] for row in rows}) == distinct_count

    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    sq_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.allclose(assigned_sq_distances, sq_distances.min(axis=1))
    quartile_groups = np.array_split(profiles[np.lexsort(profiles.T[[2, 0, 1]])], 4)
    assert (
        assigned_sq_distances.sum()
        <= sum(np.square(g - g.mean(axis=0)).sum() for g in quartile_groups if len(g))
        + 1e-6
    )


def test_clustering_on_sample_and_edge_case_data(spark, larger_dir, odd_dir):
    assert_good_clusters(spark, larger_dir)
    assert_good_clusters(spark, odd_dir)


@pytest.mark.parametrize(
    "levels", [[5], [5, 5, 9], [5] * 40 + [6, 7, INT_MAX], [1] + [5] * 9 + [6]]
)
def test_clustering_with_few_distinct_profiles(spark, tmp_path, levels):
    series = {
        f"d{i}": [(s, level) for s in range(20)] for i, level in enumerate(levels)
    }
    series["short"] = [(s, 0) for s in range(19)]
    assert_good_clusters(spark, write_readings_data_dir(tmp_path, series))


def test_injected_faults_rank_first_with_expected_top_feature(spark):
    rng, series, gps_fixes = random.Random(4), {}, []
    fault_days = {"overheats": 2, "falls quiet": 3, "glitches": 4, "is moved": 5}
    for device_index, device in enumerate(
        [*fault_days, *(f"sound {i}" for i in range(20))]
    ):
        for day in range(9):
            fault = device if fault_days.get(device) == day else None
            for step in range(0, 48, 16 if fault == "falls quiet" else 1):
                epoch_s = APRIL_4_EPOCH_SECONDS + day * DAY + step * 1800
                temperature = (
                    4 * device_index
                    - 20
                    + rng.randint(-2, 2)
                    + 15 * (fault == "overheats")
                )
                is_glitch = fault == "glitches" and step % 3 == 0
                series.setdefault(device, []).append(
                    (epoch_s, 999 if is_glitch else temperature)
                )
                latitude = 0.5 * (fault == "is moved" and 10 < step < 20) + rng.gauss(
                    0, 1e-5
                )
                gps_fixes.append(
                    dict(
                        device_id=device,
                        epoch_s=epoch_s,
                        latitude=latitude,
                        longitude=8,
                    )
                )
    gps_df = with_day(spark.createDataFrame(pa.Table.from_pylist(gps_fixes)))
    scores = (
        compute_anomaly_scores(make_points_df(spark, series), gps_df)
        .orderBy("score")
        .collect()
    )

    assert len(scores) == 24 * 9
    top_anomalies = {row.device_id: row for row in scores[-4:]}
    assert {
        d: (r.reading_day.day - 4, r.day_rank) for d, r in top_anomalies.items()
    } == {device: (day, 1) for device, day in fault_days.items()}
    assert top_anomalies["overheats"].main_trait == "level"
    assert top_anomalies["glitches"].main_trait == "glitches"
    assert top_anomalies["falls quiet"].main_trait in ("volume", "pauses")
    assert top_anomalies["is moved"].main_trait in ("distance", "speed")


def test_persistent_fault_remains_anomalous(spark):
    rng = random.Random(5)
    fault_start_days = {"always": 0, "mostly": 2} | {f"sound {i}": 6 for i in range(8)}
    series = {
        device: [
            (
                APRIL_4_EPOCH_SECONDS + elapsed_s,
                999 if elapsed_s >= day * DAY else 20 + rng.randint(-2, 2),
            )
            for elapsed_s in range(0, 6 * DAY, 1800)
        ]
        for device, day in fault_start_days.items()
    }
    points_df = make_points_df(spark, series)
    scores = (
        compute_anomaly_scores(points_df, points_df.limit(0)).orderBy("score").collect()
    )
    fault_flags = [
        row.reading_day.day - 4 >= fault_start_days[row.device_id] for row in scores
    ]
    assert fault_flags == [False] * 50 + [True] * 10
    assert {row.main_trait for row in scores[-10:]} == {"glitches"}
    assert all(row.day_rank <= 4 for row in scores[-10:] if row.device_id == "mostly")


def estimates(spark, readings):
    points_df = points_of(
        make_input_df(spark, "sensor_readings", readings), keep=["reading_id"]
    )
    return estimate_missing_hours(points_df).collect()


def test_long_and_ongoing_outages_are_fully_imputed(spark):
    last_hour = 400 * 24 + 1
    reported_hours = {
        "a": [0, *range(32 * 24 + 1, last_hour + 1)],
        "b": [0, last_hour],
        "open": [0, 1, 4],
    }
    series = {
        d: [(APRIL_4_EPOCH_SECONDS + h * HOUR, 20) for h in hours]
        for d, hours in reported_hours.items()
    }
    rows = estimates(spark, make_reading_rows(series))
    missing_hours = {
        "a": range(1, 32 * 24 + 1),
        "b": range(1, last_hour),
        "open": range(5, last_hour + 1),
    }
    assert sorted((r.device_id, r.hour_s, r.outage_hours, r.is_open) for r in rows) == [
        (device, APRIL_4_EPOCH_SECONDS + h * HOUR, len(hours), device == "open")
        for device, hours in missing_hours.items()
        for h in hours
    ]
    assert {row.estimated_temperature for row in rows} == {20.0}


@pytest.mark.parametrize("late", [[10], [59], [3, 20, 57, 58, 59]])
@pytest.mark.parametrize("alone", [True, False])
def test_outage_end_is_detected_despite_late_pre_outage_readings(spark, late, alone):
    recovery_hours = range(1000, 1008 if alone else 1001)
    reports = [
        (hour, "a") for hour in [*range(60), *recovery_hours] if hour not in late
    ]
    reports += (
        [] if alone else [(hour, device) for hour in range(1002) for device in "bc"]
    )
    arrivals = enumerate([*sorted(reports), *((hour, "a") for hour in late)])
    rows = estimates(
        spark,
        [
            (i, d, 20, (1, 2), APRIL_4_EPOCH_SECONDS + h * HOUR)
            for i, (h, d) in arrivals
        ],
    )
    assert sorted((r.device_id, r.hour_s, r.outage_hours, r.is_open) for r in rows) == [
        ("a", APRIL_4_EPOCH_SECONDS + hour * HOUR, 940, False)
        for hour in range(60, 1000)
    ]


def test_clock_errors_in_last_hour_or_on_active_days_do_not_create_outages(spark):
    arrivals = [
        (APRIL_4_EPOCH_SECONDS + hour * HOUR, device)
        for hour in range(600)
        for device in "ab"
    ]
    arrivals = sorted(
        arrivals
        + [(APRIL_4_EPOCH_SECONDS + hour * HOUR, "c") for hour in range(500, 600)]
    )
    arrivals += [
        (APRIL_4_EPOCH_SECONDS, "c"),
        (2**31, "a"),
        (APRIL_4_EPOCH_SECONDS + 599 * HOUR + 1, "a"),
    ]
    assert (
        estimates(spark, [(i, d, 20, (1, 2), s) for i, (s, d) in enumerate(arrivals)])
        == []
    )


def test_clock_errors_do_not_create_outages(spark):
    valid_readings = [
        (device, APRIL_4_EPOCH_SECONDS + hour * HOUR)
        for hour in range(40)
        for device in "ab"
    ]
    arrivals = [
        ("a", 0),
        *valid_readings[:30],
        ("a", 2**31),
        ("b", 10**9),
        ("c", 2**32),
        *valid_readings[30:],
    ]
    assert (
        estimates(spark, [(i, d, 20, (1, 2), s) for i, (d, s) in enumerate(arrivals)])
        == []
    )


def test_imputation_beats_linear_interpolation_and_improves_with_neighbours(spark):
    rng, hours = random.Random(6), range(10 * 24)
    weather = np.cumsum([rng.gauss(0, 1.2) for _ in hours])
    actuals = {
        (f"d{i}", h): round(
            10 * i + weather[h] + 5 * np.sin(h * np.pi / 12 + i) + rng.random()
        )
        for i in range(8)
        for h in hours
    }
    held_out = {(f"d{i}", h) for i in range(8) for h in range(20 + 25 * i, 40 + 25 * i)}
    series = {}
    for device, hour in sorted(actuals.keys() - held_out):
        series.setdefault(device, []).append((hour * HOUR, actuals[device, hour]))

    def compute_rmse(location):
        rows = estimates(spark, make_reading_rows(series, location))
        assert {(row.device_id, row.hour_s // HOUR) for row in rows} == held_out
        return rms(
            r.estimated_temperature - actuals[r.device_id, r.hour_s // HOUR]
            for r in rows
        )

    interpolation_rmse = rms(
        np.interp(h * HOUR, *zip(*series[d])) - actuals[d, h] for d, h in held_out
    )
    rmse_without_neighbours = compute_rmse(location=None)
    rmse_with_neighbours = compute_rmse(location=(47, 8))
    assert rmse_without_neighbours < 0.7 * interpolation_rmse
    assert rmse_with_neighbours < 0.7 * rmse_without_neighbours


@pytest.mark.parametrize(
    "query",
    [
        models.daily_cycle_fit,
        models.forecast_hourly_max,
        models.device_anomaly_scores,
        models.estimate_missing_hours,
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    values = result_df.select(
        [name for name, dtype in result_df.dtypes if dtype == "double"]
    ).collect()
    assert values and np.isfinite(np.array(values, float)).all()
