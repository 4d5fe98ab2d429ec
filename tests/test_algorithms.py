"""Tests for iterative operators against pure Python references, and blockwise operators with small blocks."""

import random
import statistics
from fractions import Fraction
from itertools import count, groupby, pairwise

import pyarrow as pa
import pytest

from heatledger.operators import robust, simplify
from heatledger.operators.components import find_component_roots
from heatledger.operators.drift import Cusum, detect_drift_alarms
from heatledger.operators.points import filter_plausible
from heatledger.operators.skew import find_consecutive_runs
from heatledger.plans.inputs import read_points
from tests.odd_tables import APRIL_4_EPOCH_SECONDS, INT_MAX
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    run_duckdb_query,
    write_readings_data_dir,
    collect_device_series,
    settings,
)


@pytest.fixture(scope="module")
def data_dir(spark, odd_dir, sample_dir, tmp_path_factory):
    """Write the edge-case and sample points, plus synthetic series designed to stress each algorithm."""
    rng = random.Random(5)
    patterns = {
        "single": [7],
        "constant": [INT_MAX] * 40,
        "zigzag": [0, 3, 0, 2] * 60,
        "exactly three deviations": [0] * 9 + [10],
        "peels slowly": [0, 1] * 30 + [3**power for power in range(2, 20)],
        "creeps": [20] * 501 + [26] * 250 + [14] * 249,
        "hovers": [20] * 300 + [60] + [25] * 200 + [95],
        "wanders": [20 + rng.randint(-25, 25) for _ in range(900)],
    }
    synthetic_series = {
        name: list(zip(count(APRIL_4_EPOCH_SECONDS, 1000), values))
        for name, values in patterns.items()
    }
    sample_series = {
        f"sample {d}": s
        for d, s in collect_device_series(read_points(spark, sample_dir)).items()
    }
    return write_readings_data_dir(
        tmp_path_factory.mktemp("shapes"), sample_series | synthetic_series, odd_dir
    )


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return read_points(spark, data_dir)


@pytest.mark.parametrize("block_points", [simplify.BLOCK_POINTS, 3])
def test_simplify_series_matches_reference(
    spark, data_dir, points, monkeypatch, block_points
):
    monkeypatch.setattr(simplify, "BLOCK_POINTS", block_points)

    def select_interior_points(segment):
        (s0, t0), (s1, t1) = segment[0], segment[-1]
        deviations = [
            abs(t - t0 - Fraction((t1 - t0) * (s - s0), s1 - s0))
            for s, t in segment[1:-1]
        ]
        if max(deviations, default=0) <= 2:
            return set()
        split = 1 + deviations.index(max(deviations))
        return (
            select_interior_points(segment[: split + 1])
            | {segment[split]}
            | select_interior_points(segment[split:])
        )

    daily_series = [
        (device_id, list(day))
        for device_id, series in collect_device_series(points).items()
        for _, day in groupby(series, lambda point: point[0] // 86_400)
    ]
    expected = [
        (d, *point)
        for d, day in daily_series
        for point in {day[0], day[-1]} | select_interior_points(day)
    ]
    assert_same_rows(QUERIES["simplify_series"](spark, data_dir), expected)


def test_normal_range_matches_iterative_sigma_clipping(spark, data_dir, points):
    expected, max_passes = [], 0
    for device_id, series in collect_device_series(points).items():
        inliers, previous_inliers, passes = [Fraction(t) for _, t in series], None, 0
        while inliers != previous_inliers:
            mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
            inliers, previous_inliers = [
                t for t in inliers if (t - mean) ** 2 <= 9 * variance
            ], inliers
            passes += 1
        stats = (
            len(inliers),
            len(series) - len(inliers),
            int(min(inliers)),
            int(max(inliers)),
        )
        expected.append((device_id, *stats, float(mean), float(variance) ** 0.5))
        max_passes = max(max_passes, passes)
    assert max_passes > robust.PASSES_PER_JOB
    assert_same_rows(QUERIES["normal_range_per_device"](spark, data_dir), expected)


def test_drift_alarms_are_independent_of_chunk_size(spark, data_dir, points):
    expected = []
    for device_id, series in collect_device_series(filter_plausible(points)).items():
        baseline = statistics.median_low(t for _, t in series)
        upper_sum = 0
        lower_sum = 0
        for epoch_s, temperature in series:
            upper_sum = max(0, upper_sum + temperature - baseline - 5)
            lower_sum = max(0, lower_sum + baseline - temperature - 5)
            if max(upper_sum, lower_sum) > 100:
                direction = "up" if upper_sum > 100 else "down"
                expected.append(
                    (device_id, epoch_s, baseline, direction, max(upper_sum, lower_sum))
                )
                upper_sum = lower_sum = 0
    assert {"creeps", "hovers"} <= {alarm[0] for alarm in expected}
    assert_same_rows(QUERIES["temperature_drift_alarms"](spark, data_dir), expected)
    for chunk_points in (150, 1):
        assert_same_rows(
            detect_drift_alarms(filter_plausible(points), chunk_points=chunk_points),
            expected,
        )


@pytest.mark.parametrize("length", [0, 1, 31, 200])
def test_chunk_final_states_match_sequential_scan_from_each_initial_state(length):
    cusum = Cusum(slack=1, limit=12)
    rng = random.Random(length)
    deviations = [rng.choice([-3, 1, 1, 2, 2, 2]) for _ in range(length)]
    expected = [
        cusum.walk(deviations, initial_state)[1] for initial_state in range(13 * 13)
    ]
    assert cusum.final_states(deviations).tolist() == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 700)
    chain_nodes = nodes[:150]
    star_nodes = nodes[150:600]
    random_graph_nodes = nodes[600:]
    edges = [*pairwise(chain_nodes), *((max(star_nodes), node) for node in star_nodes)]
    edges += [
        (rng.choice(random_graph_nodes), rng.choice(random_graph_nodes))
        for _ in range(60)
    ]

    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edge_table = pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    assert_same_rows(find_component_roots(spark.createDataFrame(edge_table)), expected)


@pytest.mark.parametrize("block_size", [1, 3, 10])
def test_consecutive_runs_are_independent_of_block_size(spark, block_size):
    values = random.Random(block_size).choices([0, 1], [3, 1], k=300)
    runs = [
        (value, list(run)) for value, run in groupby(range(300), lambda i: values[i])
    ]
    expected = [
        ("k", v, indices[0], indices[-1], len(indices), (indices[-1] + 1) % 300 or None)
        for v, indices in runs
    ]
    df = spark.createDataFrame(pa.table({"at": range(300), "value": values}))
    blocks_df = df.selectExpr("*", "'k' AS key", f"at DIV {block_size} AS block")
    assert_same_rows(
        find_consecutive_runs(blocks_df, ["key"], "block", "at", "value"), expected
    )


@pytest.mark.parametrize(
    "name", ["arrival_delay", "cell_history", "stream_match_topics"]
)
def test_query_matches_reference_sql_when_keys_span_many_partitions(
    spark, odd_dir, name
):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "31",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        assert_same_rows(
            QUERIES[name](spark, odd_dir),
            run_duckdb_query(odd_dir, REFERENCE_SQL[name]),
        )
