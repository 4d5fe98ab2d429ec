"""Approximate aggregations and sampling with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from heatledger.functions.sql_text import named_columns
from heatledger.operators.points import prepare_dated_readings
from heatledger.operators.series import SERIES_COLUMNS
from heatledger.operators.skew import over

# HyperLogLog with 2 ** 14 registers: at most about 16 KB, with a standard error of 0.8%.
REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the active devices for each day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(device_id), {REGISTER_BITS})"
    return (
        prepare_dated_readings(readings)
        .groupBy("reading_day")
        .agg(*named_columns(sketch=sketch_expr))
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices for each day and its trailing week from the daily sketches."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .selectExpr("date_add(reading_day, age) AS reading_day", "age", "sketch")
        .groupBy("reading_day")
        .agg(
            *named_columns(
                day_devices="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
                week_devices="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter("day_devices IS NOT NULL")
    )


def approx_count_per_device(readings: DataFrame) -> DataFrame:
    """Estimate each device's distinct timestamp count without shuffling the raw readings."""
    return (
        readings.filter("device_id IS NOT NULL AND epoch_s IS NOT NULL")
        .groupBy("device_id")
        .agg(
            *named_columns(
                input_rows="count(*)",
                data_points=f"hll_sketch_estimate(hll_sketch_agg(epoch_s, {REGISTER_BITS}))",
            )
        )
    )


def approx_temperature_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of each device's numeric temperatures."""
    quantiles_expr = (
        f"percentile_approx(temperature, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        df.groupBy("device_id")
        .agg(*named_columns(points="count(temperature)", q=quantiles_expr))
        .filter("points > 0")
        .selectExpr("device_id", "points", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99")
    )


def find_heavy_hitter_keys(
    messages: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return keys that occur in at least ``1 / inverse_support`` of keyed messages, with counts.

    A frequent-items sketch with ``2 * inverse_support`` counters finds candidates with no false
    negatives. A second pass counts the candidates exactly, grouping all other keys into one bucket,
    and drops the false positives.
    """
    keys = messages.select("msg_key").filter("msg_key IS NOT NULL")
    # Per-partition sketches are merged on one node, so cap the partition count based on the cores.
    coalesced_keys = keys.coalesce(
        4 * messages.sparkSession.sparkContext.defaultParallelism
    )
    (candidates,) = coalesced_keys.freqItems(
        ["msg_key"], support=0.5 / inverse_support
    ).first()
    candidate_key = when(col("msg_key").isin(candidates), col("msg_key")).alias(
        "msg_key"
    )
    return (
        keys.groupBy(candidate_key)
        .agg(*named_columns(messages="count(*)"))
        .agg(
            *named_columns(
                counted="collect_list(struct(msg_key, messages))", total="sum(messages)"
            )
        )
        .selectExpr("inline(counted)", "total")
        .filter(f"msg_key IS NOT NULL AND messages * {inverse_support} >= total")
        .drop("total")
    )


def sample_per_device(
    points: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` points per device, deterministically for a given seed.

    Selects the points with the smallest hashes. Spark applies the per-device limit in each task
    before the shuffle, so a hot device's rows are never all sorted in a single task.
    """
    sample_window = over(
        ["device_id"], f"xxhash64({int(seed)}L, device_id, epoch_s), epoch_s"
    )
    ranked = points.selectExpr(*SERIES_COLUMNS, f"row_number() {sample_window} AS draw")
    return ranked.filter(f"draw <= {sample_size}").drop("draw")
