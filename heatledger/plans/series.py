"""Jobs that analyze each device's temperature time series."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import robust, series, simplify
from heatledger.operators.drift import detect_drift_alarms
from heatledger.operators.points import filter_plausible
from heatledger.plans.inputs import read_points
from heatledger.plans.shared_sql import POINTS, day_of, floor_to_multiple

_DEVICE_WINDOW_CLAUSE = "WINDOW along AS (PARTITION BY device_id ORDER BY epoch_s)"


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device rolling statistics over the trailing hour at each point."""
    return series.rolling_temperature(read_points(spark, data_dir))


ROLLING_TEMPERATURE_SQL = f"""WITH {POINTS}
SELECT device_id, epoch_s, temperature, count(*) OVER hour AS window_points,
       min(temperature) OVER hour AS window_min, max(temperature) OVER hour AS window_max,
       avg(temperature) OVER hour AS window_mean
FROM points WINDOW hour AS (PARTITION BY device_id ORDER BY epoch_s RANGE 3599 PRECEDING)"""


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden temperature changes between a device's consecutive points."""
    return series.temperature_jumps(read_points(spark, data_dir))


TEMPERATURE_JUMPS_SQL = f"""WITH {POINTS}
SELECT device_id, epoch_s, temperature, lag(temperature) OVER along AS previous_temperature,
       CAST(temperature AS BIGINT) - previous_temperature AS jump,
       epoch_s - lag(epoch_s) OVER along AS gap_s
FROM points {_DEVICE_WINDOW_CLAUSE} QUALIFY gap_s <= 300 AND abs(jump) >= 15"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reports a constant temperature."""
    return series.stuck_sensors(read_points(spark, data_dir))


STUCK_SENSORS_SQL = f"""WITH {POINTS}
SELECT device_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS points, temperature
FROM (SELECT *, row_number() OVER along
              - row_number() OVER (PARTITION BY device_id, temperature ORDER BY epoch_s) AS island
      FROM points {_DEVICE_WINDOW_CLAUSE})
GROUP BY device_id, temperature, island HAVING count(*) >= 10 AND end_s - start_s >= 3600"""


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's series to five-minute intervals, interpolating short gaps."""
    return series.resample_temperature(read_points(spark, data_dir))


RESAMPLE_TEMPERATURE_SQL = f"""WITH {POINTS},
steps AS (
    SELECT device_id, epoch_s AS s0, CAST(temperature AS BIGINT) AS t0,
           lead(epoch_s) OVER along AS s1, lead(temperature) OVER along AS t1
    FROM points {_DEVICE_WINDOW_CLAUSE} QUALIFY s1 - s0 <= 1800)
SELECT device_id, epoch_s AS grid_s, CAST(temperature AS DOUBLE) AS temperature,
       false AS interpolated
FROM points WHERE epoch_s % 300 = 0
UNION ALL
SELECT device_id, g, (t0 * (s1 - s0) + (t1 - t0) * (g - s0)) / (s1 - s0), true
FROM (SELECT *, unnest(range({floor_to_multiple("s0", 300)} + 300, s1, 300)) AS g FROM steps)"""


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted means, coverage and time at high temperature."""
    return series.time_weighted_temperature(read_points(spark, data_dir))


TIME_WEIGHTED_TEMPERATURE_SQL = f"""WITH {POINTS},
holds AS (
    SELECT *, least(lead(epoch_s) OVER along, epoch_s + 1800) AS until_s,
           {floor_to_multiple("epoch_s", 86400)} + 86400 AS midnight_s
    FROM points {_DEVICE_WINDOW_CLAUSE}),
parts AS (
    SELECT device_id, reading_day, temperature, least(until_s, midnight_s) - epoch_s AS held
    FROM holds
    UNION ALL
    SELECT device_id, {day_of("midnight_s")}, temperature, until_s - midnight_s
    FROM holds WHERE until_s > midnight_s)
SELECT device_id, reading_day, CAST(sum(held) AS BIGINT) AS covered_s,
       sum(held * temperature) / sum(held) AS mean_temperature,
       CAST(sum(if(temperature >= 80, held, 0)) AS BIGINT) AS hot_s
FROM parts GROUP BY ALL"""


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-device outliers using the median absolute deviation (MAD)."""
    return robust.temperature_outliers(read_points(spark, data_dir))


TEMPERATURE_OUTLIERS_SQL = f"""WITH {POINTS}
SELECT *, median(abs(temperature - median_temperature)) OVER (PARTITION BY device_id)
              AS median_deviation
FROM (SELECT device_id, epoch_s, temperature,
             median(CAST(temperature AS DOUBLE)) OVER (PARTITION BY device_id) AS median_temperature
      FROM points)
QUALIFY abs(temperature - median_temperature) > 5 * greatest(median_deviation, 1)"""


def simplify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's daily series for charting, within a two-degree tolerance."""
    return simplify.simplify_series(read_points(spark, data_dir))


def normal_range_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's normal range by iteratively removing outliers."""
    return robust.compute_normal_range(read_points(spark, data_dir))


def temperature_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual, sustained drift from a device's baseline that no single reading reveals."""
    return detect_drift_alarms(filter_plausible(read_points(spark, data_dir)))
