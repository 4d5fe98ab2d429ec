"""Daily fleet metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import fleet
from heatledger.plans.inputs import read_points
from heatledger.plans.shared_sql import POINTS
from heatledger.sources.tables import read_input

LOCAL_ZONE = "Europe/Berlin"


def fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and newly inactive devices per day."""
    return fleet.fleet_activity(read_input(spark, data_dir, "sensor_readings"))


FLEET_ACTIVITY_SQL = f"""WITH {POINTS},
days AS (
    SELECT *,
           reading_day - lag(reading_day) OVER (PARTITION BY device_id ORDER BY reading_day) AS gap
    FROM (SELECT DISTINCT device_id, reading_day FROM dated))
SELECT reading_day, count(*) AS active_devices, count(*) FILTER (gap IS NULL) AS new_devices,
       count(*) FILTER (gap > 1) AS returning_devices,
       (SELECT count(*) FROM days eve WHERE eve.reading_day = days.reading_day - 1)
           - count(*) FILTER (gap = 1) AS silent_devices
FROM days GROUP BY reading_day"""


def daily_max_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's peak temperature per Berlin calendar day, with its time and location."""
    return fleet.daily_peaks(read_points(spark, data_dir), LOCAL_ZONE)


DAILY_MAX_LOCAL_ZONE_SQL = f"""WITH {POINTS}
SELECT device_id, local_day, count(*) OVER day AS points, temperature AS max_temperature,
       epoch_s AS peak_epoch_s, latitude, longitude
FROM (SELECT *, timezone('{LOCAL_ZONE}', make_timestamptz(epoch_s * 1000000))::DATE AS local_day
      FROM points)
WINDOW day AS (PARTITION BY device_id, local_day)
QUALIFY row_number() OVER (day ORDER BY temperature DESC, epoch_s) = 1"""


def hottest_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest devices per day, with the day-over-day temperature change."""
    return fleet.hottest_devices_per_day(read_points(spark, data_dir))


HOTTEST_DEVICES_PER_DAY_SQL = f"""WITH {POINTS},
highs AS (SELECT device_id, reading_day, max(temperature) AS high FROM points GROUP BY ALL)
SELECT d.reading_day,
       row_number() OVER (PARTITION BY d.reading_day ORDER BY d.high DESC, d.device_id)::INT
           AS place,
       d.device_id, d.high AS max_temperature, CAST(d.high AS BIGINT) - eve.high AS day_change
FROM highs d
LEFT JOIN highs eve ON eve.device_id = d.device_id AND eve.reading_day = d.reading_day - 1
QUALIFY place <= 10"""


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures at the device-hour, device-day, device, day and fleet grains."""
    return fleet.temperature_rollup(read_points(spark, data_dir))


TEMPERATURE_ROLLUP_SQL = f"""WITH {POINTS}
SELECT CASE grouping(device_id, reading_day, reading_hour) WHEN 0 THEN 'device_hour'
            WHEN 1 THEN 'device_day' WHEN 3 THEN 'device' WHEN 5 THEN 'day'
            ELSE 'fleet' END AS grain,
       device_id, reading_day, reading_hour, count(*) AS points,
       count(DISTINCT device_id) AS devices, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (SELECT *, CAST(hour(make_timestamp(epoch_s * 1000000)) AS INT) AS reading_hour FROM points)
GROUP BY GROUPING SETS (
    (device_id, reading_day, reading_hour), (device_id, reading_day),
    (device_id), (reading_day), ())
HAVING count(*) > 0"""
