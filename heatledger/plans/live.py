"""Streaming summaries and alerts, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.plans.inputs import run_job_and_read, envelope_topic, flat_topic
from heatledger.plans.readings import LATEST_PER_DEVICE_SQL
from heatledger.plans.shared_sql import (
    ENVELOPED,
    FLAT,
    ORDER_BY_LATEST_ARRIVAL,
    POINTS,
    day_of,
    floor_to_multiple,
)
from heatledger.sources.tables import stream_input
from heatledger.streaming import alerts, summaries


def stream_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each device's latest reading by arrival order using a streaming aggregation."""
    return run_job_and_read(summaries.latest_readings, _readings(spark, data_dir))


STREAM_LATEST_PER_DEVICE_SQL = LATEST_PER_DEVICE_SQL


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily count and max temperature, handling overwrites and late data."""
    return run_job_and_read(summaries.daily_summary, flat_topic(data_dir).stream(spark))


STREAM_DAILY_SUMMARY_SQL = f"""WITH {FLAT}
SELECT device_id, {day_of("epoch_s")} AS reading_day, count(*) AS data_points,
       max(temperature) AS max_temperature
FROM winners GROUP BY ALL"""


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly aggregates after a ten-minute grace period, and count late messages."""
    return run_job_and_read(
        summaries.hourly_close, flat_topic(data_dir).stream(spark)
    ).drop("reading_day")


STREAM_HOURLY_CLOSE_SQL = f"""WITH {FLAT},
checked AS (
    SELECT *, NOT late AND row_number() OVER (
                  PARTITION BY device_id, epoch_s, late {ORDER_BY_LATEST_ARRIVAL}) = 1 AS counts
    FROM (SELECT *, {floor_to_multiple("epoch_s", 3600)} AS hour_s,
                 epoch_us(arrived_at) >= (hour_s + 4200) * 1000000 AS late
          FROM accepted))
SELECT device_id, hour_s, count(*) FILTER (counts) AS data_points,
       max(temperature) FILTER (counts) AS max_temperature, count(*) FILTER (late) AS late_messages
FROM checked GROUP BY ALL"""


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures per location over one-hour windows sliding every 15 minutes."""
    return run_job_and_read(summaries.sliding_windows, _readings(spark, data_dir)).drop(
        "reading_day"
    )


STREAM_SLIDING_WINDOWS_SQL = f"""WITH {POINTS}
SELECT latitude, longitude, {floor_to_multiple("epoch_s", 900)} - 900 * back AS window_start_s,
       count(*) AS points, count(DISTINCT device_id) AS devices,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM points)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings into periods of continuous reporting."""
    return run_job_and_read(alerts.reporting_sessions, _readings(spark, data_dir))


STREAM_REPORTING_SESSIONS_SQL = f"""WITH {POINTS},
starts AS (
    SELECT *, if(epoch_s - lag(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) <= 1800,
                 NULL, epoch_s) AS opens
    FROM (SELECT DISTINCT device_id, epoch_s FROM dated))
SELECT device_id, start_s, max(epoch_s) AS end_s, count(*) AS data_points
FROM (SELECT *, max(opens) OVER (PARTITION BY device_id ORDER BY epoch_s) AS start_s FROM starts)
GROUP BY ALL"""


def stream_heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheating alerts per device, raised at 80 degrees and cleared below 75."""
    return run_job_and_read(alerts.heat_episodes, _readings(spark, data_dir))


STREAM_HEAT_EPISODES_SQL = f"""WITH {POINTS},
warm AS (
    SELECT *, min(epoch_s) FILTER (temperature < 75) OVER (
                  PARTITION BY device_id ORDER BY epoch_s DESC) AS cleared_s
    FROM points QUALIFY temperature >= 75),
burning AS (
    SELECT *, min(epoch_s) FILTER (temperature >= 80) OVER (
                  PARTITION BY device_id, cleared_s) AS start_s
    FROM warm QUALIFY epoch_s >= start_s)
SELECT device_id, start_s, cleared_s, count(*) AS points, max(temperature) AS peak_temperature
FROM burning GROUP BY ALL"""


def stream_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that set a new all-time high for their device, evaluated in arrival order."""
    return run_job_and_read(alerts.record_highs, _readings(spark, data_dir))


STREAM_RECORD_HIGHS_SQL = """
SELECT *, max(temperature) OVER (
              PARTITION BY device_id ORDER BY reading_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
FROM (SELECT DISTINCT reading_id, device_id, epoch_s, temperature FROM sensor_readings
      WHERE device_id IS NOT NULL AND temperature IS NOT NULL)
QUALIFY previous_record IS NULL OR temperature > previous_record"""


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's inactivity gaps of over six hours, and when reporting resumed."""
    return run_job_and_read(alerts.silent_devices, flat_topic(data_dir).stream(spark))


STREAM_SILENT_DEVICES_SQL = f"""WITH {FLAT}
SELECT device_id, arrived_at AS silent_since,
       lead(arrived_at) OVER (PARTITION BY device_id ORDER BY arrived_at) AS back_at
FROM (SELECT DISTINCT device_id, arrived_at FROM accepted)
QUALIFY epoch_us(coalesce(back_at, (SELECT max(arrived_at) FROM device_messages)))
        - epoch_us(silent_since) > 21600000000"""


def stream_match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each enveloped reading against the flat topic, comparing temperatures."""
    streams = flat_topic(data_dir).stream(spark), envelope_topic(data_dir).stream(spark)
    return run_job_and_read(summaries.match_topics, *streams).drop("reading_day")


STREAM_MATCH_TOPICS_SQL = f"""WITH {FLAT}, {ENVELOPED}
SELECT e.msg_partition, e.msg_offset, e.device_id, e.epoch_s, e.temperature,
       f.temperature AS flat_temperature,
       CASE WHEN f.temperature IS NULL THEN 'unmatched'
            WHEN f.temperature = e.temperature THEN 'same' ELSE 'different' END AS verdict
FROM opened e LEFT JOIN accepted f
    ON f.device_id = e.device_id AND f.epoch_s = e.epoch_s
   AND abs(epoch_us(f.arrived_at) - epoch_us(e.arrived_at)) <= 600000000
WHERE e.accepted
QUALIFY row_number() OVER (
    PARTITION BY e.msg_partition, e.msg_offset
    ORDER BY f.arrived_at DESC, f.msg_partition DESC, f.msg_offset DESC) = 1"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "sensor_readings")
