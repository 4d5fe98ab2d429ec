"""Geospatial queries on device locations, movement and neighbours."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import neighbours, positions
from heatledger.plans.inputs import read_fixes, read_points
from heatledger.plans.shared_sql import ENVELOPED, POINTS, floor_to_multiple


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature statistics per 0.1-degree grid cell."""
    return positions.temperature_map(read_fixes(spark, data_dir))


TEMPERATURE_MAP_SQL = f"""WITH {ENVELOPED}
SELECT floor(latitude::DECIMAL(30, 15) * 10)::INT AS lat_cell,
       floor(longitude::DECIMAL(30, 15) * 10)::INT AS lon_cell, reading_day,
       count(*) AS fixes, count(DISTINCT device_id) AS devices,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM fixes GROUP BY ALL"""


def distance_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled and maximum speed per device and day."""
    return positions.distance_travelled(read_fixes(spark, data_dir))


DISTANCE_TRAVELLED_SQL = f"""WITH {ENVELOPED},
legs AS (
    SELECT device_id, reading_day, epoch_s - lag(epoch_s) OVER along AS seconds,
           pow(sin((y - lag(y) OVER along) / 2), 2)
               + cos(y) * cos(lag(y) OVER along) * pow(sin((x - lag(x) OVER along) / 2), 2) AS h,
           2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) AS km
    FROM (SELECT *, radians(latitude) AS y, radians(longitude) AS x FROM fixes)
    WINDOW along AS (PARTITION BY device_id ORDER BY epoch_s))
SELECT device_id, reading_day, count(*) AS fixes, coalesce(sum(km), 0) AS distance_km,
       max(km * 3600 / seconds) AS max_speed_kmh
FROM legs GROUP BY ALL"""


def readings_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each data point to its device's latest precise position in the preceding hour."""
    return positions.with_latest_position(
        read_points(spark, data_dir), read_fixes(spark, data_dir)
    )


READINGS_WITH_POSITION_SQL = f"""WITH {POINTS}, {ENVELOPED}
SELECT p.device_id, p.epoch_s, p.temperature, f.epoch_s AS fix_epoch_s, f.latitude, f.longitude
FROM points p
LEFT JOIN fixes f ON f.device_id = p.device_id AND f.epoch_s BETWEEN p.epoch_s - 3600 AND p.epoch_s
QUALIFY row_number() OVER (PARTITION BY p.device_id, p.epoch_s ORDER BY f.epoch_s DESC) = 1"""


def device_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of devices linked directly or transitively by shared locations."""
    return positions.find_site_groups(read_fixes(spark, data_dir))


DEVICE_SITE_GROUPS_SQL = f"""WITH RECURSIVE {ENVELOPED},
visits AS (
    SELECT DISTINCT device_id,
           [floor(latitude::DECIMAL(30, 15) * 100), floor(longitude::DECIMAL(30, 15) * 100)] AS cell
    FROM fixes),
links AS (
    SELECT DISTINCT a.device_id AS a, b.device_id AS b FROM visits a JOIN visits b USING (cell)),
reached AS (
    SELECT device_id, device_id AS origin FROM visits
    UNION SELECT b, origin FROM reached JOIN links ON a = device_id WHERE origin < b)
SELECT device_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT device_id, min(origin) AS group_id FROM reached GROUP BY device_id)"""


_HOURLY_HIGHS = f"""{POINTS},
homes AS (
    SELECT device_id, latitude, longitude FROM points
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY count(*) DESC, latitude, longitude) = 1),
highs AS (
    SELECT * FROM homes JOIN (
        SELECT device_id, {floor_to_multiple("epoch_s", 3600)} AS hour_s,
               CAST(max(temperature) AS BIGINT) AS high
        FROM points GROUP BY ALL) USING (device_id))"""


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's hourly maximum temperatures with the mean of its neighbours' maxima."""
    return neighbours.neighbour_deviation(read_points(spark, data_dir))


NEIGHBOUR_DEVIATION_SQL = f"""WITH {_HOURLY_HIGHS},
compared AS (
    SELECT a.*, avg(b.high) AS others FROM highs a JOIN highs b USING (latitude, longitude, hour_s)
    WHERE a.device_id != b.device_id GROUP BY ALL)
SELECT device_id, latitude, longitude, count(*) AS shared_hours,
       avg(high - others) AS mean_difference,
       if(min(high) < max(high) AND min(others) < max(others), corr(high, others), NULL)
           AS correlation
FROM compared GROUP BY 1, 2, 3 HAVING count(*) >= 12"""
