"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import sketches
from heatledger.operators.rows import from_text_rows
from heatledger.plans.inputs import read_points
from heatledger.sources.tables import read_input, write_table
from heatledger.sources.workspace import work_folder


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of daily sketches, then estimate daily and trailing-week active devices."""
    daily_sketches = sketches.daily_device_sketches(
        read_input(spark, data_dir, "sensor_readings")
    )
    return sketches.active_devices(
        write_table(daily_sketches, work_folder(spark, "device-sketches"))
    )


def approx_count_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's data point count from raw readings without building the store."""
    return sketches.approx_count_per_device(
        read_input(spark, data_dir, "sensor_readings")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each device's stored temperatures."""
    typed = from_text_rows(read_input(spark, data_dir, "stored_rows"))
    return sketches.approx_temperature_quantiles(typed)


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keys that account for at least 1% of the topic's messages."""
    return sketches.find_heavy_hitter_keys(
        read_input(spark, data_dir, "device_messages")
    )


def sample_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 50 data points per device."""
    return sketches.sample_per_device(read_points(spark, data_dir))
