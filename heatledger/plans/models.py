"""Queries that train and apply models on the readings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import clusters, forecast, outages
from heatledger.operators.anomalies import compute_anomaly_scores
from heatledger.operators.cycles import fit_daily_cycles
from heatledger.operators.points import filter_plausible, points
from heatledger.plans.inputs import read_fixes, read_points
from heatledger.sources.tables import read_input, write_table
from heatledger.sources.workspace import work_folder

TRAIN_BEFORE = datetime(2020, 4, 6, tzinfo=timezone.utc)


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each device's daily temperature cycle, and write the models to a table."""
    models = fit_daily_cycles(filter_plausible(read_points(spark, data_dir)))
    return write_table(models, work_folder(spark, "daily-cycles"))


def forecast_hourly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each device's next-hour maximum temperature with a model trained on earlier days."""
    history = filter_plausible(read_points(spark, data_dir))
    return forecast.forecast_hourly_max(history, int(TRAIN_BEFORE.timestamp()))


def cluster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by temperature profile."""
    return clusters.cluster_devices(read_points(spark, data_dir))


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each device's days by anomalies in temperature, reporting frequency and movement."""
    return compute_anomaly_scores(
        read_points(spark, data_dir), read_fixes(spark, data_dir)
    )


def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hourly temperatures during outages from each device's history and its neighbours."""
    points_with_id = points(
        read_input(spark, data_dir, "sensor_readings"), keep=["reading_id"]
    )
    return outages.estimate_missing_hours(filter_plausible(points_with_id))
