"""Helpers for loading query inputs from a data directory and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.points import fixes, points
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import load_text_store
from heatledger.sources.tables import input_path, read_input
from heatledger.sources.topics import FolderTopic
from heatledger.sources.workspace import work_folder


def flat_topic(data_dir: str) -> FolderTopic:
    """Return the topic containing flat messages."""
    return FolderTopic(input_path(data_dir, "device_messages"))


def envelope_topic(data_dir: str) -> FolderTopic:
    """Return the topic containing enveloped messages."""
    return FolderTopic(input_path(data_dir, "envelope_messages"))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read temperatures, deduplicated to the latest record per device and second."""
    return points(read_input(spark, data_dir, "sensor_readings"))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read precise positions, deduplicated to the latest record per device and second."""
    return fixes(envelope_topic(data_dir).read(spark))


def copy_of_store(spark: SparkSession, data_dir: str, purpose: str) -> KeyedTable:
    """Copy the ``stored_rows`` input into a new text store that jobs can modify."""
    path = f"{work_folder(spark, purpose)}/store"
    return load_text_store(read_input(spark, data_dir, "stored_rows"), path)


def run_job_to_table(
    job: Callable[..., StreamingQuery], *streams: DataFrame, **options
) -> KeyedTable:
    """Run a streaming job over all available input and return the new table it writes."""
    spark = streams[0].sparkSession
    work_dir = work_folder(spark, job.__name__)
    job(
        *streams, f"{work_dir}/table", f"{work_dir}/checkpoint", None, **options
    ).awaitTermination()
    return KeyedTable.open(spark, f"{work_dir}/table")


def run_job_and_read(
    job: Callable[..., StreamingQuery], *streams: DataFrame
) -> DataFrame:
    """Run a streaming job with :func:`run_job_to_table` and read its output table."""
    return run_job_to_table(job, *streams).read()
