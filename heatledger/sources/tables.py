"""Plain Parquet I/O for input tables and for write-once or append-only outputs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from heatledger import schemas
from heatledger.sources.files import Folder

BATCH_BYTES_PER_CORE = 64 * 2**20

INPUT_SCHEMAS = {
    "device_messages": schemas.MESSAGES,
    "envelope_messages": schemas.MESSAGES,
    "sensor_readings": schemas.READINGS,
    "stored_rows": schemas.TEXT_ROWS,
    "stored_cells": schemas.CELLS,
    "saved_offsets": schemas.SAVED_OFFSETS,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_files(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files regardless of age, splitting any backlog into bounded micro-batches."""
    if not Folder(spark, path).has():
        raise FileNotFoundError(f"nothing to stream at {path}")
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # Use a glob pattern so the path can be either a single file or a folder.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write a new Parquet table and read it back. Raise if the path already exists."""
    rows.write.partitionBy(*partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def appending(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer.

    Files are staged under a random attempt ID. With the default ID, the job commit would also
    publish any staged files that a killed job had left in the same folder.
    """
    attempt_id = uuid4().int % 2**31
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
