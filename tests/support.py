"""Test helpers for building small inputs, running SQL in DuckDB and comparing results."""

from __future__ import annotations

import math
import shutil
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.points import points
from heatledger.plans import all_queries
from tests.odd_tables import append_data_file, make_arrow_table

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


def make_input_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_reading_rows(
    series: dict[str, list[tuple]], coords: tuple | None = (1, 2)
) -> list[tuple]:
    """Build time-ordered sensor_readings rows from each device's (epoch_s, temperature) pairs."""
    rows = [
        (device_id, t, coords, s)
        for device_id, pairs in series.items()
        for s, t in pairs
    ]
    return [
        (i - 10**9, *row) for i, row in enumerate(sorted(rows, key=lambda row: row[-1]))
    ]


def make_points_df(
    spark: SparkSession, series: dict[str, list[tuple]], coords: tuple | None = (1, 2)
) -> DataFrame:
    """Build a points DataFrame from each device's (epoch_s, temperature) pairs."""
    return points(
        make_input_df(spark, "sensor_readings", make_reading_rows(series, coords))
    )


def write_readings_data_dir(
    data_dir: Path, series: dict[str, list[tuple]], base_dir: str | None = None
) -> str:
    """Write the series to data_dir as sensor_readings, first copying the readings from base_dir if given."""
    if base_dir:
        shutil.copytree(
            f"{base_dir}/sensor_readings.parquet", data_dir / "sensor_readings.parquet"
        )
    append_data_file(data_dir, "sensor_readings", make_reading_rows(series))
    return str(data_dir)


def collect_device_series(points_df: DataFrame) -> dict[str, list[tuple]]:
    """Collect each device's (epoch_s, temperature) pairs in time order."""
    series = {}
    for device_id, *pair in sorted(
        to_sorted_tuples(points_df.select("device_id", "epoch_s", "temperature"))
    ):
        series.setdefault(device_id, []).append(tuple(pair))
    return series


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid content so that any job that reads them fails."""
    assert [path.write_text("spoiled on purpose") for path in files]


def count_stream_input_rows(spark: SparkSession, query: StreamingQuery) -> int:
    """Wait for a streaming query to terminate and return the number of rows its tasks read."""
    query.awaitTermination()
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, query.runId))


def count_action_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read."""
    job_group = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_group))


def get_stage_metrics(spark: SparkSession, job_group: str) -> list:
    """Return Spark's metrics for each stage in a job group. A streaming query's job group is its run ID."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a result to a list of tuples, sorted by their non-float values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, result), key=_non_float_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates. Check column names if expected is an Arrow table."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _rows_are_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _non_float_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if type(value) is not float]


def _rows_are_close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual, expected)
    )
