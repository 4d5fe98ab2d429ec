"""Analyst queries that expose the store through SQL and convert it to typed columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.times import format_month_partition
from heatledger.operators import rows
from heatledger.operators.analyst import ask
from heatledger.plans.shared_sql import TYPED_ROWS
from heatledger.sources import catalog
from heatledger.sources.tables import read_input, write_table
from heatledger.sources.workspace import work_folder

REPORT_DAY = date(2020, 4, 4)
STORE_NAME = "stored_readings"


def register_readings(
    spark: SparkSession, data_dir: str, name: str = "cell_readings"
) -> DataFrame:
    """Register the cell store for SQL queries with one row per key, and return all rows."""
    return catalog.register_cells(read_input(spark, data_dir, "stored_cells"), name)


REGISTER_READINGS_SQL = """
SELECT * FROM (
    SELECT row_key,
           arg_max(cell_value, written_at) FILTER (cell = ['rawdata', 'rawValue']) AS raw_value,
           arg_max(cell_value, written_at) FILTER (cell = ['data', 'deviceId']) AS device_id,
           arg_max(cell_value, written_at) FILTER (cell = ['data', 'temperature']) AS temperature,
           arg_max(cell_value, written_at) FILTER (cell = ['data', 'latitude']) AS latitude,
           arg_max(cell_value, written_at) FILTER (cell = ['data', 'longitude']) AS longitude,
           arg_max(cell_value, written_at) FILTER (cell = ['data', 'time']) AS time_text
    FROM (SELECT *, [col_family, qualifier] AS cell FROM stored_cells) GROUP BY row_key)
WHERE coalesce(raw_value, device_id, temperature, latitude, longitude, time_text) IS NOT NULL"""


def max_temperature_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum stored temperature per device."""
    return _run_analyst_query(spark, data_dir, "max_temperature_per_device")


MAX_TEMPERATURE_PER_DEVICE_SQL = f"""WITH {TYPED_ROWS}
SELECT device_id, max(temperature) AS max_temperature FROM typed GROUP BY ALL"""


def count_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored data points per device."""
    return _run_analyst_query(spark, data_dir, "count_per_device")


COUNT_PER_DEVICE_SQL = (
    "SELECT device_id, count(*) AS data_points FROM stored_rows GROUP BY ALL"
)


def daily_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum stored temperature per device and day."""
    return _run_analyst_query(spark, data_dir, "daily_max_temperature")


DAILY_MAX_TEMPERATURE_SQL = f"""WITH {TYPED_ROWS}
SELECT device_id, reading_day, max(temperature) AS max_temperature FROM typed GROUP BY ALL"""


def max_temperature_on_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the maximum stored temperature per device on the given day."""
    return _run_analyst_query(spark, data_dir, "max_temperature_on_day", day)


MAX_TEMPERATURE_ON_DAY_SQL = f"""WITH {TYPED_ROWS}
SELECT device_id, max(temperature) AS max_temperature FROM typed
WHERE reading_day = DATE '{REPORT_DAY}' GROUP BY ALL"""


def filter_day(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the stored rows for the given day."""
    return rows.filter_day(read_input(spark, data_dir, "stored_rows"), day)


FILTER_DAY_SQL = f"SELECT * FROM stored_rows WHERE time_text LIKE '{REPORT_DAY}%'"


def from_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text store as a typed table partitioned by month, and read it back."""
    typed = rows.from_text_rows(read_input(spark, data_dir, "stored_rows"))
    with_month = typed.selectExpr(
        "*", f"{format_month_partition('reading_day')} AS month"
    )
    sorted_rows = with_month.hint("rebalance", "month").sortWithinPartitions(
        "month", "reading_day"
    )
    return write_table(sorted_rows, work_folder(spark, "typed-rows"), "month").drop(
        "month"
    )


FROM_TEXT_ROWS_SQL = f"WITH {TYPED_ROWS} SELECT * FROM typed"


def _run_analyst_query(
    spark: SparkSession, data_dir: str, query_name: str, day: date | None = None
) -> DataFrame:
    catalog.register_readings(read_input(spark, data_dir, "stored_rows"), STORE_NAME)
    return ask(spark, query_name, STORE_NAME, day)
