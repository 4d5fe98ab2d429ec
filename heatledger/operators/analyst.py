"""Predefined analyst queries, available as DataFrame functions and as SQL.

The DataFrame functions take typed rows, either from the typed store or converted from the text
store with :func:`~heatledger.operators.rows.from_text_rows`. The SQL queries run on a registered
table or view of text rows, and :func:`run_analyst_query` runs on a persisted table of any layout.
Each query is a single two-phase (partial and final) aggregation, so hot devices do not cause skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.numbers import parse_cell_integer
from heatledger.functions.sql_text import alias_expressions, named_columns
from heatledger.functions.times import parse_date_prefix
from heatledger.operators.rows import filter_day
from heatledger.sources.catalog import summary_columns
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import expired_summaries

_DEGREES = parse_cell_integer("temperature", "INT")

QUESTIONS = {
    "max_temperature_per_device": f"""
        SELECT device_id, max({_DEGREES}) AS max_temperature
        FROM IDENTIFIER(:store) GROUP BY device_id""",
    "count_per_device": """
        SELECT device_id, count(*) AS data_points
        FROM IDENTIFIER(:store) GROUP BY device_id""",
    "daily_max_temperature": f"""
        SELECT device_id, {parse_date_prefix("time_text")} AS reading_day,
               max({_DEGREES}) AS max_temperature
        FROM IDENTIFIER(:store) GROUP BY ALL""",
    "max_temperature_on_day": f"""
        SELECT device_id, max({_DEGREES}) AS max_temperature
        FROM IDENTIFIER(:store) WHERE startswith(time_text, :day) GROUP BY device_id""",
    "device_report": f"""
        SELECT device_id, count(*) AS data_points, max({_DEGREES}) AS max_temperature,
               max(if(startswith(time_text, :day), {_DEGREES}, NULL)) AS max_on_day
        FROM IDENTIFIER(:store) GROUP BY device_id""",
}


def ask(
    spark: SparkSession, question: str, store: str, day: date | None = None
) -> DataFrame:
    """Run a query from :data:`QUESTIONS` on the text store registered as ``store``."""
    sql = QUESTIONS[question]
    if ":day" in sql and day is None:
        raise ValueError(f"{question} needs a day")
    return spark.sql(sql, {"store": store, "day": day and day.isoformat()})


def run_analyst_query(
    table: KeyedTable, question: str, day: date | None = None
) -> DataFrame:
    """Run a query from :data:`QUESTIONS` on a table's live rows and its expired-row summaries."""
    if ":day" in QUESTIONS[question] and day is None:
        raise ValueError(f"{question} needs a day")
    day_filter = day if question == "max_temperature_on_day" else None
    rows = table.read_day(day_filter) if day_filter else table.read()
    metrics_df = rows.selectExpr(*alias_expressions(summary_columns(table)))
    if (expired_df := expired_summaries(table, day_filter)) is not None:
        metrics_df = metrics_df.unionByName(expired_df.select(metrics_df.columns))

    data_points, max_temp, max_on_day = named_columns(
        data_points="sum(data_points)",
        max_temperature="max(max_temperature)",
        max_on_day=f"max(if(string(reading_day) = '{day}', max_temperature, NULL))",
    )
    aggregates = {
        "count_per_device": [data_points],
        "device_report": [data_points, max_temp, max_on_day],
    }
    group_keys = (
        ["device_id", "reading_day"]
        if question == "daily_max_temperature"
        else ["device_id"]
    )
    return metrics_df.groupBy(*group_keys).agg(*aggregates.get(question, [max_temp]))


def max_temperature_per_device(rows: DataFrame) -> DataFrame:
    """Return the maximum stored temperature per device."""
    return rows.groupBy("device_id").agg(
        *named_columns(max_temperature="max(temperature)")
    )


def count_per_device(rows: DataFrame) -> DataFrame:
    """Count stored rows per device. Each row represents a distinct second, not a message."""
    return rows.groupBy("device_id").agg(*named_columns(data_points="count(*)"))


def daily_max_temperature(rows: DataFrame) -> DataFrame:
    """Return the maximum stored temperature per device and day."""
    return rows.groupBy("device_id", "reading_day").agg(
        *named_columns(max_temperature="max(temperature)")
    )


def max_temperature_on_day(rows: DataFrame, day: date) -> DataFrame:
    """Return the maximum stored temperature on ``day`` for each device that reported that day."""
    return max_temperature_per_device(filter_day(rows, day))
