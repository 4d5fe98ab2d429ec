"""Tests that queries on a registered table deduplicate only month partitions with appended rows."""

from datetime import date

import pytest

from heatledger.sources.catalog import register_table
from heatledger.sources.keyed_table import KeyedTable, Layout
from tests.support import assert_same_rows, count_action_input_rows

SCHEMA = "device_id string, temperature int, reading_day date"
PARTITIONED_LAYOUT = Layout(SCHEMA, key=["device_id"], day="reading_day")
UNPARTITIONED_LAYOUT = Layout(SCHEMA, key=["device_id", "reading_day"])


def test_partitions_without_appended_rows_are_scanned_once(spark, tmp_path):
    def make_readings_df(num_devices: int, day: str):
        columns = (
            "string(id) AS device_id",
            "20 AS temperature",
            f"DATE '{day}' AS reading_day",
        )
        return spark.range(num_devices).selectExpr(*columns)

    def run_query():
        return spark.sql("SELECT max(temperature) FROM pruned").collect()

    table = KeyedTable(spark, str(tmp_path), PARTITIONED_LAYOUT)
    table.load(
        make_readings_df(1000, "2020-03-04").union(make_readings_df(10, "2020-04-04"))
    )
    register_table(table, "pruned")
    assert 1000 < count_action_input_rows(spark, run_query) < 1100
    # Appended rows are scanned twice: once for their dates and once for their values.
    table.upsert(make_readings_df(200, "2020-04-04"))
    assert 1000 < count_action_input_rows(spark, run_query) < 1100 + 2 * 200


@pytest.mark.parametrize("layout", [PARTITIONED_LAYOUT, UNPARTITIONED_LAYOUT])
def test_upsert_handles_null_keys_and_boundary_dates_without_data_loss(
    spark, tmp_path, layout
):
    days = [None, date(1, 1, 1), date(1970, 1, 1), date(9999, 12, 31), date(1970, 1, 2)]

    def make_rows(temperature: int, reading_days: list):
        return [
            (device, temperature, day) for device in ("a", None) for day in reading_days
        ]

    table = KeyedTable(spark, str(tmp_path), layout)
    table.load(spark.createDataFrame(make_rows(9, days), SCHEMA))
    register_table(table, "odd_days")
    table.upsert(spark.createDataFrame(2 * make_rows(1, days[:2]), SCHEMA))
    assert_same_rows(
        spark.table("odd_days"), make_rows(1, days[:2]) + make_rows(9, days[2:])
    )
    table.compact()
    table.upsert(spark.createDataFrame(make_rows(1, days[2:4]), SCHEMA))
    assert_same_rows(
        spark.table("odd_days"), make_rows(1, days[:4]) + make_rows(9, days[4:])
    )
