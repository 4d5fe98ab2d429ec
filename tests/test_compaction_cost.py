"""Test that compaction shuffles rows once and keeps task size bounded."""

import re
from datetime import date

from heatledger.operators import skew
from heatledger.sources.keyed_table import KeyedTable, Layout
from tests.support import assert_same_rows, get_physical_plan, count_action_input_rows

LAYOUT = Layout(
    "id bigint, version int, day date", key=["id"], version=["version"], day="day"
)


def test_compaction_shuffles_once_and_keeps_latest_rows(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    day_expr = "date_add(DATE '2020-03-20', int(id % 20)) AS day"
    for version, ids_df in [(2, spark.range(300)), (1, spark.range(200, 400))]:
        table.upsert(ids_df.selectExpr("id", f"{version} AS version", day_expr))
    original_write, plans = table._write_months, []

    def capture_plan_and_write(df, base_commit):
        plans.append(get_physical_plan(df))
        original_write(df, base_commit)

    monkeypatch.setattr(table, "_write_months", capture_plan_and_write)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    table.compact()
    assert len(re.findall(r"\) Exchange", plans[0])) == 1
    assert len(table.read().inputFiles()) in (4, 5)
    assert sorted(p.month for p in table.commit.partitions) == ["2020_03", "2020_04"]
    assert_same_rows(table.read().drop("day"), [(i, 1 + (i < 300)) for i in range(400)])


def test_load_records_day_ranges_without_rescanning_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    days = [
        None,
        date(1970, 1, 2),
        date(1970, 1, 2),
        date(1970, 1, 9),
        date(1970, 2, 1),
    ]
    df = spark.createDataFrame(
        [(i, None, day) for i, day in enumerate(days)], LAYOUT.columns
    )
    assert count_action_input_rows(spark, lambda: table.load(df)) == 0
    assert {p.month: p.days for p in table.commit.partitions} == {
        "none": [[65535, 65535]],
        "1970_01": [[1, 1], [8, 8]],
        "1970_02": [[31, 31]],
    }
    assert_same_rows(table.read(), df)


def test_compacting_empty_table_creates_no_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), Layout(LAYOUT.columns, key=["id"], day="day")
    )
    df = spark.createDataFrame([(None, 1, date(2020, 4, 4))], LAYOUT.columns)
    table.load(df.filter("version = 0"))
    table.upsert(df.limit(0))
    table.compact()
    assert table.commit.folders == []
    table.upsert(df)
    table.upsert(df.limit(0), delete=df)
    table.compact()
    assert table.commit.folders == [] and table.read().count() == 0


def test_compaction_deduplicates_and_orders_rows_with_one_sort(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    day_by_key = {None: date(2020, 4, 2), 1: date(2020, 4, 2), 2: date(2020, 4, 1)}
    for version in (2, None, 2, 1):
        rows = [(key, version, day) for key, day in day_by_key.items()]
        table.upsert(spark.createDataFrame(rows, LAYOUT.columns))
    table.compact()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription().partition("Initial Plan")[0]
    assert "WriteFiles" in plan and plan.count("Sort [") == 1
    assert table.read().collect() == [(key, 2, day_by_key[key]) for key in (2, None, 1)]
