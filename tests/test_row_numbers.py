"""Tests that row numbering bounds task size for hot keys and does not re-sort on reuse."""

from heatledger.operators import skew
from tests.support import assert_same_rows, get_physical_plan, settings


def test_row_numbers_are_consecutive_across_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    df = spark.range(0, 1000, 1, 3).selectExpr("int(id >= 950) AS key", "-id AS moment")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        numbered_df = skew.with_row_numbers(df, ["key"], ["moment"], "place")
    assert sum("/slices-" in path for path in numbered_df.inputFiles()) == 10
    assert "Sort" not in get_physical_plan(numbered_df)
    expected = [(0, -i, 949 - i) if i < 950 else (1, -i, 999 - i) for i in range(1000)]
    assert_same_rows(numbered_df, expected)


def test_empty_input_returns_no_rows(spark):
    df = spark.range(0).selectExpr("id AS key", "id AS moment")
    assert skew.with_row_numbers(df, ["key"], ["moment"], "place").count() == 0
