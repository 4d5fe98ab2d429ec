"""Tests for timestamp formats, text rows and analyst queries on manually verified cases."""

from datetime import date

import pytest

from heatledger.operators import analyst, rows
from heatledger.sources import catalog
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import TEXT_STORE, load_text_store, read_text_store
from heatledger.sources.tables import read_input
from heatledger.streaming.ingest import ingest_and_report
from tests.odd_tables import (
    APRIL_4_EPOCH_SECONDS,
    FIRST_SECOND,
    LAST_SECOND,
    LONG_MAX,
    make_flat_message,
)
from tests.support import assert_same_rows, make_input_df, settings, corrupt_files

DAY = date(2020, 4, 4)


@pytest.mark.parametrize(
    ("second", "zone", "clock", "offset"),
    [
        (1509793231, "UTC", "2017-11-04T11:00:31", "Z"),
        (1603585800, "Europe/Berlin", "2020-10-25T02:30:00", "+02:00"),
        (1603589400, "Europe/Berlin", "2020-10-25T02:30:00", "+01:00"),
        (1509793231, "Europe/London", "2017-11-04T11:00:31", "Z"),
        (0, "America/St_Johns", "1969-12-31T20:30:00", "-03:30"),
        # This wall-clock time falls in a DST gap in the session time zone.
        (1583634600, "UTC", "2020-03-08T02:30:00", "Z"),
        (FIRST_SECOND, "UTC", "0001-01-01T00:00:00", "Z"),
        (LAST_SECOND, "UTC", "9999-12-31T23:59:59", "Z"),
    ],
)
def test_timestamp_formats(spark, second, zone, clock, offset):
    reading_df = spark.sql(f"SELECT {second}L AS epoch_s")
    assert rows.with_local_time(reading_df, zone).first().time_text == f"{clock}.000"
    assert rows.with_offset_time(reading_df, zone).first().time_text == clock + offset
    assert rows.with_day(reading_df, zone).first().reading_day == date.fromisoformat(
        clock[:10]
    )


def test_out_of_range_timestamps_are_null(spark):
    readings_df = spark.sql(
        f"SELECT explode(array({LONG_MAX}, -{LONG_MAX} - 1, NULL)) AS epoch_s"
    )
    zoned_df = rows.explode_time_zones(
        rows.with_day(rows.with_offset_time(readings_df)), ["Asia/Tokyo"]
    )
    assert_same_rows(zoned_df.drop("epoch_s", "zone_name"), [(None,) * 5] * 3)


def test_ingest_handles_overwrites_late_data_and_day_boundaries(spark, tmp_path):
    readings = [
        ("a", 9, APRIL_4_EPOCH_SECONDS),
        ("a", 99, APRIL_4_EPOCH_SECONDS + 36_000),
        ("a", 85, APRIL_4_EPOCH_SECONDS + 36_000),
        ("b", -5, APRIL_4_EPOCH_SECONDS + 86_399),
        ("b", 40, APRIL_4_EPOCH_SECONDS + 86_400),
        ("a", 12, APRIL_4_EPOCH_SECONDS - 86_400),
        ("c", 7, APRIL_4_EPOCH_SECONDS + 86_400),
    ]
    messages = [
        (
            offset,
            0,
            "flat",
            None,
            make_flat_message(device, temperature, (1, 2), epoch_s),
            0,
            1,
        )
        for offset, (device, temperature, epoch_s) in enumerate(readings)
    ]
    store_path = str(tmp_path / "store")
    expected = [("a", 3, 85, 85), ("b", 2, 40, -5), ("c", 1, 7, None)]
    for batch in (messages, messages[:2]):
        report_df = ingest_and_report(
            make_input_df(spark, "device_messages", batch), store_path, DAY
        )
        assert_same_rows(report_df, expected)
    typed_df = rows.from_text_rows(read_text_store(spark, store_path))
    assert_same_rows(
        analyst.max_temperature_on_day(typed_df, DAY), [("a", 85), ("b", -5)]
    )


@pytest.mark.parametrize("question", sorted(set(analyst.QUESTIONS) - {"device_report"}))
def test_dataframe_and_sql_queries_return_same_results(spark, odd_dir, question):
    stored_df = catalog.register_readings(
        read_input(spark, odd_dir, "stored_rows"), "my_store"
    )
    day_args = [DAY] if question.endswith("on_day") else []
    result_df = getattr(analyst, question)(rows.from_text_rows(stored_df), *day_args)
    assert_same_rows(result_df, analyst.ask(spark, question, "my_store", *day_args))


def test_single_day_query_requires_day_argument(spark):
    with pytest.raises(ValueError, match="needs a day"):
        analyst.ask(spark, "max_temperature_on_day", "my_store")


def test_register_cells_is_idempotent(spark, odd_dir):
    cells_df = read_input(spark, odd_dir, "stored_cells")
    first_df = catalog.register_cells(cells_df, "twice")
    catalog.register_cells(cells_df, "twice")
    assert_same_rows(spark.sql("SELECT * FROM twice"), first_df)


def test_sql_written_for_cell_names_runs_unchanged(spark):
    stored_rows = [
        (f"a_{i}", None, "a", temperature, None, None, time_text)
        for i, (temperature, time_text) in enumerate(
            [
                ("9", "2020-04-04T01:00:00.000"),
                ("85", "2020-04-04T23:59:59.000"),
                ("n/a", "soon"),
            ]
        )
    ]
    statement = """SELECT deviceid, from_timestamp(time, 'yyyy-MM') AS month,
        min(CAST(temperature AS INT)) FROM wide GROUP BY deviceid, month"""
    with settings(
        spark, {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    ):
        catalog.register_with_cell_names(
            make_input_df(spark, "stored_rows", stored_rows), "wide"
        )
        assert_same_rows(spark.sql(statement), [("a", "2020-04", 9), ("a", None, None)])


def test_registered_table_reflects_writes_and_compactions_from_other_sessions(
    spark, tmp_path
):
    path = f"{tmp_path}/odd `name`"
    catalog.register_table(KeyedTable(spark, path, TEXT_STORE), "followed")
    assert spark.table("followed").count() == 0
    writer_session = spark.newSession()

    def ingest_reading(offset, temperature, epoch_s):
        payload = make_flat_message("a", temperature, (1, 2), epoch_s)
        messages_df = make_input_df(
            writer_session, "device_messages", [(offset, 0, "t", None, payload, 0, 1)]
        )
        ingest_and_report(messages_df, path, DAY)

    def get_count_and_max():
        return spark.sql("SELECT count(*), max(int(temperature)) FROM followed").first()

    ingest_reading(0, 99, APRIL_4_EPOCH_SECONDS)
    ingest_reading(1, 5, 0)
    assert get_count_and_max() == (2, 99)
    store = KeyedTable.open(writer_session, path)
    store.compact()
    assert get_count_and_max() == (2, 99)
    store.remove_superseded()
    ingest_reading(2, 20, APRIL_4_EPOCH_SECONDS)
    assert get_count_and_max() == (2, 20)


def test_single_day_query_prunes_month_partitions(spark, tmp_path):
    timestamps = {
        "1": APRIL_4_EPOCH_SECONDS,
        "2": APRIL_4_EPOCH_SECONDS + 1,
        "3": APRIL_4_EPOCH_SECONDS - 10**7,
        "4": APRIL_4_EPOCH_SECONDS + 10**7,
    }
    days = {"1": DAY, "2": DAY, "3": DAY, "4": "2020-07-28"}
    export_rows = [
        (f"{d}_{s}", None, d, d, None, None, f"{days[d]}T00")
        for d, s in timestamps.items()
    ]
    store = load_text_store(
        make_input_df(spark, "stored_rows", export_rows), str(tmp_path)
    )
    updated_row = (*export_rows[1][:6], "2020-04-05T00")
    new_row = ("5_0", None, "5", "5", *export_rows[0][4:])
    for row in (updated_row, new_row):
        load_text_store(make_input_df(spark, "stored_rows", [row]), store.path)
    corrupt_files(tmp_path.glob("data/*/_month=2020_07/*.parquet"))
    result_df = analyst.run_analyst_query(store, "max_temperature_on_day", DAY)
    assert_same_rows(result_df, [("1", 1), ("3", 3), ("5", 5)])


def test_batch_spanning_many_days_writes_one_file(spark, tmp_path):
    payloads = [
        make_flat_message("a", 1, (1, 2), APRIL_4_EPOCH_SECONDS + day * 86_400)
        for day in range(1000)
    ]
    messages = [
        (offset, 0, "t", None, payload, 0, 1) for offset, payload in enumerate(payloads)
    ]
    messages_df = make_input_df(spark, "device_messages", messages)
    assert (
        ingest_and_report(messages_df, f"{tmp_path}/s", DAY).first().data_points == 1000
    )
    assert len(KeyedTable.open(spark, f"{tmp_path}/s").read().inputFiles()) == 1
