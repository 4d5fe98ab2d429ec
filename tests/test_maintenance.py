"""Tests that store maintenance jobs are idempotent and can resume after a failure."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from heatledger.operators import analyst, cells, maintenance
from heatledger.operators.decode import (
    filter_accepted,
    decode_readings,
    extract_payload,
)
from heatledger.plans import store as store_plans
from heatledger.schemas import COLUMN_TO_CELL
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import (
    load_text_store,
    open_quarantine,
    quarantine_rejected,
)
from heatledger.sources.tables import read_input
from heatledger.streaming.ingest import ingest_and_report
from tests.odd_tables import LONG_MAX, append_data_file, make_flat_message
from tests.support import QUERIES, assert_same_rows, make_input_df, to_sorted_tuples

CUTOFF_DATE = date(2020, 3, 27)


def stored(spark, *rows):
    """Build a ``stored_rows`` DataFrame for device ``a`` from (key, temperature, time text)."""
    return make_input_df(
        spark,
        "stored_rows",
        [(k, None, "a", t, None, None, time) for k, t, time in rows],
    )


def messages(spark, *payloads, start=0):
    rows = [
        (i, 0, "flat", None, payload, i, 1) for i, payload in enumerate(payloads, start)
    ]
    return make_input_df(spark, "device_messages", rows)


def test_upsert_is_idempotent(spark, tmp_path):
    store = load_text_store(
        stored(spark, ("a_0", "1", None), ("a_00", "2", None)), f"{tmp_path}/s"
    )
    valid_rows = [
        (1, "a", 7, (1, 2), 0),
        (2, "a", None, (None, 2), None),
        (3, "b", 5, (1, 2), 9),
    ]
    invalid_rows = [
        (4, None, 1, (1, 2), 0),
        (5, "a", 1, None, 0),
        (6, "a", 1, (1, 2), LONG_MAX),
    ]
    batch_df = make_input_df(spark, "sensor_readings", valid_rows + invalid_rows * 2)

    first_df = maintenance.upsert_readings(batch_df, store)
    assert_same_rows(
        first_df.select("row_key", "temperature", "latitude", "outcome"),
        [
            ("a_0", "0", "null", "replaced"),
            ("a_00", "2", None, "kept"),
            ("b_9", "5", "1", "inserted"),
        ],
    )
    second_df = maintenance.upsert_readings(batch_df, store)
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert Counter(row.outcome for row in second_df.collect()) == {
        "replaced": 2,
        "kept": 1,
    }
    rejected_df = KeyedTable.open(spark, f"{tmp_path}/s_rejected_readings").read()
    assert_same_rows(
        rejected_df.select("reading_id", "reason"),
        [(4, "no_device"), (5, "no_location"), (6, "bad_time")],
    )


def test_row_keys_and_text_rows_match_upsert_output(spark, tmp_path):
    valid_rows = [(1, "a", None, (1, None), 7), (2, "b", 3, (1, 2), None)]
    invalid_rows = [
        (3, None, 1, (1, 2), 0),
        (4, "a", 1, None, 0),
        (5, "a", 1, (1, 2), LONG_MAX),
    ]
    append_data_file(tmp_path, "sensor_readings", valid_rows + invalid_rows)
    append_data_file(tmp_path, "stored_rows", [])
    keys_df = QUERIES["with_row_key"](spark, tmp_path).select("reading_id", "row_key")
    assert_same_rows(keys_df, [(1, "a_7"), (2, "b_0"), (3, None), (4, None), (5, None)])
    text_df = QUERIES["to_text_rows"](spark, tmp_path).drop("reading_id")
    assert_same_rows(
        text_df.select("temperature", "longitude"), [("0", "null"), ("3", "2")]
    )
    assert_same_rows(
        text_df, QUERIES["upsert_readings"](spark, tmp_path).drop("outcome")
    )


def test_correction_is_overwritten_by_newer_message_but_not_by_replay(spark, tmp_path):
    def ingest_reading(temperature, offset):
        batch_df = messages(
            spark, make_flat_message("a", temperature, (1, 2), 5), start=offset
        )
        return (
            ingest_and_report(batch_df, str(tmp_path / "s"), CUTOFF_DATE)
            .first()
            .max_temperature
        )

    assert ingest_reading(999, offset=0) == 999
    correction_df = make_input_df(spark, "sensor_readings", [(1, "a", 20, (1, 2), 5)])
    maintenance.upsert_readings(
        correction_df, KeyedTable.open(spark, str(tmp_path / "s"))
    )
    assert ingest_reading(999, offset=0) == 20
    assert ingest_reading(21, offset=1) == 21


def test_backfill_inserts_only_missing_rows(spark, tmp_path):
    store = load_text_store(stored(spark, ("a_1", "old", None)), str(tmp_path))
    messages_df = messages(
        spark, *(make_flat_message("a", 5, (1, 2), epoch_s) for epoch_s in (1, 2))
    )
    for expected_keys in (["a_2"], []):
        rows = maintenance.backfill(
            decode_readings(extract_payload(messages_df)), store
        ).collect()
        assert [row.row_key for row in rows] == expected_keys
        assert_same_rows(
            store.read()[["row_key", "temperature"]], [("a_1", "old"), ("a_2", "5")]
        )


def test_time_text_migration_is_idempotent(spark, odd_dir):
    original_df = read_input(spark, odd_dir, "stored_rows")
    first_df = maintenance.migrate_time_text(original_df).select(original_df.columns)
    second_df = maintenance.migrate_time_text(first_df)
    assert_same_rows(
        second_df.drop("offset_minutes"), first_df.selectExpr("*", "false")
    )
    assert_same_rows(first_df.drop("time_text"), original_df.drop("time_text"))


def test_expiry_summarizes_rows_exactly_once_across_retries(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/s"
    expired_time = "2020-03-26T23:59:59.000"
    rows = [
        ("a_1", "9", expired_time),
        ("a_2", "85", expired_time),
        ("a_3", "1", "2020-03-27"),
        ("a_4", "2", None),
    ]
    store = load_text_store(stored(spark, *rows), path)

    def run_expiry():
        return to_sorted_tuples(
            maintenance.expire_rows(store, CUTOFF_DATE).drop("device_id", "reading_day")
        )

    def simulate_crash(*_, **__):
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(KeyedTable, "replace_months", simulate_crash)
        run_expiry()
    load_text_store(stored(spark, ("a_5", "x", expired_time)), path)
    assert run_expiry() == [(3, 9, 85)]
    assert run_expiry() == [(3, 9, 85)]
    load_text_store(stored(spark, ("a_6", "-1", expired_time)), path)
    assert run_expiry() == [(4, -1, 85)]
    assert_same_rows(
        store.read().select("row_key", "temperature", "time_text"), rows[2:]
    )


def test_expiry_preserves_query_results_even_after_replay(spark, odd_dir, tmp_path):
    store = load_text_store(read_input(spark, odd_dir, "stored_rows"), f"{tmp_path}/s")
    messages_df = read_input(spark, odd_dir, "device_messages")
    day = date(2020, 4, 4)
    ingest_and_report(messages_df, store.path, day, "expiring")

    def run_queries():
        results = [
            to_sorted_tuples(analyst.run_analyst_query(store, query, day))
            for query in analyst.QUESTIONS
        ]
        return [*results, to_sorted_tuples(spark.table("expiring_daily"))]

    expected = run_queries()
    initial_count = store.read().count()
    maintenance.expire_rows(store, date(2020, 4, 5))
    assert (
        spark.table("expiring").count() < initial_count / 2
        and run_queries() == expected
    )

    assert (
        maintenance.backfill(
            decode_readings(extract_payload(messages_df)), store
        ).count()
        == 0
    )
    ingest_and_report(messages_df, store.path, day)
    maintenance.expire_rows(store, date(2020, 4, 5))
    assert run_queries() == expected


def test_expiry_shrinks_store_without_rewriting_other_partitions(
    spark, data_root, tmp_path
):
    def get_size_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    store = load_text_store(
        read_input(spark, data_root / "sf0.01", "stored_rows"), f"{tmp_path}/s"
    )
    load_text_store(
        stored(spark, ("a_1600000000", "5", "2020-09-13T12:26:40.000")), store.path
    )
    store.compact()
    initial_size = get_size_bytes()
    retained_files = list(tmp_path.glob("s/data/*/_month=2020_09/*.parquet"))
    maintenance.expire_rows(store, CUTOFF_DATE)
    assert get_size_bytes() < 0.8 * initial_size
    assert (
        retained_files
        and list(tmp_path.glob("s/data/*/_month=2020_09/*.parquet")) == retained_files
    )


def test_rebuild_archives_displaced_rows_and_is_idempotent(spark, tmp_path):
    payloads = [
        make_flat_message("a", t, (1, 2), epoch_s)
        for t, epoch_s in [(5, 1), (6, 1), (7, 9)]
    ]
    rows = [
        ("a_1", payloads[0]),
        ("a_2", payloads[1]),
        ("a_3", payloads[2]),
        ("a_9", None),
        ("b", "{"),
    ]
    export_df = make_input_df(
        spark, "stored_rows", [(*row, "a", "0", None, None, None) for row in rows]
    )
    store = load_text_store(export_df, f"{tmp_path}/s")
    first_df = maintenance.rebuild_from_raw(store)
    assert_same_rows(
        first_df.select("row_key", "temperature", "old_key", "outcome"),
        [
            ("a_1", "5", "a_1", "repaired"),
            ("a_9", "7", "a_3", "moved"),
            ("b", "0", "b", "unreadable"),
        ],
    )
    second_df = maintenance.rebuild_from_raw(store)
    assert_same_rows(
        second_df.drop("old_key", "outcome"), first_df.drop("old_key", "outcome")
    )
    displaced_df = KeyedTable.open(spark, f"{tmp_path}/s_displaced").read()
    assert_same_rows(
        displaced_df, to_sorted_tuples(export_df.filter("row_key IN ('a_2', 'a_9')"))
    )


def test_replay_removes_recovered_messages_from_quarantine(spark, tmp_path):
    flat_payload = make_flat_message("a", 5, (1, 2), 1)
    envelopes = [
        f'{{"data":{make_flat_message("a", t, ("1.5", None), s)}}}'
        for t, s in [(6, 1), (7, 2)]
    ]
    decoded_df = decode_readings(
        extract_payload(messages(spark, flat_payload, *envelopes, '{"data":{}}'))
    )
    quarantine = open_quarantine(spark, f"{tmp_path}/s")
    for _ in range(2):
        quarantine_rejected(decoded_df, quarantine)
    assert quarantine.read().count() == 3
    for _ in range(2):
        recovered_df = maintenance.replay_quarantine(
            quarantine, filter_accepted(decoded_df), f"{tmp_path}/r"
        )
        assert_same_rows(
            recovered_df[["temperature", "already_ingested"]], [(6, True), (7, False)]
        )
        assert_same_rows(
            quarantine.read()[["msg_offset", "reason"]], [(3, "no_device")]
        )


@pytest.mark.parametrize("sample_size", [cells.BORDER_SAMPLE, 1500])
def test_bulk_load_is_complete_balanced_and_sorted(
    spark, odd_dir, tmp_path, monkeypatch, sample_size
):
    monkeypatch.setattr(cells, "BORDER_SAMPLE", sample_size)
    monkeypatch.setattr(store_plans, "work_folder", lambda *_: str(tmp_path / "load"))
    skewed_rows = [
        (f"a_{epoch_s}", None, "a", "", None, None, None) for epoch_s in range(4000)
    ]
    edge_case_rows = to_sorted_tuples(read_input(spark, odd_dir, "stored_rows"))
    append_data_file(tmp_path, "stored_rows", edge_case_rows + skewed_rows)
    stored_df = read_input(spark, tmp_path, "stored_rows")
    written_cells = store_plans.bulk_load_cells(spark, tmp_path).collect()

    expected = [
        (row.row_key, *cell, row[column])
        for row in stored_df.collect()
        for column, cell in COLUMN_TO_CELL.items()
        if row[column] is not None
    ]
    assert_same_rows([cell[:4] for cell in written_cells], expected)

    assignments = sorted(
        {(cell.row_key.encode(), cell.key_range) for cell in written_cells}
    )
    ranges = [key_range for _, key_range in assignments]
    assert len(dict(assignments)) == len(assignments) and ranges == sorted(ranges)
    assert all(
        abs(ranges.count(i) - len(ranges) / 5) <= 0.05 * len(ranges) + 1
        for i in range(5)
    )

    files = list(tmp_path.glob("load/key_range=*/col_family=*/*.parquet"))
    assert files
    for path in files:
        sort_keys = [
            (c["row_key"], c["qualifier"])
            for c in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
