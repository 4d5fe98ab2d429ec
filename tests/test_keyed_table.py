"""Test that keyed tables preserve key-value semantics across compactions and failed writes."""

import random
from datetime import date

import pyarrow as pa
import pytest

from heatledger.functions.ranges import MAX_RANGES, compute_covering_ranges
from heatledger.sources import keyed_table
from heatledger.sources.commits import ConcurrentWriteError
from heatledger.sources.files import Folder
from heatledger.sources.keyed_table import KeyedTable, Layout
from tests.support import assert_same_rows, get_physical_plan, corrupt_files

SCHEMA = "id string, version int, text string, day date"
VERSIONED_LAYOUT = Layout(SCHEMA, key=["id"], version=["version"], day="day")
UNVERSIONED_LAYOUT = Layout(SCHEMA, key=["id"], day="day")
DAY_BY_ID = {
    "a": date(1, 1, 1),
    "b": date(2020, 4, 4),
    "c": None,
    "d": date(9999, 12, 31),
}


def dated(rows):
    return [(*row, DAY_BY_ID[row[0][0]]) for row in rows]


def make_df(spark, *rows):
    schema = pa.schema(
        {"id": "string", "version": "int32", "text": "string", "day": "date32"}
    )
    records = [dict(zip(schema.names, row)) for row in dated(rows)]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_upsert_keeps_highest_version_and_breaks_ties_by_last_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    assert table.is_new and table.read().collect() == []
    table.upsert(
        make_df(
            spark, ("a", 2, "new"), ("a", 1, "old"), ("b", 1, "x"), ("c", None, "x")
        )
    )
    assert_same_rows(
        table.read(), dated([("a", 2, "new"), ("b", 1, "x"), ("c", None, "x")])
    )
    table.upsert(
        make_df(spark, ("a", 1, "replay"), ("b", 1, None), ("c", 0, "y"), ("d", 0, "z"))
    )
    expected = [("a", 2, "new"), ("b", 1, None), ("c", 0, "y"), ("d", 0, "z")]
    assert_same_rows(KeyedTable.open(spark, str(tmp_path)).read(), dated(expected))


def test_random_writes_and_compactions_match_dict_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "APPENDS_PER_FOLD", 3)
    rng = random.Random(3)
    table = KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
    keys = [f"{prefix}{i}" for prefix in DAY_BY_ID for i in range(3)]
    model = {key: (key, 0, "loaded") for key in keys}
    table.load(make_df(spark, *model.values()))
    initial_partitions = {
        partition.month: partition for partition in table.commit.partitions
    }
    for step in range(1, 8):
        *upserted_keys, deleted_key = rng.sample(keys[:9], 3)
        rows = [(key, step, None) for key in upserted_keys]
        table.upsert(make_df(spark, *rows), delete=make_df(spark, (deleted_key, 0, "")))
        model.update(zip(upserted_keys, rows))
        model.pop(deleted_key, None)
        assert_same_rows(table.read(), dated(model.values()))
    assert len(table.commit.appends) == 3

    table.compact()
    table.remove_superseded()
    assert_same_rows(table.read(), dated(model.values()))
    assert "Exchange" not in get_physical_plan(table.read())
    assert [p for p in table.commit.partitions if p in initial_partitions.values()] == [
        initial_partitions["9999_12"]
    ]
    assert len(list(tmp_path.glob("data/*/_month=*"))) == len(table.commit.partitions)


def test_replace_groups_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
    table.upsert(
        make_df(
            spark, ("b1", 1, "same"), ("b2", 1, "old"), ("b3", 1, "x"), ("c", 1, "x")
        )
    )
    new_rows = [("b1", 1, "same"), ("b2", 1, None), ("b4", 1, "added")]
    table.replace_groups(
        make_df(spark, *new_rows).select("day"), make_df(spark, *new_rows)
    )
    assert_same_rows(table.read(), dated([*new_rows, ("c", 1, "x")]))
    written_df = spark.read.parquet(f"{tmp_path}/data/{table.commit.appends[-1]}")
    assert_same_rows(
        written_df.select("id", "_deleted"),
        [("b2", False), ("b3", True), ("b4", False)],
    )


@pytest.mark.parametrize("step", ["write_text", "publish_text"])
def test_write_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch, step
):
    def simulate_crash(*_):
        raise RuntimeError("crash made up for the test")

    table = KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    table.upsert(make_df(spark, ("b", 1, "kept")))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, step, simulate_crash)
        table.upsert(make_df(spark, ("b", 9, "half")))
    (orphan_path,) = tmp_path.glob("data/_write=0000000002*")
    assert_same_rows(table.read(), dated([("b", 1, "kept")]))
    assert table.superseded() == []

    table.upsert(make_df(spark, ("b", 2, "retried")))
    assert_same_rows(table.read(), dated([("b", 2, "retried")]))
    assert str(orphan_path) in table.superseded()


def test_replace_months_preserves_reader_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
    table.load(make_df(spark, ("a", 1, "x"), ("b1", 1, "y"), ("b2", 1, "y")))
    snapshot_df = table.read()
    table.replace_months(
        table.commit, ["2020_04"], lambda df: df.filter("id = 'b2'"), step=7
    )
    table.upsert(make_df(spark, ("c", 1, "z")))
    assert table.commit.notes == {"step": 7}
    assert_same_rows(table.read().select("id"), [("a",), ("b2",), ("c",)])
    assert_same_rows(snapshot_df.select("id"), [("a",), ("b1",), ("b2",)])


@pytest.mark.parametrize("overtaken", ["before it starts", "just before its rename"])
def test_stale_writer_cannot_overwrite_concurrent_commit(
    spark, tmp_path, monkeypatch, overtaken
):
    table = KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
    table.upsert(make_df(spark, ("a", 1, "x")))
    stale_commit = table.commit
    original_write_text = Folder.write_text

    def run_concurrent_upsert():
        KeyedTable.open(spark, str(tmp_path)).upsert(make_df(spark, ("b", 1, "y")))

    def write_and_inject_conflict(*args):
        original_write_text(*args)
        monkeypatch.undo()
        run_concurrent_upsert()
        assert table.read().count() == 2

    if overtaken == "before it starts":
        run_concurrent_upsert()
    else:
        monkeypatch.setattr(Folder, "write_text", write_and_inject_conflict)
    with pytest.raises(ConcurrentWriteError):
        table.replace_months(stale_commit, change=lambda df: df.filter("false"))
    assert_same_rows(table.read().select("id"), [("a",), ("b",)])


def test_remove_superseded_only_deletes_paths_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT).upsert(
        make_df(spark, ("a", 1, "x"))
    )
    previous_run_paths = sorted(str(path) for path in tmp_path.glob("*/[_0]*"))
    monkeypatch.setattr(keyed_table, "_written_here", set())

    table = KeyedTable.open(spark, str(tmp_path))
    table.upsert(make_df(spark, ("b", 1, "y")))
    table.compact()
    assert len(table.superseded()) == 4
    table.remove_superseded()
    assert table.superseded() == previous_run_paths
    assert_same_rows(table.read().select("id"), [("a",), ("b",)])


def test_read_day_and_lookup_prune_month_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    table.load(make_df(spark, ("a", 1, ""), ("b1", 1, ""), ("b2", 1, "")))
    table.upsert(make_df(spark, ("b1", 2, "")))
    corrupt_files(tmp_path.glob("data/*/_month=0001_01/*.parquet"))
    assert table.read_day(DAY_BY_ID["b"]).count() == 2
    matched_df = table.lookup(make_df(spark, ("b1", 0, "")).select("id", "day"))
    assert_same_rows(matched_df, dated([("b1", 2, "")]))


def test_ranges_cover_all_values_and_exclude_largest_gaps():
    assert compute_covering_ranges([]) == [] and compute_covering_ranges(
        [7, 3, 4, 4]
    ) == [(3, 4), (7, 7)]
    values = [n * n for n in range(100)]
    ranges = compute_covering_ranges(values)
    assert len(ranges) == MAX_RANGES and ranges[0] == (0, values[-MAX_RANGES])


def test_layout_mismatch_and_missing_table_raise_errors(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
    with pytest.raises(ValueError, match="another layout"):
        KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, str(tmp_path / "absent"))


def test_directory_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(ValueError, match="holds no keyed table"):
        KeyedTable(spark, str(tmp_path), UNVERSIONED_LAYOUT)
