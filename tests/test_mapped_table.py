"""Tests for writing tables with a declarative column-to-cell mapping."""

import json
from dataclasses import asdict, replace

import pytest

from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.mapped_table import (
    CellMapping,
    MappingError,
    TableMapping,
    write_mapped,
)
from tests.support import assert_same_rows

CELL = CellMapping("degrees", "data", "temperature", "bigint")
MAPPING = TableMapping(
    "name", (CELL, CellMapping("degrees", "raw", "as text", "string"))
)


@pytest.fixture
def rows(spark):
    return spark.sql(
        """VALUES (1, 'a', 30), (2, 'a', NULL), (3, '', 1), (3, '', 1), (4, NULL, 2), (5, 'A', 7)
        AS t(arrival, name, degrees)"""
    )


def test_write_mapped_is_idempotent(spark, rows, tmp_path):
    for _ in range(2):
        table_df = write_mapped(rows, MAPPING, f"{tmp_path}/t", ["arrival"])
        cells_df = table_df.select("row_key", "data.temperature", "raw.`as text`")
        assert_same_rows(cells_df, [("a", None, None), ("A", 7, "7")])
        missing_key_df = KeyedTable.open(spark, f"{tmp_path}/t_keyless").read()
        assert_same_rows(missing_key_df, [(3, "", 1), (4, None, 2)])


@pytest.mark.parametrize(
    ("mapping", "complaint"),
    [
        (
            TableMapping("name", [CELL, replace(CELL, source="arrival")]),
            "declared twice",
        ),
        (TableMapping("name", [replace(CELL, source="value")]), "unknown column value"),
        (TableMapping("id", [CELL]), "unknown column id"),
        (
            TableMapping("name", [replace(CELL, source="name")]),
            "string and does not fit bigint",
        ),
        (TableMapping("name", [replace(CELL, type="number")]), "does not fit number"),
        (
            TableMapping("name", [replace(CELL, family="row_key")]),
            "no name for a family",
        ),
        (TableMapping("name", []), "no cell"),
    ],
)
def test_invalid_mapping_is_rejected_before_writing(rows, tmp_path, mapping, complaint):
    with pytest.raises(MappingError, match=complaint):
        write_mapped(rows, mapping, f"{tmp_path}/t", ["arrival"])
    assert list(tmp_path.iterdir()) == []


def test_mapping_round_trips_through_json():
    assert TableMapping.from_json(json.dumps(asdict(MAPPING))) == MAPPING


@pytest.mark.parametrize(
    "text",
    [
        '{"row_key":"a","row_key":"b","cells":[]}',
        '{"row_key":"a","cells":[{}]}',
        "[]",
        "{",
    ],
)
def test_invalid_json_raises_mapping_error(text):
    with pytest.raises(MappingError):
        TableMapping.from_json(text)
