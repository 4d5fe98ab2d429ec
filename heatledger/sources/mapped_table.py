"""Tables with column families, written through a declarative column mapping."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout

# Target cell type -> source column types that can be cast to it losslessly.
COMPATIBLE_TYPES = {
    "string": {"string", "tinyint", "smallint", "int", "bigint", "boolean", "date"},
    "int": {"tinyint", "smallint", "int"},
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "float", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp": {"timestamp"},
    "binary": {"binary", "string"},
}


class MappingError(ValueError):
    """Raised when a mapping is invalid or incompatible with the source schema."""


@dataclass(frozen=True)
class CellMapping:
    """Maps the column ``source`` to ``family:qualifier`` with the given SQL type."""

    source: str
    family: str
    qualifier: str
    type: str


@dataclass(frozen=True)
class TableMapping:
    """The row key column and cell mappings of a table."""

    row_key: str
    cells: Sequence[CellMapping]

    @classmethod
    def from_json(cls, text: str) -> TableMapping:
        """Parse ``{"row_key": ..., "cells": [{"source", "family", "qualifier", "type"}, ...]}``."""
        try:
            spec = json.loads(text, object_pairs_hook=_reject_duplicate_keys)
            return cls(
                spec["row_key"], tuple(CellMapping(**cell) for cell in spec["cells"])
            )
        except (KeyError, TypeError, json.JSONDecodeError) as error:
            raise MappingError(f"not a mapping: {error}") from error

    @property
    def families(self) -> dict[str, list[CellMapping]]:
        """Cell mappings grouped by column family, in declaration order."""
        family_names = dict.fromkeys(cell.family for cell in self.cells)
        return {
            name: [cell for cell in self.cells if cell.family == name]
            for name in family_names
        }

    def check(self, schema: StructType) -> None:
        """Validate the mapping, reporting all duplicates, unknown columns and type mismatches."""
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        targets = [f"{cell.family}:{cell.qualifier}" for cell in self.cells]
        errors = [
            f"{name} is declared twice"
            for name in _find_duplicate_names([*targets, *self.families])
        ]
        if "row_key" in map(str.lower, self.families):
            errors.append("row_key is no name for a family")
        if not self.cells:
            errors.append("no cell is declared")
        required_columns = [
            (self.row_key, "string"),
            *((cell.source, cell.type) for cell in self.cells),
        ]
        for source, target_type in required_columns:
            if source not in column_types:
                errors.append(f"unknown column {source}")
            elif column_types[source] not in COMPATIBLE_TYPES.get(target_type, ()):
                errors.append(
                    f"column {source} is {column_types[source]} and does not fit {target_type}"
                )
        if errors:
            raise MappingError("; ".join(errors))


class MappedTable:
    """A keyed table with one struct column per family. The highest ``version`` per key wins."""

    def __init__(
        self,
        path: str,
        mapping: TableMapping,
        source_rows: DataFrame,
        version: Sequence[str],
    ) -> None:
        """Validate the mapping against the source schema and create the table if needed."""
        mapping.check(source_rows.schema)
        self.mapping = mapping
        self.version = list(version)
        self.keyless = f"coalesce(CAST(`{mapping.row_key}` AS STRING), '') = ''"
        layout = Layout(
            _nullable_schema_ddl(self._mapped(source_rows)),
            key=["row_key"],
            version=self.version,
        )
        self.table = KeyedTable(source_rows.sparkSession, path, layout)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows, skipping those with a null or empty key."""
        self.table.upsert(self._mapped(rows.filter(f"NOT {self.keyless}")))

    def read(self) -> DataFrame:
        """Return the row key and column families, without the version columns."""
        return self.table.read().drop(*self.version)

    def _mapped(self, rows: DataFrame) -> DataFrame:
        family_structs = [
            struct(
                *(rows[c.source].cast(c.type).alias(c.qualifier) for c in cells)
            ).alias(family)
            for family, cells in self.mapping.families.items()
        ]
        row_key = rows[self.mapping.row_key].cast("string").alias("row_key")
        return rows.select(row_key, *family_structs, *self.version)


def write_mapped(
    rows: DataFrame, mapping: TableMapping, path: str, version: Sequence[str]
) -> DataFrame:
    """Upsert rows using a mapping and return the table's current contents.

    The ``version`` columns uniquely identify and order the rows. Rows with a null or empty key are
    quarantined in ``<path>_keyless``.
    """
    table = MappedTable(path, mapping, rows, version)
    quarantine_layout = Layout(_nullable_schema_ddl(rows), key=list(version))
    KeyedTable(
        rows.sparkSession, companion_path(path, "keyless"), quarantine_layout
    ).upsert(rows.filter(table.keyless))
    table.upsert(rows)
    return table.read()


def device_mapping(time_column: str, time_type: str) -> TableMapping:
    """Build a mapping keyed by device: raw message in ``rawdata``, parsed fields in ``data``."""
    return TableMapping(
        row_key="device_id",
        cells=(
            CellMapping("raw_value", "rawdata", "rawValue", "string"),
            CellMapping("device_id", "data", "deviceId", "string"),
            CellMapping("temperature", "data", "temperature", "int"),
            CellMapping("latitude", "data", "latitude", "bigint"),
            CellMapping("longitude", "data", "longitude", "bigint"),
            CellMapping(time_column, "data", "time", time_type),
        ),
    )


def _nullable_schema_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def _find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return duplicate names, ignoring case as Spark does for column names."""
    return [name for name, count in Counter(map(str.lower, names)).items() if count > 1]


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> dict[str, object]:
    duplicates = _find_duplicate_names(name for name, _ in members)
    if duplicates:
        raise MappingError(f"{', '.join(duplicates)} is declared twice")
    return dict(members)
