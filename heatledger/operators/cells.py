"""Cell-level store operations: conversion between rows and cells, version history and bulk loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heatledger.functions.sql_text import named_columns
from heatledger.operators.skew import find_consecutive_runs, semi_join, with_slices
from heatledger.schemas import COLUMN_TO_CELL
from heatledger.sources.tables import write_table
from heatledger.sources.workspace import materialize

CELL = ("row_key", "col_family", "qualifier")

# Approximate number of keys sampled to choose the split keys. The resulting error in a range's size
# is about 0.3% of all keys.
BORDER_SAMPLE = 20_000


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot the latest version of each mapped cell into text rows. Unmapped cells are ignored."""
    cell_filters = {
        column: f"(col_family = '{family}' AND qualifier = '{qualifier}')"
        for column, (family, qualifier) in COLUMN_TO_CELL.items()
    }
    latest = {
        column: f"max_by(cell_value, if({condition}, written_at, NULL))"
        for column, condition in cell_filters.items()
    }
    return (
        cells.filter(" OR ".join(cell_filters.values()))
        .groupBy("row_key")
        .agg(*named_columns(**latest))
    )


def cells_from_rows(stored_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null cell, repeating non-cell columns such as the row key."""
    cell_structs = ", ".join(
        f"struct('{family}' AS col_family, '{qualifier}' AS qualifier, {column} AS cell_value)"
        for column, (family, qualifier) in COLUMN_TO_CELL.items()
    )
    passthrough_columns = [
        name for name in stored_rows.columns if name not in COLUMN_TO_CELL
    ]
    unpivoted = stored_rows.selectExpr(
        *passthrough_columns, f"inline(array({cell_structs}))"
    )
    return unpivoted.filter("cell_value IS NOT NULL")


def cell_history(cells: DataFrame) -> DataFrame:
    """Return the validity interval of each value, for cells whose value has changed."""
    changed_cells = (
        cells.groupBy(*CELL)
        .agg(*named_columns(changed="min(cell_value) != max(cell_value)"))
        .filter("changed")
        .select(*CELL)
    )
    versions = semi_join(cells, changed_cells).distinct()
    sliced = with_slices(versions, CELL, ["written_at"])
    return find_consecutive_runs(
        sliced, CELL, "slice", "written_at", "cell_value"
    ).selectExpr(
        *CELL,
        "run_start AS valid_from",
        "next_start AS valid_to",
        "cell_value",
        "run_rows AS writes",
    )


def write_bulk_load(stored_rows: DataFrame, path: str, ranges: int = 5) -> DataFrame:
    """Write sorted cells partitioned by key range and column family, and return them as read back.

    Ranges have roughly equal key counts. The number of tasks writing a range scales with its size,
    and its files cover non-overlapping key intervals. Rows are unpivoted after the shuffle.
    """
    rows = stored_rows.filter(f"coalesce({', '.join(COLUMN_TO_CELL)}) IS NOT NULL")
    boundary_flags = [
        (col("row_key") >= key).cast("int") for key in _compute_split_keys(rows, ranges)
    ]
    partitioned = rows.repartitionByRange("row_key")
    cells = cells_from_rows(
        partitioned.withColumn("key_range", sum(boundary_flags, lit(0)))
    )
    partition_columns = ("key_range", "col_family")
    sorted_cells = cells.sortWithinPartitions(
        *partition_columns, "row_key", "qualifier"
    )
    return write_table(sorted_cells, path, *partition_columns).select(
        *CELL, "cell_value", "key_range"
    )


def _compute_split_keys(rows: DataFrame, ranges: int) -> list[str]:
    """Return the start key of each range after the first. Python's sort matches UTF-8 byte order."""
    all_keys = materialize(rows.select("row_key"), "row-keys")
    sampled_keys = all_keys.sample(
        BORDER_SAMPLE / max(BORDER_SAMPLE, all_keys.count()), seed=0
    )
    keys = sorted(sampled_keys.toArrow()["row_key"].to_pylist())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
