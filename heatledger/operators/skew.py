"""Joins and window operations that tolerate skew, such as one key holding a third of all rows.

A window partitioned by device would send all rows of a hot device to one task. Ordered operations
therefore run in two stages: within *blocks* of bounded size, then across a key's blocks using one
or two rows per block. A block column must be non-decreasing in the sort order, such as the day of
a one-row-per-second series; :func:`with_slices` creates one where no natural bound exists.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from heatledger.functions.numbers import floor_div
from heatledger.functions.sql_text import named_columns, quoted
from heatledger.functions.times import DAY_S
from heatledger.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
BITMAP_WORDS = 1_000_000

TASK_ROWS = 250_000
_LEAST_TASK_ROWS = 20_000
_MOST_TASKS = 2**16

EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UP_TO_THIS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(partition_cols: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build a SQL window clause."""
    return f"OVER (PARTITION BY {', '.join(partition_cols)} {order and f'ORDER BY {order}'} {frame})"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows that may have a hot key to a lookup with one row per key.

    Spark broadcasts the lookup if its runtime size is small. Otherwise AQE splits the skewed
    partitions, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. An extra join key, private to this join, guarantees both.
    """
    if any(dict(rows.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides to hash alike"
        )
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    left = rows.withColumn("_hash", key_hash)
    right = lookup.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def split_by_bitmap_filter(
    rows: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on all columns of ``lookup``.

    A bitmap of the lookup's hashes filters the rows at the scan, without shuffling them. The bitmap
    can always be broadcast, since it has at most ``BITMAP_WORDS`` rows of two integers.
    """
    key_hash = f"hash({', '.join(lookup.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, {key_hash} & 63)"
    bitmap = broadcast(
        lookup.groupBy(*named_columns(_word=word_index)).agg(
            *named_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    bit_is_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return rows.join(bitmap, bit_is_set, "semi"), rows.join(bitmap, bit_is_set, "anti")


def semi_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join rows to ``lookup`` on all of its columns.

    A bitmap prefilter drops most non-matching rows before any shuffle.
    """
    return join_skewed(
        split_by_bitmap_filter(rows, lookup)[0], lookup, lookup.columns, "semi"
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and choose a partition count that keeps partition sizes bounded."""
    return num_partitions_for_count(rows.sparkSession, rows.count())


def num_partitions_for_count(spark: SparkSession, count: int) -> int:
    """Choose a partition count for a known row count; see :func:`estimate_num_partitions`."""
    parallelism = min(count // _LEAST_TASK_ROWS, spark.sparkContext.defaultParallelism)
    return min(max(math.ceil(count / TASK_ROWS), parallelism, 1), _MOST_TASKS)


def repartition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order`` into partitions of bounded size.

    Grouping by a superset of these columns needs no further shuffle. The rows are counted and
    sampled first, so they should be cheap to read.
    """
    return rows.repartitionByRange(estimate_num_partitions(rows), *order)


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` into partitions of bounded size. Assumes few rows per key.

    Grouping by these keys needs no further shuffle. The rows are counted first.
    """
    return rows.repartition(estimate_num_partitions(rows), *map(quoted, keys))


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the block column ``slice``, which identifies range partitions of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep them consistent across uses.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("slice", spark_partition_id()), "slices")


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add zero-based row numbers per key in the given order, using per-slice offsets.

    Rows are numbered as their slices are materialized, so using the result needs no further sort.
    """
    ordered = repartition_by_range(rows, [*keys, *order]).sortWithinPartitions(
        *keys, *order
    )
    id_cols = {"slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sliced = materialize(ordered.withColumns(id_cols), "slices")
    slice_keys = [*keys, "slice"]
    slice_stats = sliced.groupBy(*slice_keys).agg(
        *named_columns(_size="count(*)", _first="min(_serial)")
    )
    offset_expr = (
        f"ifnull(sum(_size) {over(keys, 'slice', EARLIER_ROWS)}, 0) - _first AS _shift"
    )
    offsets = materialize(slice_stats.selectExpr(*slice_keys, offset_expr), "shifts")
    row_number_expr = f"_serial + _shift AS {name}"
    return sliced.join(broadcast_if_small(offsets), slice_keys).selectExpr(
        *rows.columns, row_number_expr
    )


def with_day_overlap(series: DataFrame, overlap_s: int | str) -> DataFrame:
    """Split a series into overlapping daily blocks, for a bounded lookback or lookahead.

    ``block`` is the day number. A row within ``overlap_s`` seconds of the next day (or the previous
    day, if negative) is duplicated into that day's block with ``is_own`` set to false.
    """
    source_block = floor_div("epoch_s", DAY_S)
    overlap_block = floor_div(f"epoch_s + {overlap_s}", DAY_S)
    exploded = series.selectExpr(
        "*", f"explode(sequence({source_block}, {overlap_block})) AS block"
    )
    return exploded.selectExpr("*", f"block = {source_block} AS is_own")


def with_preceding_max(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``, the maximum ``value`` of the key's preceding rows, to :func:`with_slices` output.

    Only a slice's last key can continue into later slices, and only its first key can continue from
    earlier ones. The broadcast carry-over therefore has at most one row per slice.
    """
    key_struct = f"struct({', '.join(keys)})"
    boundaries = sliced.groupBy("slice").agg(
        *named_columns(
            first=f"min({key_struct})",
            last=f"max(struct({key_struct} AS key, {value} AS value))",
        )
    )
    preceding_window = over(["key"], "slice, is_last", EARLIER_ROWS)
    unpivot_expr = "stack(2, false, first, NULL, true, last.key, last.value) AS (is_last, key, value)"
    carry_over = (
        boundaries.selectExpr("slice", unpivot_expr)
        .selectExpr(
            "key.*", "slice", "is_last", f"max(value) {preceding_window} AS _carried"
        )
        .filter("NOT is_last")
    )
    slice_keys = [*keys, "slice"]
    local_max = f"max({value}) {over(slice_keys, ', '.join(order), EARLIER_ROWS)}"
    return sliced.join(broadcast(carry_over), slice_keys, "left").selectExpr(
        *sliced.columns, f"greatest(_carried, {local_max}) AS {name}"
    )


def lane(block_col: str, is_boundary: str) -> str:
    """Build the secondary partition key for the cross-block merge stage.

    Only a block's first and last segments can continue in another block, so they share a null
    partition value within each key. All other segments stay partitioned by block.
    """
    return f"if({is_boundary}, NULL, {block_col})"


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: str,
    value: str,
    keep: str = "true",
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``value`` (gaps and islands).

    ``order`` must be unique within a key. Returns the keys, the value, ``run_start``, ``run_end``,
    ``run_rows`` and ``next_start``, which is null for a key's last run. Runs that fail the ``keep``
    predicate are filtered out as early as possible.
    """
    block_keys = [*keys, block_col]
    run_aggs = named_columns(
        run_start="min(run_start)",
        run_end="max(run_end)",
        run_rows="sum(run_rows)",
        next_start="max_by(next_start, run_start)",
    )
    partial_runs = (
        rows.selectExpr(
            *block_keys,
            value,
            f"{order} AS run_start",
            f"{order} AS run_end",
            "1 AS run_rows",
            f"lead({order}) {over(block_keys, order)} AS next_start",
            f"NOT {value} <=> lag({value}) {over(block_keys, order)} AS changed",
        )
        .selectExpr(
            "*",
            f"count_if(changed) {over(block_keys, 'run_start', UP_TO_THIS_ROW)} AS run",
        )
        .groupBy(*block_keys, "run", value)
        .agg(*run_aggs)
        .selectExpr("*", f"{lane(block_col, 'run <= 1 OR next_start IS NULL')} AS lane")
        .filter(f"lane IS NULL OR ({keep})")
    )
    merge_keys = [*keys, "lane"]
    merge_window = over(merge_keys, "run_start")
    return (
        partial_runs.selectExpr(
            *merge_keys,
            value,
            "run_start",
            "run_end",
            "run_rows",
            f"coalesce(next_start, lead(run_start) {merge_window}) AS next_start",
            f"{block_col} = lag({block_col}) {merge_window} OR NOT {value} <=> lag({value}) {merge_window} AS changed",
        )
        .selectExpr(
            "*",
            f"count_if(changed) {over(merge_keys, 'run_start', UP_TO_THIS_ROW)} AS run",
        )
        .groupBy(*merge_keys, "run", value)
        .agg(*run_aggs)
        .filter(keep)
        .drop("lane", "run")
    )
