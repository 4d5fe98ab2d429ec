"""Topic offset tracking: committed offsets, offset gaps and reader lag."""

from __future__ import annotations

import math
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from heatledger.functions.ranges import any_of
from heatledger.functions.sql_text import named_columns
from heatledger.operators.skew import (
    EARLIER_ROWS,
    broadcast_if_small,
    join_skewed,
    lane,
    over,
)
from heatledger.schemas import POSITION

# Partitions are split into blocks of 2 ** BLOCK_BITS offsets to bound the messages per block.
BLOCK_BITS = 16

# Maximum partitions whose start offsets are pushed down to the scan; a join applies the rest.
PUSHED_PARTITIONS = 256

# The pushed filter runs on every row, so partitions share its predicates in up to this many bands.
PUSHED_BANDS = 8

# A lag report has one row per reader and partition, so the number of readers is capped.
MAX_READERS = 10_000


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``, one past its last message."""
    return messages.groupBy("msg_partition").agg(
        *named_columns(next_offset="max(msg_offset) + 1")
    )


def committed_offsets(saved_offsets: DataFrame, reader: str | None = None) -> DataFrame:
    """Return the ``next_offset`` of the latest committed batch per reader and partition."""
    committed = saved_offsets.filter("committed_at IS NOT NULL")
    if reader is not None:
        committed = committed.filter(col("reader") == reader)
    return committed.groupBy("reader", "msg_partition").agg(
        *named_columns(next_offset="max_by(next_offset, batch_id)")
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep batch or streaming messages at or above their partition's ``next_offset``.

    Partitions with similar offsets are grouped into bands. Predicate pushdown skips files and pages
    entirely below a band's minimum offset. The remaining rows are then filtered per partition.
    """
    start_offsets = offsets.select("msg_partition", "next_offset").dropna()
    pushed_offsets = dict(
        start_offsets.orderBy("msg_partition").limit(PUSHED_PARTITIONS).collect()
    )
    if not pushed_offsets:
        return messages
    bands = batched(
        sorted(pushed_offsets, key=pushed_offsets.get),
        math.ceil(len(pushed_offsets) / PUSHED_BANDS),
    )
    band_filters = [
        f"msg_offset >= {pushed_offsets[band[0]]}L AND msg_partition IN ({', '.join(map(str, band))})"
        for band in bands
    ]
    gaps = [(low, high) for low, high in pairwise(pushed_offsets) if high > low + 1]
    gap_filters = (
        [f"msg_partition > {gaps[0][0]}L AND msg_partition < {gaps[-1][1]}L"]
        if gaps
        else []
    )
    is_above_range = f"msg_partition > {max(pushed_offsets)}L"
    candidates = messages.filter(
        any_of(
            [
                f"msg_partition < {min(pushed_offsets)}L",
                *band_filters,
                *gap_filters,
                is_above_range,
            ]
        )
    )
    map_entries = ", ".join(f"{p}L, {start}L" for p, start in pushed_offsets.items())
    partition_start = f"try_element_at(map({map_entries}), msg_partition)"
    candidates = candidates.filter(
        f"msg_offset >= {partition_start} OR {partition_start} IS NULL"
    )
    return (
        join_skewed(
            candidates,
            broadcast_if_small(start_offsets.filter(is_above_range)),
            ["msg_partition"],
            "left",
        )
        .filter("next_offset IS NULL OR msg_offset >= next_offset")
        .select(messages.columns)
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages in each partition."""
    block_window = over(["msg_partition", "block"], "msg_offset")
    message_struct = "struct(msg_offset, arrived_at)"
    with_previous = _with_offset_block(messages).selectExpr(
        "*",
        f"lag({message_struct}) {block_window} AS lower",
        f"lag(msg_offset) {block_window} IS NULL OR lead(msg_offset) {block_window} IS NULL AS at_edge",
    )
    lane_window = over(["msg_partition", lane("block", "at_edge")], "msg_offset")
    return (
        with_previous.filter("at_edge OR msg_offset - 1 > lower.msg_offset")
        .selectExpr(
            *POSITION,
            "arrived_at",
            f"coalesce(lower, lag({message_struct}) {lane_window}) AS lower",
        )
        .filter("msg_offset - 1 > lower.msg_offset")
        .selectExpr(
            "msg_partition",
            "lower.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - lower.msg_offset AS missing",
            "lower.arrived_at AS before_at",
            "arrived_at AS after_at",
        )
    )


def reader_lag(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Compute the lag and number of lost offsets for each reader and partition.

    Totals for the messages after each block are computed once, and each committed offset is joined
    to the block containing it. Individual messages are compared only within that block. If a reader
    has no committed offset for a partition, the whole partition counts as unread.
    """
    readers = saved_offsets.select("reader").distinct().limit(MAX_READERS + 1).collect()
    if len(readers) > MAX_READERS:
        raise ValueError(
            f"more than {MAX_READERS} readers; report on some of them at a time"
        )
    reader_keys = ["reader", "msg_partition"]
    block_keys = ["msg_partition", "block"]
    positions = _with_offset_block(messages)
    block_stats = positions.groupBy(*block_keys).agg(
        *named_columns(
            messages="count(*)", oldest="min(arrived_at)", last_offset="max(msg_offset)"
        )
    )
    committed = committed_offsets(saved_offsets).selectExpr(
        "*", f"shiftright(next_offset, {BLOCK_BITS}) AS block"
    )
    unread_in_block = (
        positions.join(committed, block_keys)
        .filter("msg_offset >= next_offset")
        .groupBy(*reader_keys)
        .agg(*named_columns(near="count(*)", oldest_near="min(arrived_at)"))
    )
    later_blocks_window = over(["msg_partition"], "block DESC", EARLIER_ROWS)
    unread_after_block = block_stats.join(
        committed.select(*block_keys).distinct(), block_keys, "full"
    ).selectExpr(
        *block_keys,
        f"sum(messages) {later_blocks_window} AS far",
        f"min(oldest) {later_blocks_window} AS oldest_far",
    )
    backlog = committed.join(unread_after_block, block_keys).join(
        unread_in_block, reader_keys, "left"
    )
    partition_totals = (
        block_stats.groupBy("msg_partition")
        .agg(
            *named_columns(
                messages="sum(messages)",
                oldest="min(oldest)",
                last_offset="max(last_offset)",
            )
        )
        .withColumn(
            "reader", explode(lit([name for (name,) in readers]).cast("array<string>"))
        )
    )
    return partition_totals.join(backlog, reader_keys, "left").selectExpr(
        *reader_keys,
        "next_offset",
        "last_offset",
        "if(next_offset IS NULL, messages, ifnull(far, 0) + ifnull(near, 0)) AS unread",
        "if(next_offset IS NULL, oldest, least(oldest_far, oldest_near)) AS oldest_unread_at",
        "if(next_offset <= last_offset, last_offset - next_offset + 1 - unread, 0) AS lost",
    )


def _with_offset_block(messages: DataFrame) -> DataFrame:
    deduplicated = messages.select(*POSITION, "arrived_at").distinct()
    return deduplicated.selectExpr(
        "*", f"shiftright(msg_offset, {BLOCK_BITS}) AS block"
    )
