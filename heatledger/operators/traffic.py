"""Topic traffic metrics: partition load, arrival delay and retry detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.numbers import floor_div
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import MICROS, to_epoch_seconds
from heatledger.operators.decode import (
    filter_accepted,
    decode_readings,
    extract_payload,
)
from heatledger.operators.ranks import (
    DEVICE_KEY,
    histogram,
    percentile,
    with_ranks_in_bands,
)
from heatledger.operators.rows import with_arrival_day
from heatledger.operators.skew import with_preceding_max, with_slices
from heatledger.schemas import ARRIVAL_ORDER, POSITION

RETRY_WINDOW_S = 60


def partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's daily load, top key and count of key/device ID mismatches."""
    partition_day = ["msg_partition", "arrival_day"]
    deduplicated = (
        with_arrival_day(decode_readings(messages, "msg_value"))
        .selectExpr(
            *POSITION,
            "arrival_day",
            "msg_key",
            "coalesce(octet_length(msg_value), 0) AS bytes",
            "msg_key != device_id AS is_wrong",
        )
        .groupBy(*POSITION, "arrival_day", "msg_key", "bytes", "is_wrong")
        .agg(*named_columns(deliveries="count(*)"))
    )
    key_stats = deduplicated.groupBy(*partition_day, "msg_key").agg(
        *named_columns(
            messages="count(*)",
            redelivered="sum(deliveries - 1)",
            payload_bytes="sum(bytes)",
            wrong_key="count_if(is_wrong)",
        )
    )
    top_key_expr = (
        "min(if(msg_key IS NULL, NULL, struct(-messages AS negated, msg_key)))"
    )
    return key_stats.groupBy(*partition_day).agg(
        *named_columns(
            messages="sum(messages)",
            redelivered="sum(redelivered)",
            payload_bytes="sum(payload_bytes)",
            keyless="sum(if(msg_key IS NULL, messages, 0))",
            wrong_key="sum(wrong_key)",
            top_key=f"{top_key_expr}.msg_key",
            top_key_messages=f"coalesce(-{top_key_expr}.negated, 0)",
        )
    )


def arrival_delay(messages: DataFrame) -> DataFrame:
    """Return arrival delay statistics and the out-of-order message count for each device."""
    arrivals = (
        filter_accepted(decode_readings(extract_payload(messages)))
        .filter("epoch_s != 0")
        .select(*DEVICE_KEY, *ARRIVAL_ORDER, "epoch_s")
        .distinct()
    )
    sliced = with_slices(arrivals, DEVICE_KEY, ARRIVAL_ORDER)
    out_of_order_counts = (
        with_preceding_max(sliced, DEVICE_KEY, ARRIVAL_ORDER, "epoch_s", "newest_s")
        .groupBy(*DEVICE_KEY)
        .agg(*named_columns(out_of_order="count_if(epoch_s < newest_s)"))
    )
    delays = sliced.selectExpr(
        *DEVICE_KEY, f"{to_epoch_seconds('arrived_at')} - epoch_s AS delay_s"
    )
    return (
        with_ranks_in_bands(histogram(delays, "delay_s"), "delay_s")
        .groupBy(*DEVICE_KEY)
        .agg(
            *named_columns(
                messages="sum(times)",
                min_delay_s="min(delay_s)",
                median_delay_s=percentile("delay_s", 50),
                p95_delay_s=percentile("delay_s", 95),
                max_delay_s="max(delay_s)",
            )
        )
        .join(out_of_order_counts, DEVICE_KEY)
    )


def with_retry_slot(messages: DataFrame) -> DataFrame:
    """Add the payload's SHA-256 ``digest`` and ``slot``, the retry window it arrived in."""
    slot = floor_div("unix_micros(arrived_at)", RETRY_WINDOW_S * MICROS)
    return messages.selectExpr(
        "*", "unhex(sha2(msg_value, 256)) AS digest", f"{slot} AS slot"
    )


def get_first_attempt_positions(slotted_messages: DataFrame) -> DataFrame:
    """Return the partition and offset of each non-null payload not seen in the preceding minute.

    Within a slot, every occurrence of a payload after the first is a retry. The first is also a
    retry if the previous slot's last occurrence is within the retry window. Each message also emits
    its arrival time into the next slot, so one aggregation covers both cases. Partial aggregation
    reduces a heavily repeated payload to one row per minute before the shuffle.
    """
    current_slot_row = f"slot, struct({', '.join(ARRIVAL_ORDER)}), NULL"
    next_slot_row = "slot + 1, NULL, arrived_at"
    gap_us = "unix_micros(first.arrived_at) - unix_micros(before_at)"
    return (
        slotted_messages.filter("digest IS NOT NULL")
        .selectExpr(
            "digest",
            f"stack(2, {current_slot_row}, {next_slot_row}) AS (slot, first, before_at)",
        )
        .groupBy("digest", "slot")
        .agg(*named_columns(first="min(first)", before_at="max(before_at)"))
        .filter(
            f"first IS NOT NULL AND (before_at IS NULL OR {gap_us} > {RETRY_WINDOW_S * MICROS})"
        )
        .select("first.msg_partition", "first.msg_offset")
    )
