"""Reconcile readings between the flat and enveloped topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heatledger.functions.times import MICROS
from heatledger.operators.decode import (
    decode_enveloped,
    decode_readings,
    extract_payload,
)
from heatledger.operators.skew import semi_join, with_preceding_max, with_slices
from heatledger.schemas import DEVICE_SECOND, POSITION

# Wide enough for both 64-bit integer degrees and 15 decimal places.
COMMON_COORDINATE_TYPE = "decimal(34, 15)"


def decode_both_formats(
    flat_messages: DataFrame, envelope_messages: DataFrame
) -> DataFrame:
    """Decode and union both topics, batch or streaming, adding an ``is_enveloped`` flag."""

    def align_schema(decoded: DataFrame, is_enveloped: bool) -> DataFrame:
        coordinates = {
            name: col(name).cast(COMMON_COORDINATE_TYPE)
            for name in ("latitude", "longitude")
        }
        return decoded.withColumns({**coordinates, "is_enveloped": lit(is_enveloped)})

    flat_readings = align_schema(decode_readings(extract_payload(flat_messages)), False)
    return flat_readings.unionByName(
        align_schema(decode_enveloped(extract_payload(envelope_messages)), True)
    )


def match_formats(readings: DataFrame, tolerance_s: int = 600) -> DataFrame:
    """Compare each enveloped reading's temperature with that of its matching flat reading.

    ``readings`` has one row per accepted message of either format. The match is the latest flat
    message for the same device and second that arrived within ``tolerance_s``, before or after. A
    device with a stuck clock can send any number of messages for one second, so a pairwise join
    could explode. An as-of lookup is used instead: each enveloped message is sorted at the end of
    its tolerance window and takes the last preceding flat message.
    """
    tolerance_micros = tolerance_s * MICROS
    enveloped_keys = readings.filter("is_enveloped").select(*DEVICE_SECOND).distinct()
    events = semi_join(readings, enveloped_keys).selectExpr(
        *DEVICE_SECOND,
        *POSITION,
        "temperature",
        "is_enveloped",
        f"unix_micros(arrived_at) + if(is_enveloped, {tolerance_micros}, 0) AS due",
    )
    order_cols = ["due", "is_enveloped", *POSITION]
    flat_struct = (
        "if(is_enveloped, NULL, struct(due, msg_partition, msg_offset, temperature))"
    )
    sliced = with_slices(events, DEVICE_SECOND, order_cols)
    return (
        with_preceding_max(sliced, DEVICE_SECOND, order_cols, flat_struct, "twin")
        .filter("is_enveloped")
        .selectExpr(
            *POSITION,
            *DEVICE_SECOND,
            "temperature",
            f"if(due - twin.due <= {2 * tolerance_micros}, twin.temperature, NULL) AS flat_temperature",
            """CASE WHEN flat_temperature IS NULL THEN 'unmatched'
                WHEN flat_temperature = temperature THEN 'same' ELSE 'different' END AS verdict""",
        )
    )
