"""Audits of the store against the topic, its own raw messages and the device id format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import matches, named_columns
from heatledger.operators.decode import (
    filter_accepted,
    decode_readings,
    extract_payload,
)
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.rows import to_text_rows, with_row_key
from heatledger.operators.skew import join_skewed
from heatledger.schemas import ARRIVAL_ORDER

_UUID = " *+[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12} *+"
_DERIVED_COLUMNS = (
    "row_key",
    "device_id",
    "temperature",
    "latitude",
    "longitude",
    "time_text",
)


def reconcile(messages: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Count each device's row keys that match, differ, or exist only in the topic or the store."""
    keyed_readings = with_row_key(
        filter_accepted(decode_readings(extract_payload(messages)))
    )
    topic_values = last_write_wins(
        keyed_readings, ["row_key"], ARRIVAL_ORDER
    ).selectExpr("row_key", "device_id AS sent_id", "raw_value AS sent_value")
    stored_values = stored_rows.selectExpr(
        "row_key", "device_id", "raw_value", "true AS is_stored"
    )
    return (
        topic_values.join(stored_values, "row_key", "full")
        .selectExpr(
            "coalesce(sent_id, device_id) AS device_id",
            """CASE WHEN sent_id IS NULL THEN 'store_only' WHEN is_stored IS NULL THEN 'topic_only'
                WHEN raw_value = sent_value THEN 'matching' ELSE 'differing' END AS state""",
        )
        .groupBy("device_id")
        .agg(
            *named_columns(
                matching="count_if(state = 'matching')",
                differing="count_if(state = 'differing')",
                topic_only="count_if(state = 'topic_only')",
                store_only="count_if(state = 'store_only')",
            )
        )
    )


def audit_rows(stored_rows: DataFrame) -> DataFrame:
    """Find rows whose key or cells differ from what current ingest derives from their raw message."""
    snapshot = stored_rows.selectExpr(
        "raw_value", f"struct({', '.join(_DERIVED_COLUMNS)}) AS stored"
    )
    mismatch_exprs = ", ".join(
        f"if(stored.{name} <=> {name}, NULL, '{name}')" for name in _DERIVED_COLUMNS
    )
    bad_columns_expr = (
        f"if(reason IS NULL, concat_ws(',', {mismatch_exprs}), 'raw_value')"
    )
    return (
        to_text_rows(decode_readings(snapshot))
        .selectExpr("stored.row_key", f"{bad_columns_expr} AS faults")
        .filter("faults != ''")
        .selectExpr("row_key", "split(faults, ',') AS bad_columns")
    )


def audit_device_ids(stored_rows: DataFrame) -> DataFrame:
    """Return each id's canonical UUID, if any, with point counts for the id and all its variants."""
    normalised_id = "translate(trim(device_id), 'ABCDEF', 'abcdef')"
    id_counts = (
        stored_rows.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(*named_columns(data_points="count(*)"))
        .selectExpr(
            "*",
            f"if({matches('device_id', _UUID)}, {normalised_id}, NULL) AS canonical_id",
        )
        .selectExpr("*", "coalesce(canonical_id, device_id) AS device")
    )
    device_totals = id_counts.groupBy("device").agg(
        *named_columns(spellings="count(*)", merged_points="sum(data_points)")
    )
    return join_skewed(id_counts, device_totals, ["device"], "inner").selectExpr(
        "device_id",
        "data_points",
        "canonical_id",
        "canonical_id <=> device_id AS well_formed",
        "spellings",
        "merged_points",
    )
