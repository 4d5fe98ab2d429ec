"""Decoding of message text into typed readings, for both batch and streaming DataFrames.

Each decoder preserves all input rows and columns and adds ``device_id``, ``temperature``,
``latitude``, ``longitude``, ``epoch_s`` and a validation result. Malformed messages never fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from heatledger.functions.json_tokens import (
    JsonDialect,
    is_object,
    get_field_names,
    extract_field_tokens,
    scalar_text,
)
from heatledger.functions.numbers import parse_decimal, parse_whole_number
from heatledger.functions.sql_text import alias_expressions, matches
from heatledger.functions.times import valid_epoch_or_null
from heatledger.schemas import (
    ENVELOPED_MESSAGE,
    FLAT_MESSAGE,
    PRECISE_COORDINATE_TYPE,
    READING_FIELDS,
)

LENIENT_JSON = JsonDialect(single_quotes=True, unquoted_names=True)


def extract_payload(messages: DataFrame) -> DataFrame:
    """Keep the payload as ``raw_value`` with its source metadata, dropping the untrusted key."""
    return messages.drop("msg_key", "stamp_type").withColumnRenamed(
        "msg_value", "raw_value"
    )


def decode_readings(messages: DataFrame, text: str = "raw_value") -> DataFrame:
    """Decode flat messages leniently, as the main ingest job does.

    Numbers must be integral but may be quoted. A missing temperature or time defaults to 0 and a
    missing coordinate is null. ``reason`` is null for a valid message; otherwise it names the first
    validation error, and all decoded columns are null.
    """
    tokens = _tokens_by_name(FLAT_MESSAGE)
    conversions = {
        "_device_id": scalar_text(tokens["deviceId"]),
        "_temperature": _parse_integer_token(tokens["temperature"], "INT"),
        "_latitude": _parse_integer_token(tokens["latitude"], "BIGINT"),
        "_longitude": _parse_integer_token(tokens["longitude"], "BIGINT"),
        "_epoch_s": _parse_integer_token(tokens["time"], "BIGINT"),
    }
    reason = f"""CASE
        WHEN _tokens IS NULL THEN if({_is_blank(text)}, 'empty', 'not_object')
        WHEN _device_id IS NULL THEN 'no_device'
        WHEN NOT {is_object(tokens["location"])} THEN 'no_location'
        WHEN {_is_invalid_token(tokens["temperature"], "_temperature")} THEN 'bad_temperature'
        WHEN {_is_invalid_token(tokens["time"], valid_epoch_or_null("_epoch_s"))} THEN 'bad_time'
        WHEN {_is_invalid_token(tokens["latitude"], "_latitude")}
            OR {_is_invalid_token(tokens["longitude"], "_longitude")} THEN 'bad_coordinate' END"""
    values = {name: f"_{name}" for name in READING_FIELDS}
    values |= {name: f"coalesce(_{name}, 0)" for name in ("temperature", "epoch_s")}
    accepted_values = {
        name: f"if(_reason IS NULL, {value}, NULL)" for name, value in values.items()
    }
    return _derive_columns(
        messages,
        {"_tokens": extract_field_tokens(text, FLAT_MESSAGE, LENIENT_JSON)},
        conversions,
        {"_reason": reason},
        result={**accepted_values, "reason": "_reason"},
    )


def decode_readings_strict(messages: DataFrame, text: str = "raw_value") -> DataFrame:
    """Decode flat messages against their typed schema, as the device table job does.

    A type mismatch (``"12"``, ``12.0``) yields null and sets ``flagged``, as does text that is not a
    JSON object. Missing fields and blank messages yield nulls without being flagged.
    """
    tokens = _tokens_by_name(FLAT_MESSAGE)
    location_schema = FLAT_MESSAGE["location"].dataType
    numeric_fields = {
        "_temperature": FLAT_MESSAGE["temperature"],
        "_latitude": location_schema["latitude"],
        "_longitude": location_schema["longitude"],
        "_epoch_s": FLAT_MESSAGE["time"],
    }
    id_as_json = f"from_json({text}, 'deviceId string').deviceId"
    conversions = {
        "_device_id": f"""CASE WHEN {tokens["deviceId"]} IS NOT NULL
            THEN coalesce({scalar_text(tokens["deviceId"])}, {id_as_json}) END""",
        **{
            name: f"try_cast({tokens[field.name]} AS {field.dataType.simpleString()})"
            for name, field in numeric_fields.items()
        },
    }
    error_conditions = [
        f"(_tokens IS NULL AND NOT {_is_blank(text)})",
        f"({tokens['location']} IS NOT NULL AND NOT {is_object(tokens['location'])})",
        *(
            _is_invalid_token(tokens[field.name], name)
            for name, field in numeric_fields.items()
        ),
    ]
    return _derive_columns(
        messages,
        {
            "_tokens": extract_field_tokens(
                text, FLAT_MESSAGE, JsonDialect(single_quotes=True)
            )
        },
        conversions,
        result={
            "flagged": " OR ".join(error_conditions),
            **{name: f"_{name}" for name in READING_FIELDS},
        },
    )


def decode_enveloped(messages: DataFrame, text: str = "raw_value") -> DataFrame:
    """Decode ``{"data": {...}}`` messages, whose coordinates are exact decimals.

    A missing or invalid value yields null without affecting other fields. ``reason`` is null if the
    device id, temperature and time are all valid; otherwise it names the first validation error.
    """
    tokens = _tokens_by_name(ENVELOPED_MESSAGE)
    coordinate_type = PRECISE_COORDINATE_TYPE.simpleString()
    conversions = {
        "_device_id": scalar_text(tokens["deviceId"]),
        "_temperature": _parse_integer_token(tokens["temperature"], "INT"),
        "_latitude": parse_decimal(scalar_text(tokens["latitude"]), coordinate_type),
        "_longitude": parse_decimal(scalar_text(tokens["longitude"]), coordinate_type),
        "_epoch_s": _parse_integer_token(tokens["time"], "BIGINT"),
    }
    values = {name: f"_{name}" for name in READING_FIELDS} | {
        "epoch_s": valid_epoch_or_null("_epoch_s")
    }
    reason = f"""CASE
        WHEN _tokens IS NULL THEN if({_is_blank(text)}, 'empty', 'not_object')
        WHEN NOT {is_object(tokens["data"])} THEN 'no_envelope'
        WHEN _device_id IS NULL THEN 'no_device'
        WHEN _temperature IS NULL THEN 'bad_temperature'
        WHEN {values["epoch_s"]} IS NULL THEN 'bad_time' END"""
    return _derive_columns(
        messages,
        {"_tokens": extract_field_tokens(text, ENVELOPED_MESSAGE, JsonDialect())},
        conversions,
        result={**values, "reason": reason},
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter("reason IS NULL").drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the reason and without decoded columns."""
    return decoded.filter("reason IS NOT NULL").drop(*READING_FIELDS)


def clear_accepted_raw_value(decoded: DataFrame) -> DataFrame:
    """Null out ``raw_value`` on accepted rows, for jobs that only need it for the quarantine."""
    return decoded.withColumn("raw_value", expr("if(reason IS NULL, NULL, raw_value)"))


def _derive_columns(
    df: DataFrame, *steps: Mapping[str, str], result: Mapping[str, str]
) -> DataFrame:
    """Add the ``result`` columns, computed from the temporary columns defined in ``steps``.

    The result passes through a one-row generator to block predicate pushdown. Catalyst would
    otherwise inline the entire decoding expression into every downstream filter on a decoded column.
    """
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in result]
    for step in steps:
        df = df.selectExpr("*", *alias_expressions(step))
    packed = df.selectExpr(
        *passthrough_columns,
        f"struct({', '.join(alias_expressions(result))}) AS _result",
    )
    return packed.selectExpr(*passthrough_columns, "inline(array(_result))")


def _tokens_by_name(schema: StructType) -> dict[str, str]:
    return {name: f"_tokens[{i}]" for i, name in enumerate(get_field_names(schema))}


def _parse_integer_token(token: str, sql_type: str) -> str:
    return parse_whole_number(scalar_text(token), sql_type)


def _is_invalid_token(token: str, value: str) -> str:
    return f"({token} IS NOT NULL AND {value} IS NULL)"


def _is_blank(text: str) -> str:
    is_whitespace = matches(text, r"[ \t\r\n]*+")
    return f"({text} IS NULL OR {is_whitespace})"
