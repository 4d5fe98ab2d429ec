"""Profiling of message fields and value types, to detect schema drift in producers."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from heatledger.functions.json_tokens import STRING_TOKEN_PREFIX, tokenise_object
from heatledger.functions.sql_text import literal, matches, named_columns
from heatledger.operators.decode import LENIENT_JSON
from heatledger.schemas import POSITION

# A shape is a message's tokenised JSON in which all strings and arrays are empty, all plain
# integers are 0 and all plain fractions are 0.5.
_STRING = json.dumps(STRING_TOKEN_PREFIX)
_WHOLE = '"0"'
_FRACTION = '"0.5"'
_VALUE_PLACEHOLDERS = {
    r'(?<=":)"\\"(?:[^"\\]++|\\.)*+"': _STRING,
    r'(?<=":)"-?[0-9]++(?:\.0++)?"': _WHOLE,
    r'(?<=":)"-?[0-9]++\.[0-9]++"': _FRACTION,
}

# Captures an entire string, or only the outer brackets of an array at most two levels deep.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_ITEMS = rf'{_QUOTED}|[^\[\]"]++'
_STRING_OR_ARRAY = rf"({_QUOTED})|(\[)(?:{_ITEMS}|\[(?:{_ITEMS})*+\])*+(\])"

# Fast path: most messages have this shape and are matched by regex without being parsed.
_COMMON_SHAPE = (
    f'{{"deviceId":{_STRING},"temperature":{_WHOLE},'
    f'"location":{{"latitude":{_WHOLE},"longitude":{_WHOLE}}},"time":{_WHOLE}}}'
)
_COMMON_SHAPE_PATTERN = (
    re.escape(_COMMON_SHAPE)
    .replace(re.escape(_STRING), r'"[^"\\\x00-\x1f]*+"')
    .replace(_WHOLE, "-?+(?:0|[1-9][0-9]*+)")
)

_NUMBER = re.compile(r"-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?")
_TYPE_NAMES = {dict: "object", list: "array", bool: "boolean", type(None): "null"}
_FIELD_LIST = pa.list_(
    pa.struct([("field_path", pa.string()), ("value_type", pa.string())])
)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival time per field path and value type.

    Messages are aggregated by shape first, so only the few distinct shapes are traversed in Python.
    """

    @arrow_udf("array<struct<field_path: string, value_type: string>>")
    def extract_fields(shapes: pa.Array) -> pa.Array:
        return pa.array([_fields(shape) for shape in shapes.to_pylist()], _FIELD_LIST)

    return (
        messages.selectExpr(
            *POSITION, "arrived_at", f"{_extract_shape('msg_value')} AS shape"
        )
        .distinct()
        .groupBy("shape")
        .agg(
            *named_columns(
                messages="count(*)",
                first_seen="min(arrived_at)",
                last_seen="max(arrived_at)",
            )
        )
        .select("*", inline(extract_fields("shape")))
        .groupBy("field_path", "value_type")
        .agg(
            *named_columns(
                messages="sum(messages)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
    )


def _extract_shape(text: str) -> str:
    shape = tokenise_object(text, LENIENT_JSON)
    shape = f"regexp_replace({shape}, {literal(_STRING_OR_ARRAY)}, '$1$2$3')"
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        replacement = literal(placeholder.replace("\\", "\\\\"))
        shape = f"regexp_replace({shape}, {literal(pattern)}, {replacement})"
    return (
        f"if({matches(text, _COMMON_SHAPE_PATTERN)}, {literal(_COMMON_SHAPE)}, {shape})"
    )


def _fields(shape: str | None) -> list[tuple[str, str]]:
    """Return the distinct (field path, value type) pairs in a shape, including nested fields."""
    fields = set()
    stack = [("", json.loads(shape))] if shape else []
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            fields.add((prefix + name, _value_type(value)))
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
    return list(fields)


def _value_type(value: object) -> str:
    if not isinstance(value, str):
        return _TYPE_NAMES[type(value)]
    if value.startswith(STRING_TOKEN_PREFIX):
        return "string"
    integer_digits, fraction_digits, exponent = _NUMBER.fullmatch(value).groups(
        default=""
    )
    last_nonzero_digit = len((integer_digits + fraction_digits).rstrip("0"))
    is_integer = last_nonzero_digit == 0 or last_nonzero_digit <= len(
        integer_digits
    ) + float(exponent or 0)
    return "whole" if is_integer else "fraction"
