"""Exact string-to-number conversions with no intermediate doubles. Invalid input returns null."""

from heatledger.functions.sql_text import let, literal, matches

_INTEGER = r"[+-]?[0-9]++"
_ZERO = r"[+-]?0++(?:\.0++)?(?:[eE][+-]?[0-9]++)?"
# Capture groups: integer part, fractional part and exponent. The exponent is limited to four
# digits: a longer one fits no column type, and expanding it could stall a task.
_DECIMAL = r"[+-]?([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?0*[0-9]{1,4}))?"


def parse_cell_integer(text: str, sql_type: str) -> str:
    """Parse a stored cell as ASCII digits with an optional sign, ignoring surrounding spaces."""
    is_integer = matches(text, f" *+{_INTEGER} *+")
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {sql_type}) END"


def parse_whole_number(text: str, sql_type: str) -> str:
    """Parse an integer in any notation (``12``, ``12.0``, ``1.2e1``) if it fits ``sql_type``."""
    int_part, frac_part, exponent = (
        f"regexp_extract(spelling, {literal(_DECIMAL)}, {group})" for group in (1, 2, 3)
    )
    last_nonzero_pos = (
        f"length(TRIM(TRAILING '0' FROM concat({int_part}, {frac_part})))"
    )
    decimal_point_pos = (
        f"length({int_part}) + coalesce(CAST(nullif({exponent}, '') AS INT), 0)"
    )
    fallback = f"""CASE
        WHEN {matches("spelling", _ZERO)} THEN 0
        WHEN NOT {matches("spelling", _DECIMAL)} THEN NULL
        WHEN {last_nonzero_pos} <= {decimal_point_pos}
            THEN try_cast(try_cast(spelling AS DECIMAL(38, 0)) AS {sql_type}) END"""
    return f"""CASE
        WHEN {matches(text, _INTEGER)} THEN try_cast({text} AS {sql_type})
        WHEN {text} IS NOT NULL THEN {let("spelling", text, fallback)} END"""


def parse_decimal(text: str, sql_type: str) -> str:
    """Parse a decimal, rounding half away from zero to the scale of ``sql_type``."""
    return f"""CASE
        WHEN {matches(text, _ZERO)} THEN CAST(0 AS {sql_type})
        WHEN {matches(text, _DECIMAL)} THEN try_cast({text} AS {sql_type}) END"""


def floor_to(value: str, step: int) -> str:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return f"(({value}) - pmod({value}, {step}))"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"({floor_to(value, divisor)} DIV {divisor})"
