"""SQL expressions for epoch seconds, calendar dates and the two stored timestamp formats.

*Local seconds* represent wall-clock time as seconds since 1970-01-01T00:00:00 local time; in UTC
they equal epoch seconds. They are formatted via ``TIMESTAMP_NTZ``, because ``date_format`` would
use the session time zone and shift any time that falls into its daylight-saving gap.
"""

from heatledger.functions.numbers import floor_div
from heatledger.functions.sql_text import literal, matches

HOUR_S = 3_600
DAY_S = 86_400
MICROS = 1_000_000

# First and last second of the UTC years 1 to 9999.
FIRST_EPOCH_S = -62_135_596_800
LAST_EPOCH_S = 253_402_300_799

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WHOLE_SECOND = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.000"


def is_valid_epoch(epoch_s: str) -> str:
    """Check that ``epoch_s`` falls within the UTC years 1 to 9999."""
    return f"({epoch_s} BETWEEN {FIRST_EPOCH_S} AND {LAST_EPOCH_S})"


def valid_epoch_or_null(epoch_s: str) -> str:
    """Return ``epoch_s`` if it can be formatted as a date, otherwise null."""
    return f"if({is_valid_epoch(epoch_s)}, {epoch_s}, NULL)"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds, rounding down."""
    return floor_div(f"unix_micros({timestamp})", MICROS)


def utc_day(epoch_s: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(CAST({floor_div(epoch_s, DAY_S)} AS INT))"


def format_month_partition(day: str) -> str:
    """Format a date as a monthly partition name, such as ``2020_04``."""
    return f"ifnull(replace(left(CAST({day} AS STRING), 7), '-', '_'), 'none')"


def utc_hour(epoch_s: str) -> str:
    """Extract the UTC hour of the day, 0 to 23."""
    return f"CAST(pmod({epoch_s}, {DAY_S}) DIV {HOUR_S} AS INT)"


def to_local_timestamp(epoch_s: str, zone: str) -> str:
    """Convert epoch seconds to local seconds in the given time zone."""
    local_ts = f"from_utc_timestamp(timestamp_seconds({epoch_s}), {literal(zone)})"
    return epoch_s if zone == "UTC" else f"unix_seconds({local_ts})"


def local_text(local_s: str) -> str:
    """Format local seconds as ``yyyy-MM-dd'T'HH:mm:ss.SSS``."""
    return f"concat({_format_timestamp(local_s)}, '.000')"


def offset_text(local_s: str, offset_minutes: str) -> str:
    """Format local seconds and a UTC offset as ``yyyy-MM-dd'T'HH:mm:ssXXX``."""
    hours = f"lpad(CAST(abs({offset_minutes}) DIV 60 AS STRING), 2, '0')"
    minutes = f"lpad(CAST(abs({offset_minutes}) % 60 AS STRING), 2, '0')"
    offset = f"concat(if({offset_minutes} < 0, '-', '+'), {hours}, ':', {minutes})"
    return (
        f"concat({_format_timestamp(local_s)}, if({offset_minutes} = 0, 'Z', {offset}))"
    )


def parse_local_text(text: str) -> str:
    """Parse the output of :func:`local_text` into local seconds; null for any other text."""
    well_formed = matches(text, _DATE + _WHOLE_SECOND)
    seconds = f"timestampdiff(SECOND, {_EPOCH_NTZ}, try_cast({text} AS TIMESTAMP_NTZ))"
    return f"CASE WHEN {well_formed} THEN {seconds} END"


def parse_date_prefix(text: str) -> str:
    """Parse the leading ``yyyy-MM-dd`` date of a stored timestamp; null if invalid."""
    prefix = f"substring({text}, 1, 10)"
    return f"CASE WHEN {matches(prefix, _DATE)} THEN try_cast({prefix} AS DATE) END"


def _format_timestamp(local_s: str) -> str:
    timestamp_ntz = f"{_EPOCH_NTZ} + CAST({local_s} AS INTERVAL SECOND)"
    return f"replace(CAST({timestamp_ntz} AS STRING), ' ', 'T')"
