"""Common table expressions and predicates shared by the DuckDB queries."""

IN_VALID_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"
ORDER_BY_LATEST_ARRIVAL = (
    "ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC"
)
IS_BLANK = r"coalesce(regexp_full_match(raw_value, '[ \t\r\n]*'), true)"


def day_of(epoch_s: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"CAST(make_timestamp(({epoch_s}) * 1000000) AS DATE)"


def floor_to_multiple(value: str, step: int) -> str:
    """Return SQL that rounds an integer down to a multiple of ``step``."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def utc_text(epoch_s: str, suffix: str) -> str:
    """Return SQL that formats epoch seconds as a whole-second UTC timestamp plus ``suffix``."""
    timestamp_expr = f"make_timestamp(if({epoch_s} {IN_VALID_EPOCH_RANGE}, {epoch_s}, NULL) * 1000000)"
    return f"strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S{suffix}')"


def parse_cell_number(cell: str, sql_type: str) -> str:
    """Return SQL that parses a string cell as an integer, or null if it is invalid."""
    is_integer = f"regexp_full_match({cell}, ' *[+-]?[0-9]+ *')"
    return f"if({is_integer}, TRY_CAST({cell} AS {sql_type}), NULL)"


def _json_integer(path: str, sql_type: str) -> str:
    digits = rf"regexp_extract(doc ->> '{path}', '^([+-]?[0-9]+)(\.0+)?$', 1)"
    return f"TRY_CAST({digits} AS {sql_type})"


def _json_scalar(path: str) -> str:
    return (
        f"if(json_type(doc, '{path}') IN ('OBJECT', 'ARRAY'), NULL, doc ->> '{path}')"
    )


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as a JSON object, or null if it is not one."""
    return f"if(json_type(TRY_CAST({text} AS JSON)) = 'OBJECT', TRY_CAST({text} AS JSON), NULL)"


def quote_member_names(name_pattern: str) -> str:
    """Return SQL that double-quotes matching keys in ``raw_value`` if it is not valid JSON."""
    repaired = rf"""regexp_replace(raw_value, '([{{,]\s*){name_pattern}\s*:', '\1"\2":', 'g')"""
    return f"if(json_valid(raw_value), raw_value, {repaired})"


def replace_fractions(text: str, replacement: str) -> str:
    """Return SQL that rewrites unquoted decimals DuckDB would round; group 2 is the number."""
    decimal_pattern = r'("\s*:\s*)(-?[0-9]+\.[0-9]*[1-9][0-9]*)\b'
    return rf"regexp_replace({text}, '{decimal_pattern}', '\1{replacement}', 'g')"


LENIENT_TEXT = quote_member_names(r"''?(\w+)''?")
_QUOTED_NUMBER_REPLACEMENT = r'"\2"'


def decode_flat_sql(source: str) -> str:
    """Return a subquery that leniently decodes ``raw_value`` and adds a rejection ``reason``."""
    parsed_json = json_object(
        replace_fractions(LENIENT_TEXT, _QUOTED_NUMBER_REPLACEMENT)
    )
    return f"""(
    SELECT * EXCLUDE (doc, id, t, lat, lon, s),
           if(reason IS NULL, id, NULL) AS device_id,
           if(reason IS NULL, coalesce(t, 0), NULL) AS temperature,
           if(reason IS NULL, lat, NULL) AS latitude,
           if(reason IS NULL, lon, NULL) AS longitude,
           if(reason IS NULL, coalesce(s, 0), NULL) AS epoch_s
    FROM (
        SELECT *, {_json_scalar("$.deviceId")} AS id,
               {_json_integer("$.temperature", "INT")} AS t,
               {_json_integer("$.location.latitude", "BIGINT")} AS lat,
               {_json_integer("$.location.longitude", "BIGINT")} AS lon,
               {_json_integer("$.time", "BIGINT")} AS s,
               CASE WHEN {IS_BLANK} THEN 'empty'
                    WHEN doc IS NULL THEN 'not_object'
                    WHEN id IS NULL THEN 'no_device'
                    WHEN json_type(doc, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'no_location'
                    WHEN (doc ->> '$.temperature') IS NOT NULL AND t IS NULL THEN 'bad_temperature'
                    WHEN (doc ->> '$.time') IS NOT NULL AND (s {IN_VALID_EPOCH_RANGE}) IS NOT TRUE
                        THEN 'bad_time'
                    WHEN (doc ->> '$.location.latitude') IS NOT NULL AND lat IS NULL
                      OR (doc ->> '$.location.longitude') IS NOT NULL AND lon IS NULL
                        THEN 'bad_coordinate' END AS reason
        FROM (SELECT *, {parsed_json} AS doc FROM {source})))"""


def decode_enveloped_sql(source: str) -> str:
    """Return a subquery that decodes ``raw_value`` as an envelope and adds an ``accepted`` flag."""
    json_text = replace_fractions("raw_value", _QUOTED_NUMBER_REPLACEMENT)
    return f"""(
    SELECT * EXCLUDE (doc, s), {_json_scalar("$.data.deviceId")} AS device_id,
           {_json_integer("$.data.temperature", "INT")} AS temperature,
           TRY_CAST(doc ->> '$.data.location.latitude' AS DECIMAL(18, 15)) AS latitude,
           TRY_CAST(doc ->> '$.data.location.longitude' AS DECIMAL(18, 15)) AS longitude,
           if(s {IN_VALID_EPOCH_RANGE}, s, NULL) AS epoch_s,
           device_id IS NOT NULL AND temperature IS NOT NULL AND epoch_s IS NOT NULL AS accepted
    FROM (SELECT *, {json_object(json_text)} AS doc, {_json_integer("$.data.time", "BIGINT")} AS s
          FROM {source}))"""


def encode_reading_sql(has_location: str, latitude: str, longitude: str) -> str:
    """Return SQL that serializes a reading as flat JSON, with a location if ``has_location``."""
    location_fields = f"""concat_ws(',', '"latitude":' || {latitude}, '"longitude":' || {longitude})"""
    return f"""'{{' || concat_ws(',',
        '"deviceId":' || to_json(device_id), '"temperature":' || temperature,
        if({has_location}, '"location":{{' || {location_fields} || '}}', NULL), '"time":' || epoch_s) || '}}'"""


ENCODED_READING = encode_reading_sql(
    "coords IS NOT NULL", "coords.latitude", "coords.longitude"
)

TEXT_CELLS = f"""device_id || '_' || epoch_s AS row_key, raw_value, device_id,
    CAST(temperature AS VARCHAR) AS temperature,
    coalesce(CAST(latitude AS VARCHAR), 'null') AS latitude,
    coalesce(CAST(longitude AS VARCHAR), 'null') AS longitude,
    {utc_text("epoch_s", ".000")} AS time_text"""

MESSAGES = (
    "messages AS (SELECT DISTINCT *, msg_value AS raw_value FROM device_messages)"
)

FLAT = f"""{MESSAGES},
decoded AS {decode_flat_sql("messages")},
accepted AS (SELECT * FROM decoded WHERE reason IS NULL),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s {ORDER_BY_LATEST_ARRIVAL}) = 1)"""

ENVELOPED = f"""
envelopes AS (SELECT DISTINCT *, msg_value AS raw_value FROM envelope_messages),
opened AS {decode_enveloped_sql("envelopes")},
fixes AS (
    SELECT *, {day_of("epoch_s")} AS reading_day
    FROM (SELECT * FROM opened WHERE accepted
          QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s {ORDER_BY_LATEST_ARRIVAL}) = 1)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0))"""

POINTS = f"""
dated AS (
    SELECT *, coords.latitude AS latitude, coords.longitude AS longitude,
           {day_of(f"if(epoch_s {IN_VALID_EPOCH_RANGE}, epoch_s, NULL)")} AS reading_day
    FROM sensor_readings WHERE device_id IS NOT NULL AND epoch_s {IN_VALID_EPOCH_RANGE}),
points AS (
    SELECT * FROM (
        SELECT * FROM dated
        QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s ORDER BY reading_id DESC) = 1)
    WHERE temperature IS NOT NULL)"""

TYPED_ROWS = f"""
typed AS (
    SELECT row_key, raw_value, device_id,
           {parse_cell_number("temperature", "INT")} AS temperature,
           {parse_cell_number("latitude", "BIGINT")} AS latitude,
           {parse_cell_number("longitude", "BIGINT")} AS longitude,
           {parse_cell_number("regexp_extract(row_key, '_([^_]*)$', 1)", "BIGINT")} AS epoch_s,
           if(regexp_matches(time_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND NOT starts_with(time_text, '0000'),
              TRY_CAST(left(time_text, 10) AS DATE), NULL) AS reading_day
    FROM stored_rows)"""
