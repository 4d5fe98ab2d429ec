"""Test the three decoders against synthetic messages, many of them deliberately malformed."""

import json
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from heatledger.operators.census import profile_fields
from heatledger.operators.decode import (
    decode_enveloped,
    decode_readings,
    decode_readings_strict,
)
from heatledger.operators.rows import flatten_readings, with_raw_value
from heatledger.schemas import READING_FIELDS
from heatledger.sources.tables import read_input
from tests.odd_tables import FIRST_SECOND, LAST_SECOND, LONG_MAX
from tests.support import assert_same_rows, make_input_df, get_physical_plan, settings

NULL_READING = (None,) * 5
EDGE_CASE_IDS = ("", "{a}", "[", '"\\\n🌡', "null")
DEFAULT_READING = ("a", 12, 52, 11, 100)


def make_message(
    device='"a"', temperature="12", latitude="52", time="100", location=None, more=""
):
    """Build the default message with raw JSON overrides; None omits a scalar field."""
    coordinates = {"latitude": latitude, "longitude": "11"}
    fields = {
        "deviceId": device,
        "temperature": temperature,
        "location": location
        or "{" + ",".join(f'"{k}":{v}' for k, v in coordinates.items() if v) + "}",
        "time": time,
    }
    return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v) + more + "}"


def make_expected_reading(**overrides):
    return tuple({**dict(zip(READING_FIELDS, DEFAULT_READING)), **overrides}.values())


NOT_SINGLE_JSON_OBJECT = [
    "null",
    "12",
    f"[{make_message()}]",
    make_message()[:-1],
    make_message() + "x",
    make_message() + "}",
    make_message() + make_message(),
    f"{make_message()},{make_message()}",
    make_message() + ',{"deviceId":"guard"}]}',
    make_message() + '],"items":[{"deviceId":"guard"},' + make_message(),
    make_message(more=","),
    make_message(more="/* note */"),
    make_message(temperature="012"),
    make_message(temperature="+12"),
    make_message(temperature="12."),
    make_message(temperature='12"'),
    make_message(temperature="NaN"),
    make_message(temperature="warm"),
    make_message(device='"a\nb"'),
    make_message(device=r'"a\x'),
    make_message().replace('"', "“"),
    "matched\n" + '"a\n12\n{\n52\n11\n100',
    "\x0b",
]

LENIENT_CASES = {
    make_message(): DEFAULT_READING,
    f" \r\n{json.dumps(json.loads(make_message()), indent=2, sort_keys=True)}\n\t": DEFAULT_READING,
    make_message().replace('"', "'"): DEFAULT_READING,
    '{deviceId:"a",temperature:12,location:{latitude:52,longitude:11},time:100}': DEFAULT_READING,
    make_message(
        more=',"x":{"time":5,"deviceId":[1,"]"]},"note":"\\"time\\":7","Time":1'
    ): DEFAULT_READING,
    make_message(more=f',"trace":"{"a\\\\:1 " * 40_000}"'): DEFAULT_READING,
    make_message().replace("time", r"t\u0069me"): DEFAULT_READING,
    **{
        make_message(temperature=t): DEFAULT_READING
        for t in ('"12"', "12.0", '"12.000"', "1.2e1", "1200E-2")
    },
    make_message(temperature="12." + "0" * 60): DEFAULT_READING,
    **{
        make_message(temperature=t): make_expected_reading(temperature=0)
        for t in (None, "null", "-0.0", "0e99999")
    },
    make_message(temperature="-2147483648"): make_expected_reading(
        temperature=-(2**31)
    ),
    make_message(more=',"temperature":13'): make_expected_reading(temperature=13),
    make_message(more=',"temperature":null'): make_expected_reading(temperature=0),
    make_message(temperature='"warm"', more=',"temperature":12'): DEFAULT_READING,
    make_message(time=None): make_expected_reading(epoch_s=0),
    **{
        make_message(time=str(s)): make_expected_reading(epoch_s=s)
        for s in (FIRST_SECOND, -1, LAST_SECOND)
    },
    make_message(latitude=None): make_expected_reading(latitude=None),
    make_message(more=',"location":{}'): make_expected_reading(
        latitude=None, longitude=None
    ),
    make_message(latitude=f"{LONG_MAX}.0"): make_expected_reading(latitude=LONG_MAX),
    make_message(latitude="9.007199254740993e15"): make_expected_reading(
        latitude=9007199254740993
    ),
    make_message(latitude=str(-LONG_MAX - 1)): make_expected_reading(
        latitude=-LONG_MAX - 1
    ),
    **{
        make_message(device=json.dumps(d)): make_expected_reading(device_id=d)
        for d in EDGE_CASE_IDS
    },
    **{
        make_message(device=d): make_expected_reading(device_id=d)
        for d in ("7", "1.50", "true")
    },
    make_message(device="'it\\'s \"a\": 1'"): make_expected_reading(
        device_id='it\'s "a": 1'
    ),
    **dict.fromkeys([None, "", " \t\r\n"], "empty"),
    **dict.fromkeys(NOT_SINGLE_JSON_OBJECT, "not_object"),
    **{make_message(device=d): "no_device" for d in (None, "null", "{}", '["a"]')},
    make_message().replace("deviceId", "deviceid"): "no_device",
    f'{{"data":{make_message()}}}': "no_device",
    '{"deviceId":"a","temperature":0.5}': "no_location",
    **{
        make_message(location=location): "no_location"
        for location in ("null", '"{}"', "[]", "5")
    },
    **{
        make_message(temperature=t, time="0.5"): "bad_temperature"
        for t in (
            "12.5",
            "2147483648",
            '""',
            '"n/a"',
            "true",
            "[12]",
            "{}",
            "1e-999999999",
        )
    },
    make_message(temperature="12." + "0" * 60 + "1"): "bad_temperature",
    **{
        make_message(time=str(t), latitude="0.5"): "bad_time"
        for t in (FIRST_SECOND - 1, LAST_SECOND + 1, LONG_MAX, 1.5, '"2020-04-04"')
    },
    **{
        make_message(latitude=str(x)): "bad_coordinate"
        for x in (52.1, LONG_MAX + 1, "1e400", '"5,0"')
    },
}

STRICT_CASES = {
    make_message(): (False, *DEFAULT_READING),
    make_message().replace('"', "'"): (False, *DEFAULT_READING),
    make_message(temperature=None, time="null"): (
        False,
        *make_expected_reading(temperature=None, epoch_s=None),
    ),
    make_message(time=str(LONG_MAX)): (False, *make_expected_reading(epoch_s=LONG_MAX)),
    make_message(location="null"): (
        False,
        *make_expected_reading(latitude=None, longitude=None),
    ),
    make_message(temperature='"x"', more=',"temperature":12'): (
        False,
        *DEFAULT_READING,
    ),
    **{
        make_message(device=d): (False, *make_expected_reading(device_id=d))
        for d in ("7", '{"a":[1,"b"]}', "false")
    },
    **dict.fromkeys(
        [None, "", "  ", "{}", f'{{"data":{make_message()}}}'], (False, *NULL_READING)
    ),
    **{
        make_message(temperature=t): (True, *make_expected_reading(temperature=None))
        for t in ('"12"', "12.0", "12e0", "2147483648", "true", "[12]", '""')
    },
    make_message(more=',"temperature":"x"'): (
        True,
        *make_expected_reading(temperature=None),
    ),
    make_message(latitude="52.5"): (True, *make_expected_reading(latitude=None)),
    make_message(location='"no fix"'): (
        True,
        *make_expected_reading(latitude=None, longitude=None),
    ),
    **dict.fromkeys([*NOT_SINGLE_JSON_OBJECT, '{deviceId:"a"}'], (True, *NULL_READING)),
}


def make_envelope(**overrides):
    return f'{{"data":{make_message(**overrides)}}}'


ENVELOPE_CASES = {
    make_envelope(): (*DEFAULT_READING, None),
    make_envelope(temperature='"12.0"', time='"100"', more=',"battery":1'): (
        *DEFAULT_READING,
        None,
    ),
    f'{{"data":1, "version":2, "data":{make_message()}}}': (*DEFAULT_READING, None),
    **{
        payload: (
            *make_expected_reading(
                latitude=(
                    None if expected_latitude is None else Decimal(expected_latitude)
                )
            ),
            None,
        )
        for raw_latitude, expected_latitude in {
            "47.879964600000001": "47.879964600000001",
            '"-0.0000000000000005"': "-0.000000000000001",
            '"0.00000000000000049999999999999999999999999999999"': "0",
            '"999.9999999999999994"': "999.999999999999999",
            "4.5e-3": "0.0045",
            **dict.fromkeys(
                ["1000", '"999.9999999999999995"', '"NaN"', '"1,5"', "true", None]
            ),
        }.items()
        for payload in (
            make_envelope(latitude=raw_latitude),
            f" {make_envelope(latitude=raw_latitude)}",
        )
    },
    make_envelope(location="7"): (
        *make_expected_reading(latitude=None, longitude=None),
        None,
    ),
    make_envelope(device="[]"): (*make_expected_reading(device_id=None), "no_device"),
    make_envelope(temperature=None): (
        *make_expected_reading(temperature=None),
        "bad_temperature",
    ),
    make_envelope(temperature="1.5"): (
        *make_expected_reading(temperature=None),
        "bad_temperature",
    ),
    make_envelope(time='"1585958400000"'): (
        *make_expected_reading(epoch_s=None),
        "bad_time",
    ),
    **dict.fromkeys(
        [make_message(), json.dumps({"data": make_message()})],
        (*NULL_READING, "no_envelope"),
    ),
    **dict.fromkeys(
        [make_envelope().replace('"', "'"), make_envelope() + "1"],
        (*NULL_READING, "not_object"),
    ),
    None: (*NULL_READING, "empty"),
}


def decoded(spark, decoder, payloads):
    rows = decoder(
        spark.createDataFrame(pa.table({"raw_value": list(payloads)}))
    ).collect()
    return {payload: tuple(fields) for payload, *fields in rows}


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_lenient_decoding(spark, either_ansi_mode):
    expected = {
        payload: (
            (*NULL_READING, outcome) if isinstance(outcome, str) else (*outcome, None)
        )
        for payload, outcome in LENIENT_CASES.items()
    }
    assert decoded(spark, decode_readings, LENIENT_CASES) == expected


def test_strict_decoding(spark, either_ansi_mode):
    assert decoded(spark, decode_readings_strict, STRICT_CASES) == STRICT_CASES


def test_enveloped_decoding(spark, either_ansi_mode):
    assert decoded(spark, decode_enveloped, ENVELOPE_CASES) == ENVELOPE_CASES


def test_object_detection_matches_stdlib_json_on_fuzzed_payloads(spark):
    rng, payloads = random.Random(1), set()
    for _ in range(5000):
        extra_fields = rng.choice(["", ',"x":1', ',"x":[1.5,{"y":"\\"z"}]'])
        chars = list(make_envelope(latitude='"5.25"', more=extra_fields))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*"{}[]\":,\\ .-e01'\n", ""]
            )
        payloads.add("".join(chars))

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    reasons = {
        payload: row[-1]
        for payload, row in decoded(spark, decode_enveloped, payloads).items()
    }
    assert [
        payload
        for payload in payloads
        if is_json_object(payload) == (reasons[payload] == "not_object")
    ] == []


def test_decoding_ignores_leading_whitespace(spark, odd_dir):
    messages = read_input(spark, odd_dir, "device_messages").collect()
    payloads = {*(row.msg_value for row in messages), *LENIENT_CASES} - {None}
    unpadded = decoded(spark, decode_readings, payloads)
    padded = decoded(spark, decode_readings, [f" {payload}" for payload in payloads])
    assert unpadded == {payload[1:]: row for payload, row in padded.items()}


def test_encode_decode_round_trip(spark, odd_dir):
    readings_df = read_input(spark, odd_dir, "sensor_readings")
    decoded_df = decode_readings_strict(with_raw_value(readings_df).select("raw_value"))
    expected_df = flatten_readings(readings_df).selectExpr("false", *READING_FIELDS)
    assert_same_rows(decoded_df.drop("raw_value"), expected_df)


def test_encoding_escapes_only_what_json_requires(spark):
    readings_df = make_input_df(
        spark, "sensor_readings", [(1, '"\\/\b\n\x01\x7f<é🌡', None, (None, None), -1)]
    )
    expected = '{"deviceId":"\\"\\\\/\\b\\n\\u0001\x7f<é🌡","location":{},"time":-1}'
    assert with_raw_value(readings_df).first().raw_value == expected


def test_filters_on_decoded_columns_do_not_repeat_parsing(spark, odd_dir):
    readings_df = decode_readings(
        read_input(spark, odd_dir, "device_messages"), "msg_value"
    )
    filtered_df = readings_df.filter(
        "reason IS NULL AND temperature > 3 AND epoch_s != 0"
    )
    assert get_physical_plan(filtered_df).count("split(regexp_replace(") == 1


def test_profile_fields_handles_edge_cases(spark):
    nested_payload = '{"n":' * 60 + "1" + "}" * 60
    payloads = [
        f'{{"a.b":1,a:{{b:2}},"s":"{{}}","w":1{"0" * 50}.0,'
        f'"f":1.{"0" * 50}1,"r":{{"x":1}},"r":null}}',
        """{'w':1.5e1,"f":15e-1,"":{"":true},":":"12","l":[{"inner":1}]}""",
        nested_payload,
        make_message() + "}",
    ]
    rows = [(i, 0, "t", None, payload, i, 1) for i, payload in enumerate(payloads)]
    profile_df = profile_fields(
        make_input_df(spark, "device_messages", rows + rows[:1])
    )
    assert_same_rows(
        profile_df.select("field_path", "value_type", "messages"),
        [
            *(
                ("a", "object", 1),
                ("a.b", "whole", 1),
                ("s", "string", 1),
                ("r", "null", 1),
            ),
            *(
                ("w", "whole", 2),
                ("f", "fraction", 2),
                ("", "object", 1),
                (".", "boolean", 1),
            ),
            *((":", "string", 1), ("l", "array", 1), (".".join("n" * 60), "whole", 1)),
            *((".".join("n" * depth), "object", 1) for depth in range(1, 60)),
        ],
    )
