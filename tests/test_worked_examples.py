"""Check queries against hand-computed results on small synthetic inputs at boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.odd_tables import UUID, append_data_file, make_flat_message
from tests.support import QUERIES, assert_same_rows, make_reading_rows

DAY, MICROS = 86_400, 10**6
JAN_1, JAN_2, JAN_3 = (date(1970, 1, day) for day in (1, 2, 3))
# Local midnight, in epoch seconds, of the 23-hour day on which DST began in Berlin.
DST_START_DAY = 1_585_436_400


def readings(**series):
    return {"sensor_readings": make_reading_rows(series)}


def make_message_rows(*messages, form="{}"):
    """Build rows for partition 0 from (offset, payload, arrival time in epoch seconds) tuples."""
    return [
        (offset, 0, "t", None, form.format(payload), arrived_s * MICROS, 1)
        for offset, payload, arrived_s in messages
    ]


def enveloped(*messages):
    return make_message_rows(*messages, form='{{"data":{}}}')


def text(epoch_s, temperature=20, place=(1, 2)):
    return make_flat_message("a", temperature, place, epoch_s)


def stored(row_key, raw_value=None, device="a", temperature="20"):
    return row_key, raw_value, device, temperature, "1", "2", "1970-01-01T00:00:01.000"


# Query name -> (input tables, expected rows).
EXAMPLES = {
    "rolling_temperature": (
        readings(a=[(DAY - 1, 10), (DAY + 3598, 20), (DAY + 3599, 40)]),
        [
            ("a", DAY - 1, 10, 1, 10, 10, 10.0),
            ("a", DAY + 3598, 20, 2, 10, 20, 15.0),
            ("a", DAY + 3599, 40, 2, 20, 40, 30.0),
        ],
    ),
    "temperature_jumps": (
        readings(a=[(DAY - 1, 20), (DAY + 299, 5), (DAY + 300, 19), (DAY + 601, 99)]),
        [("a", DAY + 299, 5, 20, -15, 300)],
    ),
    "resample_temperature": (
        readings(a=[(-100, 0), (300, 8), (2101, 50)], b=[(0, 0), (1800, 6)]),
        [("a", 0, 2.0, True), ("a", 300, 8.0, False)]
        + [("b", 300 * step, float(step), 0 < step < 6) for step in range(7)],
    ),
    "time_weighted_temperature": (
        readings(a=[(0, 20), (DAY - 600, 80)]),
        [("a", JAN_1, 2400, 35.0, 600), ("a", JAN_2, 1200, 80.0, 1200)],
    ),
    "temperature_outliers": (
        readings(a=enumerate([20, 20, 20, 25, 26]), b=enumerate([0, 3, 4, 7, 13, 40])),
        [("a", 4, 26, 20.0, 0.0), ("b", 5, 40, 5.5, 4.0)],
    ),
    "readings_with_position": (
        readings(a=[(DAY - 2, 1), (DAY + 3599, 2), (DAY + 3600, 3)])
        | {
            "envelope_messages": enveloped(
                (0, text(DAY - 1), 0), (1, text(DAY, place=(0, 0)), 0)
            )
        },
        [
            ("a", DAY - 2, 1, None, None, None),
            ("a", DAY + 3599, 2, DAY - 1, Decimal(1), Decimal(2)),
            ("a", DAY + 3600, 3, None, None, None),
        ],
    ),
    "offset_gaps": (
        {
            "device_messages": make_message_rows(
                (5, "", 1), (6, "", 2), (6, "", 2), (8, "", 3), (2**16, "", 4)
            )
        },
        [
            (0, 7, 7, 1, 2 * MICROS, 3 * MICROS),
            (0, 9, 65_535, 65_527, 3 * MICROS, 4 * MICROS),
        ],
    ),
    "reader_lag": (
        {
            "device_messages": make_message_rows(
                (5, "", 1), (8, "", 3), (200_000, "", 2)
            ),
            "saved_offsets": [
                (1, "inside", 0, 6, 0),
                (2, "inside", 0, 99, None),
                (1, "in a hole", 0, 100_000, 0),
                (1, "done", 0, 200_001, 0),
                (1, "elsewhere", 1, 5, 0),
            ],
        },
        [
            ("inside", 0, 6, 200_000, 2, 2 * MICROS, 199_993),
            ("in a hole", 0, 100_000, 200_000, 1, 2 * MICROS, 100_000),
            ("done", 0, 200_001, 200_000, 0, None, 0),
            ("elsewhere", 0, None, 200_000, 3, MICROS, 0),
        ],
    ),
    "arrival_delay": (
        {
            "device_messages": make_message_rows(
                *(
                    (offset, text(epoch_s), 100 + offset)
                    for offset, epoch_s in enumerate([105, 90, 105, 0, 4])
                )
            )
        },
        [("a", 4, -5, -3, 100, 100, 2)],
    ),
    "fleet_activity": (
        readings(
            a=[(DAY - 1, 1), (DAY, None)], b=[(0, 1), (2 * DAY, 1)], c=[(2 * DAY, 1)]
        ),
        [(JAN_1, 2, 2, 0, 0), (JAN_2, 1, 0, 0, 1), (JAN_3, 2, 1, 1, 1)],
    ),
    "daily_max_local_zone": (
        readings(
            a=[
                (DST_START_DAY + s, t)
                for s, t in [(-1, 9), (0, 5), (82_799, 5), (82_800, 7)]
            ]
        ),
        [
            ("a", date(2020, 3, 28), 1, 9, DST_START_DAY - 1, 1, 2),
            ("a", date(2020, 3, 29), 2, 5, DST_START_DAY, 1, 2),
            ("a", date(2020, 3, 30), 1, 7, DST_START_DAY + 82_800, 1, 2),
        ],
    ),
    "hottest_devices_per_day": (
        readings(**dict.fromkeys("abcdefghij", [(0, 30)]), k=[(0, 30), (DAY, 28)]),
        [(JAN_1, rank, device, 30, None) for rank, device in enumerate("abcdefghij", 1)]
        + [(JAN_2, 1, "k", 28, -2)],
    ),
    "temperature_rollup": (
        readings(a=[(3599, 10), (3600, 20)], b=[(0, 60)]),
        [
            ("device_hour", "a", JAN_1, 0, 1, 1, 10, 10, 10.0),
            ("device_hour", "a", JAN_1, 1, 1, 1, 20, 20, 20.0),
            ("device_hour", "b", JAN_1, 0, 1, 1, 60, 60, 60.0),
            ("device_day", "a", JAN_1, None, 2, 1, 10, 20, 15.0),
            ("device_day", "b", JAN_1, None, 1, 1, 60, 60, 60.0),
            ("device", "a", None, None, 2, 1, 10, 20, 15.0),
            ("device", "b", None, None, 1, 1, 60, 60, 60.0),
            ("day", None, JAN_1, None, 3, 2, 10, 60, 30.0),
            ("fleet", None, None, None, 3, 2, 10, 60, 30.0),
        ],
    ),
    "audit_stored_rows": (
        {
            "stored_rows": [
                stored("a_1", text(1)),
                stored("a_2", text(1), None, " 20"),
                stored("x"),
            ]
        },
        [("a_2", ["row_key", "device_id", "temperature"]), ("x", ["raw_value"])],
    ),
    "device_id_audit": (
        {
            "stored_rows": [
                stored(str(key), device=device)
                for key, device in enumerate(
                    [UUID, UUID, f" {UUID.upper()}", UUID[1:], None]
                )
            ]
        },
        [
            (UUID, 2, UUID, True, 2, 3),
            (f" {UUID.upper()}", 1, UUID, False, 2, 3),
            (UUID[1:], 1, None, False, 1, 1),
        ],
    ),
    "reconcile_topic_with_store": (
        {
            "device_messages": make_message_rows(
                (0, text(1), 0), (1, text(2), 0), (2, text(2, 5), 0), (3, text(3), 0)
            ),
            "stored_rows": [
                stored("a_1", text(1)),
                stored("a_2", text(2)),
                stored("x"),
            ],
        },
        [("a", 1, 1, 1, 1)],
    ),
    "payload_field_census": (
        {
            "device_messages": make_message_rows(
                (0, '{"a":["]",[{"b":[1]}]],"[c]":"[1]"}', 1), (1, "{a:[]}", 2)
            )
        },
        [("a", "array", 2, MICROS, 2 * MICROS), ("[c]", "string", 1, MICROS, MICROS)],
    ),
    "stream_heat_episodes": (
        readings(
            a=[(0, 79), (1, 80), (DAY, 75), (DAY + 1, 90), (3 * DAY, 74), (4 * DAY, 81)]
        ),
        [("a", 1, 3 * DAY, 3, 90), ("a", 4 * DAY, None, 1, 81)],
    ),
    "stream_hourly_close": (
        {
            "device_messages": make_message_rows(
                (0, text(5, 99), 5),
                (1, text(5, 30), 4199),
                (2, text(5, 10), 4200),
                (3, text(3600), 7800),
            )
        },
        [("a", 0, 1, 30, 1), ("a", 3600, 0, None, 1)],
    ),
    "stream_match_topics": (
        {
            "envelope_messages": enveloped(
                *((epoch_s, text(epoch_s), 1000) for epoch_s in (1, 2, 3))
            ),
            "device_messages": make_message_rows(
                (0, text(1), 400),
                (1, text(2), 400),
                (2, text(2, 7), 1600),
                (3, text(3), 1601),
            ),
        },
        [
            (0, 1, "a", 1, 20, 20, "same"),
            (0, 2, "a", 2, 20, 7, "different"),
            (0, 3, "a", 3, 20, None, "unmatched"),
        ],
    ),
}


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    """Yield a future per example. They run concurrently because each leaves most cores idle."""

    def run_example(name, data_dir):
        for table, rows in EXAMPLES[name][0].items():
            append_data_file(data_dir, table, rows)
        return QUERIES[name](spark.newSession(), str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(running, name):
    assert_same_rows(running[name].result(), EXAMPLES[name][1])
