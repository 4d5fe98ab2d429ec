"""Small input tables that sit on every border the jobs have. All of it is made up for the tests.

Steps in time are exactly at and just beyond each threshold, series cross midnight and the epoch,
values reach the ends of their types, arrivals tie, and rows repeat and come in no order.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FILES_PER_TABLE = 3

APRIL_4_EPOCH_SECONDS = 1_585_958_400
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

UUID = "5d0c7be2-93a4-4f18-b6c1-27e8a40d9f53"
DEVICE_IDS = [
    UUID,
    UUID.upper(),
    f"{UUID} ",
    "",
    "rack_7_12",
    'bay "9"\\',
    "é",
    "é",
    "￮",
    "🌡",
]
TIME_STEPS_SECONDS = [
    1,
    1,
    2,
    60,
    299,
    300,
    301,
    900,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    21_600,
    21_601,
]
TEMPERATURES = [
    -127,
    -5,
    0,
    9,
    24,
    74,
    75,
    79,
    80,
    85,
    99,
    200,
    999,
    INT_MAX,
    -INT_MAX - 1,
    None,
]
COORDINATES = [
    (47, 8),
    (47, 8),
    (0, 0),
    (-90, 180),
    (91, 0),
    (None, 8),
    (LONG_MAX, -LONG_MAX - 1),
    None,
]
PRECISE_COORDINATES = [
    *(
        ("47.004999999999999999", "8.5"),
        ("47.01", "8.5"),
        ("-0.05", "-0.4"),
        ("0.0", "0"),
    ),
    *(
        ("0", "179.9999"),
        ("0", "-179.9999"),
        ("90", "-180"),
        ("90.000000000000001", "1"),
    ),
    *(("NaN", "1"), ("1,5", "1000"), ("-2.5", None), ("12.345678", "-99.5")),
]
DST_GAP = 1_583_634_600
EDGE_CASE_EPOCH_SECONDS = [
    None,
    0,
    -1,
    FIRST_SECOND,
    FIRST_SECOND - 1,
    LAST_SECOND - 7200,
    LONG_MAX,
    DST_GAP,
]
DELAYS_US = [
    0,
    0,
    1,
    60 * 10**6,
    60 * 10**6 + 1,
    600 * 10**6,
    600 * 10**6 + 1,
    4200 * 10**6,
    -5,
]
MALFORMED_MESSAGES = [
    None,
    "",
    " \t\r\n",
    "null",
    "[]",
    "boot ok",
    '{"deviceId":"a","temp',
    "{}",
    '{"data":1}',
]

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG, _TEXT = pa.int64(), pa.string()
_MESSAGE_SCHEMA = {
    "msg_offset": _LONG,
    "msg_partition": _LONG,
    "topic": _TEXT,
    "msg_key": _TEXT,
    "msg_value": _TEXT,
    "arrived_at": _TIMESTAMP,
    "stamp_type": pa.int32(),
}
_CELL_NAMES = [
    "raw_value",
    "device_id",
    "temperature",
    "latitude",
    "longitude",
    "time_text",
]
TABLE_SCHEMAS = {
    "device_messages": _MESSAGE_SCHEMA,
    "envelope_messages": _MESSAGE_SCHEMA,
    "sensor_readings": {
        "reading_id": _LONG,
        "device_id": _TEXT,
        "temperature": pa.int32(),
        "coords": pa.struct([("latitude", _LONG), ("longitude", _LONG)]),
        "epoch_s": _LONG,
    },
    "stored_rows": dict.fromkeys(["row_key", *_CELL_NAMES], _TEXT),
    "stored_cells": {
        **dict.fromkeys(["row_key", "col_family", "qualifier"], _TEXT),
        "written_at": _TIMESTAMP,
        "cell_value": _TEXT,
    },
    "saved_offsets": {
        "batch_id": _LONG,
        "reader": _TEXT,
        "msg_partition": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIMESTAMP,
    },
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Timestamps are in microseconds."""
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name]))


def append_data_file(data_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Append rows to a table in the data directory as one Parquet file, and return the table path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )
    return str(table_dir)


def make_flat_message(device_id, temperature, coords, epoch_s) -> str:
    """Serialize a reading as a JSON message in the flat format."""
    location = coords and {"latitude": coords[0], "longitude": coords[1]}
    fields = {
        "deviceId": device_id,
        "temperature": temperature,
        "location": location,
        "time": epoch_s,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> Path:
    """Generate all six input tables and write them to the data directory."""
    rng = random.Random(seed)
    readings = _readings(rng)
    flat_messages, envelope_messages = _generate_messages(rng, readings)
    tables = {
        "sensor_readings": [
            (i * 7 - 50, *reading) for i, reading in enumerate(readings)
        ],
        "device_messages": flat_messages,
        "envelope_messages": envelope_messages,
        "stored_cells": _generate_cells(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    tables |= {
        "stored_rows": _rows(rng, readings),
        "saved_offsets": _generate_offsets(rng, flat_messages),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            append_data_file(data_dir, name, rows[file_index::FILES_PER_TABLE])
    return data_dir


def _readings(rng: random.Random) -> list[tuple]:
    readings = []
    for i, device_id in enumerate([*DEVICE_IDS, None]):
        epoch_s, temperature = (
            -90_000 if device_id == "" else APRIL_4_EPOCH_SECONDS - 90_000
        ), 20
        for _ in range(400 if i == 0 else 70):
            epoch_s += rng.choice(TIME_STEPS_SECONDS)
            if rng.random() < 0.2:
                epoch_s += -epoch_s % 900
            if rng.random() < (0.08 if i % 2 else 0.5):
                temperature = rng.choice(TEMPERATURES)
            coords = COORDINATES[0] if rng.random() < 0.7 else rng.choice(COORDINATES)
            readings.append((device_id, temperature, coords, epoch_s))
        readings.append(
            (
                device_id,
                81,
                COORDINATES[0],
                EDGE_CASE_EPOCH_SECONDS[i % len(EDGE_CASE_EPOCH_SECONDS)],
            )
        )
    readings += [
        (device_id, rng.choice(TEMPERATURES), rng.choice(COORDINATES), epoch_s)
        for device_id, _, _, epoch_s in rng.sample(readings, 120) + readings[:1] * 40
    ]
    rng.shuffle(readings)
    return readings


def _generate_messages(
    rng: random.Random, readings: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    flat_records, envelope_records = [], []
    for device_id, temperature, coords, epoch_s in readings:
        sent_us = (
            epoch_s
            if epoch_s and abs(epoch_s - APRIL_4_EPOCH_SECONDS) < 10**7
            else APRIL_4_EPOCH_SECONDS
        ) * 10**6
        candidate_coords = PRECISE_COORDINATES[DEVICE_IDS.index(device_id or "") :][:3]
        envelope = f'{{"data":{make_flat_message(device_id, temperature, rng.choice(candidate_coords), epoch_s)}}}'
        raw_temperature = rng.choice(
            [temperature] * 12 + [str(temperature), 21.0, 21.5, True, [1]]
        )
        payload = make_flat_message(device_id, raw_temperature, coords, epoch_s)
        variants = [
            payload.replace('"time"', "time"),
            payload.replace('"time"', "'time'"),
            payload[:-1]
            + ',"radio":{"time":1.5,"band":{"5g":false}},"tags":[{"a":1}]}',
            json.dumps(json.loads(payload), indent=1, sort_keys=True),
            make_flat_message(
                device_id, raw_temperature, (LONG_MAX - 9, 1), epoch_s
            ).replace("798,", "798.25,", 1),
            envelope,
            rng.choice(MALFORMED_MESSAGES),
        ]
        payload = payload if rng.random() < 0.7 else rng.choice(variants)
        key = rng.choice([device_id] * 6 + [None, DEVICE_IDS[4]])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            flat_records.append((key, payload, sent_us + rng.choice(DELAYS_US)))
        if rng.random() < 0.5:
            payload = rng.choice([envelope] * 10 + [payload])
            envelope_records.append(
                (device_id, payload, sent_us + rng.choice(DELAYS_US))
            )
    return _generate_topic_rows(rng, "flat", flat_records), _generate_topic_rows(
        rng, "wrapped", envelope_records
    )


def _generate_topic_rows(
    rng: random.Random, topic: str, records: list[tuple]
) -> list[tuple]:
    """Assign partitions and offsets. Offsets have small and large gaps and only roughly follow arrival order."""
    offsets, rows = [0, 2**18 - 40, 2**40], []
    for record in sorted(records, key=lambda r: r[2] + rng.randrange(3600 * 10**6)):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 60 + [2, 5, 2**18, 2**21])
        rows.append((offsets[partition], partition, topic, *record, 1))
    return rows


def _rows(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    edge_case_numbers = [
        " 21 ",
        "+021",
        "21.5",
        "n/a",
        "",
        None,
        "2147483648",
        "\t5",
        "5\n",
        "٥",
        "null",
    ]
    edge_case_times = [
        None,
        "2020-02-30T00:00:00.000",
        "04/04/2020",
        "2020-04-04",
        "0000-01-01T00:00:00.000",
    ]
    rows_by_key = {
        key: (key, *[None] * 6)
        for key in ("", "lone", "lone_", "x_+5", f"x_{LONG_MAX}0")
    }
    for device_id, temperature, coords, epoch_s in rng.sample(readings, 400):
        if epoch_s is None or abs(epoch_s) > 2**33:
            continue
        epoch_s -= rng.choice([0, 0, 8 * 86_400])
        utc_offset_s = rng.choice([0] * 6 + [3600, -34_200, -60, 30, 64_800, 64_860])
        local_time = (
            datetime(1970, 1, 1) + timedelta(seconds=epoch_s + utc_offset_s)
        ).isoformat()
        cells = [
            rng.choice(
                [make_flat_message(device_id, temperature, coords, epoch_s)] * 9
                + MALFORMED_MESSAGES[:2]
            ),
            device_id,
            *(
                (
                    rng.choice(edge_case_numbers)
                    if rng.random() < 0.15
                    else json.dumps(number)
                )
                for number in (temperature, *(coords or (None, None)))
            ),
            rng.choice(
                [f"{local_time}.000"] * 30
                + [f"{local_time}Z", f"{local_time}.500", *edge_case_times]
            ),
        ]
        rows_by_key[f"{device_id}_{epoch_s}"] = (f"{device_id}_{epoch_s}", *cells)
    return list(rows_by_key.values())


def _generate_cells(rng: random.Random) -> list[tuple]:
    columns = [
        ("rawdata", "rawValue"),
        ("data", "rawValue"),
        ("data", "note"),
        ("Data", "time"),
    ]
    columns += [
        ("data", qualifier)
        for qualifier in ("deviceId", "temperature", "latitude", "time")
    ]
    timestamps_us = count(APRIL_4_EPOCH_SECONDS * 10**6, 999_999)
    return [("unmapped", "data", "note", 1, "x")] + [
        (
            row_key,
            *rng.choice(columns),
            next(timestamps_us),
            rng.choice(["1", "1", "1", "1 ", "", "null"]),
        )
        for row_key in rng.choices([*DEVICE_IDS, *DEVICE_IDS[:1] * 8], k=400)
    ]


def _generate_offsets(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        (1, "never_done", 0, 5, None),
        (1, "elsewhere", 9, 5, 1),
        (1, "ahead", 2, 2**50, 1),
    ]
    rows += [(1, "behind", 1, 3, 1)]
    for reader, partitions in {
        "store_writer": [0, 2],
        "Store_Writer": [0, 1, 2],
    }.items():
        for partition in partitions:
            partition_offsets = [
                offset
                for offset, msg_partition, *_ in messages
                if msg_partition == partition
            ]
            for batch_id in range(4):
                committed_at = None if batch_id == 3 else 100 - batch_id
                rows.append(
                    (
                        batch_id,
                        reader,
                        partition,
                        rng.choice(partition_offsets),
                        committed_at,
                    )
                )
    return rows
