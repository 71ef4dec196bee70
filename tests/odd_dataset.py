"""A small dataset that is as awkward as the schemas allow. All of it is made up for the tests.

One vehicle has a third of the rows. Times move in steps that land exactly on, and one millisecond
beside, the limits that the jobs use. Vehicles wander between partitions, whose offsets coincide.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow.parquet as pq

from signalstate.functions.times import HOUR_MS, MINUTE_MS
from signalstate.payloads import (
    NORMALIZED_PAYLOAD,
    RAW_PAYLOAD,
    PayloadFormat,
    build_state_payload_format,
)
from signalstate.schemas import CATALOG_ENTRY, HISTORY_KEY, SERIES_KEY
from signalstate.sources.dataset import TABLES
from tests.builders import START_MS, make_arrow_table

EVENTS_PER_VEHICLE = {
    "busy": 800,
    "a": 400,
    "A": 400,
    "a ": 300,
    "": 200,
    "Prüf-7": 200,
    None: 80,
    "rare": 6,
    "1": 1,
}
LIMITS_MS = [
    1_000,
    10_000,
    *(minutes * MINUTE_MS for minutes in (1, 5, 10, 15, 30, 60, 120)),
]
OTHER_SENSORS = ["gear", "temp", "fault_code", "Speed", "", None]
SENSORS = ["odometer", "soc", "speed", "ignition_status"] * 5 + OTHER_SENSORS
ODD_INTEGERS = [
    None,
    "",
    "+7",
    "007",
    " 7 ",
    "7\n",
    "\t7",
    "-3",
    "255",
    "12.5",
    "3e1",
    "٧",
    "2147483648",
]
ODD_FLOATS = [None, nan, inf, -inf, -5.0, 0.0, 1e9]
ODD_TIMES = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-03-07T10:00:00",
    "2036-03-07T10:00:00Z",
]
ODD_CLOCKS = [None, 0, -1, 1_772_841_600, 4_102_444_800_000, 2**62]
BROKEN_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "7",
    "ready",
    '{"did": "a"',
    "{'did': 'a'}",
    "{}",
    '{"did": "a", "timestamp": 1.5, "soc": 1.5}',
    '{"did": "a", "float_value": "NaN", "odo": "NaN"}',
]
CATALOG = [
    ("odometer", "odo", "float_value", "0", 0.0, None),
    ("soc", "soc", "int_value", "1", 0.0, 100.0),
    ("speed", "SOC", "int_value", None, None, 180.0),
    ("gear", "did", "string_value", "2", 1.0, 2.0),
    ("temp", "cell.temp (°C)", "no_such_slot", None, None, None),
]


def write_odd_dataset(output_dir: Path, seed: int = 0) -> None:
    """Write each table as a directory of two Parquet files, with rows in random order."""
    rng = random.Random(seed)
    history = list(
        {
            tuple(row[k] for k in HISTORY_KEY): row for row in _generate_events(rng)
        }.values()
    )
    new_events = _generate_events(rng) + rng.sample(history, 50)
    states = [_state(rng, rng.choice([*EVENTS_PER_VEHICLE, "new"])) for _ in range(60)]
    tables = {
        "history_store": history,
        "signal_events": _make_log(rng, new_events),
        "raw_log": _make_log(
            rng, [_make_log_record(rng, row, RAW_PAYLOAD) for row in new_events]
        ),
        "normalized_log": _make_log(
            rng, [_make_log_record(rng, row, NORMALIZED_PAYLOAD) for row in new_events]
        ),
        "state_log": _make_log(
            rng,
            [
                _make_log_record(rng, row, build_state_payload_format())
                for row in states
            ],
        ),
        "state_store": [
            _state(rng, did) for did in ("busy", "a", "", "rare", "1", "retired")
        ],
        "device_snapshots": [_make_snapshot(rng) for _ in range(150)] * 2,
        "lookup_requests": [
            _make_lookup_request(rng, request_id, history) for request_id in range(150)
        ],
        "signal_catalog": [
            dict(zip(CATALOG_ENTRY.fieldNames(), entry)) for entry in CATALOG
        ],
        "recent_history": history[::2],
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(2):
            table = make_arrow_table(TABLES[name], shuffled[part::2])
            pq.write_table(table, table_dir / f"part-{part}.parquet")


def _maybe_replace(
    rng: random.Random, value, replacements: list, probability: float = 0.08
):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_time_text(rng: random.Random, epoch_ms: int) -> str | None:
    zone = timezone(timedelta(minutes=rng.choice([0, 0, 330, -420])))
    timestamp = datetime.fromtimestamp(0, zone) + timedelta(milliseconds=epoch_ms)
    text = timestamp.isoformat(timespec=rng.choice(["auto", "milliseconds"]))
    return _maybe_replace(
        rng, text.replace("+00:00", rng.choice(["Z", "+00:00"])), ODD_TIMES
    )


def _generate_events(rng: random.Random) -> list[dict]:
    return [
        row
        for did, n_events in EVENTS_PER_VEHICLE.items()
        for row in _generate_vehicle_events(rng, did, n_events)
    ]


def _generate_vehicle_events(
    rng: random.Random, did: str | None, n_events: int
) -> Iterator[dict]:
    now, odo, soc = START_MS, 100.0, 25
    for _ in range(n_events):
        now += _maybe_replace(
            rng, rng.choice([0, 0, 0, 500, 500, *LIMITS_MS]), [12 * HOUR_MS], 0.02
        )
        now += _maybe_replace(rng, 0, [1, -now % MINUTE_MS], 0.3)
        sensor = rng.choice(SENSORS)
        odo += _maybe_replace(rng, rng.choice([0, 0, 0, 0.25, 1]), [-40, 900], 0.02)
        soc = min(max(soc + rng.choice([-3, -1, 0, 0, 1, 3]), 10), 40)
        speed = rng.choice([0, 0, 5, 6, 55, 180])
        ignition = rng.randrange(2)
        int_value = {"soc": soc, "speed": speed}.get(sensor, ignition)
        yield {
            "did": did,
            "sensor_name": sensor,
            "device_ts": _maybe_replace(
                rng, now, [*ODD_CLOCKS, now + 70_000, now + HOUR_MS]
            ),
            "value_type": _maybe_replace(
                rng, "0" if sensor == "odometer" else "1", [None, "2"]
            ),
            "string_value": rng.choice([None, "", "D", 'say "hi"\r\n\\ 🔋\x00']),
            "int_value": _maybe_replace(rng, str(int_value), ODD_INTEGERS),
            "float_value": _maybe_replace(rng, odo, ODD_FLOATS),
            "event_time": _random_time_text(rng, now),
            "received_time": _random_time_text(rng, now + rng.randrange(-50, 900)),
            "db_ingestion_time": _random_time_text(rng, now),
            "row_time": now
            + _maybe_replace(rng, 0, [-HOUR_MS, -HOUR_MS - 1, HOUR_MS, 30 * HOUR_MS]),
        }


def _make_log(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    with_duplicates.sort(
        key=lambda row: row["row_time"] + _maybe_replace(rng, 0, [20 * HOUR_MS])
    )
    log, offset, partition = [], 2**62, 0
    for row in with_duplicates:
        previous_partition = partition
        partition = rng.randrange(3)
        if partition <= previous_partition:
            offset += _maybe_replace(rng, 1, [2, 40_000, 2**33])
        log.append({**row, "log_partition": partition, "log_offset": offset})
    return log


def _make_log_record(rng: random.Random, row: dict, fields: PayloadFormat) -> dict:
    json_obj = {}
    for field in rng.sample(fields, len(fields)):
        value = row[field.column]
        is_number = value is not None and not field.is_text
        if rng.random() > 0.03:
            should_quote = is_number and (not isfinite(value) or rng.random() < 0.3)
            json_obj[field.name] = str(value) if should_quote else value
    unknown_fields = [{"DID": "x"}, {"modem": {"did": "x"}}, {"tags": [1, True]}]
    json_obj.update(_maybe_replace(rng, {}, unknown_fields))
    payload = json.dumps(
        json_obj, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "row_time": row["row_time"],
        "record_key": _maybe_replace(rng, row["did"], [None, "", "relay"]),
        "payload": _maybe_replace(rng, payload, BROKEN_PAYLOADS),
    }


def _state(rng: random.Random, did: str | None) -> dict:
    return {
        "did": did,
        "event_time": _random_time_text(rng, START_MS),
        "odo": _maybe_replace(rng, 120.25, ODD_FLOATS, 0.3),
        "soc": rng.choice([None, 0, 55, 80, 255]),
        "speed": rng.choice([None, 0, -3, 55]),
        "ignition": rng.choice([None, 0, 1, 7]),
        "ingestion_time": _random_time_text(rng, START_MS),
        "row_time": START_MS + rng.randrange(HOUR_MS),
    }


def _make_snapshot(rng: random.Random) -> dict:
    return {
        "did": rng.choice([*EVENTS_PER_VEHICLE]),
        "device_ts": _maybe_replace(
            rng, START_MS + 31 * HOUR_MS + 500 * rng.randrange(6), [None, 0, -1]
        ),
        "odo": _maybe_replace(rng, rng.randrange(8_000) / 8, [*ODD_FLOATS, 1e15], 0.3),
        "speed": _maybe_replace(
            rng, rng.uniform(-2, 90), [*ODD_FLOATS, 4.3e9, -0.5], 0.3
        ),
        "soc": _maybe_replace(rng, rng.uniform(0, 100), ODD_FLOATS, 0.3),
        "ignition": rng.choice([None, 0, 1]),
        "received_ts": rng.choice(
            [None, START_MS + 26 * HOUR_MS + rng.randrange(HOUR_MS)]
        ),
    }


def _make_lookup_request(
    rng: random.Random, request_id: int, history: list[dict]
) -> dict:
    row = rng.choice(history)
    series = [
        other
        for other in history
        if all(other[name] == row[name] for name in SERIES_KEY)
    ]
    bounds = sorted(
        (rng.choice(series)["device_ts"] or 0) + rng.choice([-1, 0, 0, 1]) for _ in "ab"
    )
    return {
        "request_id": request_id,
        "did": _maybe_replace(rng, row["did"], [None, "unknown"]),
        "sensor_name": row["sensor_name"],
        "from_ts": _maybe_replace(
            rng, bounds[0], [None, bounds[1], bounds[1] + 5 * HOUR_MS], 0.3
        ),
        "to_ts": _maybe_replace(rng, bounds[1], [None], 0.2),
    }
