"""Decoding and encoding JSON payloads. The damaged payloads here are made up for the tests."""

import json
import random
from collections import Counter
from math import isfinite

import pytest

from signalstate.operators.decode import accepted, decode, rejected, recover_rejects
from signalstate.operators.logs import profile_fields
from signalstate.payloads import (
    NORMALIZED_PAYLOAD,
    RAW_PAYLOAD,
    get_payload_columns,
    build_state_payload_format,
)
from signalstate.plans.formats.jobs import encode_keyed_json, export_documents
from signalstate.sources.dataset import read_table
from tests import brute_force
from tests.builders import START_MS, make_json_log, collect_sorted_tuples


def unicode_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


FIELD_NAMES = [
    *(field.name for field in RAW_PAYLOAD),
    "DID",
    "",
    " ",
    "_unparsed",
    "Größe",
    "a.b",
    unicode_escape("d") + "id",
    r"quo\"te ",
    "back\\\\",
    unicode_escape('"') + " x",
]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "7",
    "-7",
    "1.50",
    "-0.0",
    "1e3",
    "1E+2",
    "1e999",
    "0.0001",
    "12345678901234567890123",
    '"7"',
    '" +7 "',
    '"12.5"',
    '"NaN"',
    '""',
    '" "',
    '"n/a"',
    '"é🔋"',
    r'"say \"hi\"\n"',
    r'"\\"',
    r'"\": 1.50, \"x"',
    '"[1, 2]"',
    '"{"',
    '"-0,"',
    '"true"',
    f'"{unicode_escape("é")}"',
    "[]",
    "{ }",
    "[1.0, [ 2 ,{}], null]",
    '{"did" : "inner", "did": 1.10}',
    r'[ "]", "\"}" ]',
    "[" * 40 + " " + "]" * 40,
]
INVALID_JSON_VALUES = [
    "NaN",
    "01",
    "+1",
    ".5",
    "1.",
    "'x'",
    "tru",
    '"a\tb"',
    r'"\q"',
    "[1,]",
    '{"a"}',
    "1/**/",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "null",
    "7",
    '"x"',
    "[]",
    '[{"did": "a"}]',
    "{'did': 'a'}",
]


def random_payload(rng: random.Random) -> str:
    def random_space() -> str:
        return rng.choice(["", "", " ", "\n\t"])

    def random_member() -> str:
        value = rng.choice(INVALID_JSON_VALUES if rng.random() < 0.02 else JSON_VALUES)
        return f'{random_space()}"{rng.choice(FIELD_NAMES)}"{random_space()}:{random_space()}{value}{random_space()}'

    body = ",".join(random_member() for _ in range(rng.randrange(6)))
    payload = f"{random_space()}{{{body}}}" + rng.choice(
        ["", "", "\n", ' "junk', '{"did": 2.50}', "]]}"]
    )
    return payload[: rng.randrange(len(payload))] if rng.random() < 0.05 else payload


@pytest.fixture(scope="module")
def payloads() -> list[str | None]:
    rng = random.Random(7)
    large_payload = json.dumps(
        {"string_value": 'cell "7"\n' * 5_000, "int_value": [1.5] * 500}
    )
    return [
        *NON_OBJECT_PAYLOADS,
        large_payload,
        *(random_payload(rng) for _ in range(4_000)),
    ]


def expected_row(payload: str | None) -> tuple:
    """Return the expected RAW_PAYLOAD field values and the rejection reason (None if valid)."""
    null_fields = (None,) * len(RAW_PAYLOAD)
    members = brute_force.members(payload)
    if members is None:
        return (
            *null_fields,
            "not_object" if (payload or "").strip(" \t\r\n") else "empty",
        )
    values = {
        name: value if value is None or isinstance(value, str) else raw_text
        for name, (value, raw_text) in members.items()
    }
    numeric_fields = (
        (
            "timestamp",
            brute_force.parse_integer(values.get("timestamp"), 64),
            "bad_timestamp",
        ),
        (
            "float_value",
            brute_force.parse_decimal(values.get("float_value")),
            "bad_float",
        ),
    )
    for name, parsed_value, reason in numeric_fields:
        if parsed_value is None and values.get(name) is not None:
            return (*null_fields, reason)
        values[name] = parsed_value
    return (*(values.get(field.name) for field in RAW_PAYLOAD), None)


def test_decode_matches_reference_json_parser(spark, payloads):
    decoded_df = decode(make_json_log(spark, payloads))
    rows = collect_sorted_tuples(
        decoded_df, "log_offset", *get_payload_columns(RAW_PAYLOAD), "reason"
    )
    assert len(rows) == len(payloads)
    for payload, row in zip(payloads, rows):
        assert row[1:] == expected_row(payload), payload


def test_every_record_is_either_accepted_or_rejected(spark, payloads):
    decoded_df = decode(make_json_log(spark, payloads))
    rejected_rows = collect_sorted_tuples(rejected(decoded_df), "log_offset", "payload")
    assert rejected_rows == [
        (offset, payload)
        for offset, payload in enumerate(payloads)
        if expected_row(payload)[-1]
    ]
    assert accepted(decoded_df).count() == len(payloads) - len(rejected_rows)


def test_recover_rejects_repairs_only_unambiguous_payloads(spark):
    malformed_payloads = [
        "{'did': 'a', 'timestamp': 1}",
        '[{"did": "b", "float_value": 1.5}, {}, {"did": "c"}]',
        '{"did": "d", "timestamp": "2026-03-07T01:00:00+01:00"}',
        '{"did": "e", "float_value": "12,5"}',
        '{"did": "f", "float_value": "12,500"}',
        '{"did": "g", "timestamp": "soon"}',
        '{"did": "h", "float_value": 12',
        '[{"did": "i"}, {"did": "cut',
        '{"did": "valid"}',
        None,
    ]
    recovered_df = recover_rejects(
        rejected(decode(make_json_log(spark, malformed_payloads)))
    )
    assert collect_sorted_tuples(
        recovered_df, "did", "item_no", "rejected_as", "device_ts", "float_value"
    ) == [
        ("a", 0, "not_object", 1, None),
        ("b", 0, "not_object", None, 1.5),
        ("c", 2, "not_object", None, None),
        ("d", 0, "bad_timestamp", START_MS, None),
        ("e", 0, "bad_float", None, 12.5),
    ]


def test_field_profile_matches_reference_json_parser(spark, payloads):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (name, json_types.get(type(value), "number"))
        for payload in payloads
        for name, (value, _) in (brute_force.members(payload) or {}).items()
    )
    profile_rows = profile_fields(make_json_log(spark, payloads)).collect()
    assert {
        (row.field_name, row.json_kind): row.n_records for row in profile_rows
    } == expected


def expected_payload(row: dict, fields) -> dict:
    """Return the expected payload for a row, with non-finite floats replaced by None."""
    values = {field.name: row[field.column] for field in fields}
    return {
        k: None if isinstance(v, float) and not isfinite(v) else v
        for k, v in values.items()
    }


def test_event_encoding_round_trips(spark, data_dir):
    events = read_table(spark, data_dir, "signal_events").collect()
    events_by_position = {
        (event.log_partition, event.log_offset): event for event in events
    }
    for record in encode_keyed_json(spark, data_dir).collect():
        event = events_by_position.pop((record.log_partition, record.log_offset))
        event_with_ingestion_time = {
            **event.asDict(),
            "db_ingestion_time": record.db_ingestion_time,
        }
        expected = expected_payload(event_with_ingestion_time, NORMALIZED_PAYLOAD)
        assert json.loads(record.payload) == expected
        assert brute_force.instant(record.db_ingestion_time) == event.row_time
        assert (record.record_key, record.device_ts) == (event.did, event.device_ts)
        for value_column in ("string_value", "int_value", "float_value"):
            assert record[value_column] == expected[value_column]
    assert not events_by_position


def test_exported_documents_include_every_stored_row(spark, data_dir):
    expected = {}
    for row in read_table(spark, data_dir, "history_store").collect():
        document_id = {
            "did": row.did,
            "sensor_name": row.sensor_name,
            "timestamp": row.device_ts,
        }
        key = ("history", *document_id.values(), row.event_time, row.db_ingestion_time)
        expected[key] = {
            "_id": document_id,
            **expected_payload(row, NORMALIZED_PAYLOAD),
        }
    for row in read_table(spark, data_dir, "state_store").collect():
        key = ("state", row.did, None, None, row.event_time, row.ingestion_time)
        expected[key] = {
            "_id": {"did": row.did},
            **expected_payload(row, build_state_payload_format()),
        }

    exported_rows = export_documents(spark, data_dir).collect()
    assert len(exported_rows) == len(expected)
    assert {row[:-1]: json.loads(row.doc_json) for row in exported_rows} == expected
