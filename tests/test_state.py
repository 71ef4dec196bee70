"""Tests for state and history operators using short, hand-written logs."""

import json

import pytest

from signalstate.functions.ranking import Recency
from signalstate.operators import catalog
from signalstate.operators.decode import accepted, decode
from signalstate.operators.history import deduplicate
from signalstate.operators.keyed import latest_per_key
from signalstate.operators.snapshots import explode_snapshots
from signalstate.operators.state import (
    latest_state,
    compute_state_and_rejects,
    state_changelog,
)
from signalstate.schemas import (
    ARRIVAL,
    HISTORY,
    HISTORY_KEY,
    POSITION_COLUMNS,
    SNAPSHOT,
)
from signalstate.signals import SLOT_TAGS, SPEED, Signal
from signalstate.sources.dataset import read_table
from tests import brute_force
from tests.builders import (
    START_MS,
    make_event_log,
    make_df,
    make_json_log,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows

SIGNALS = ("odo", "soc", "speed", "ignition")

# One vehicle reports each signal twice. Fields: sensor, value, device time, event time and log
# time (times as MM:SS.mmm). The second speed reading has an earlier event time than the first,
# and both ignition events have the same device time.
DRIVE_EVENTS = [
    ("odometer", 101.5, "07:15.000", "07:15.000", "07:16.334"),
    ("soc", 100, "07:15.234", "07:15.234", "07:17.334"),
    ("speed", 25, "07:16.061", "07:16.061", "07:18.334"),
    ("ignition_status", 1, "07:16.985", "07:16.985", "07:18.363"),
    ("odometer", 102.5, "08:35.000", "08:35.000", "08:36.363"),
    ("soc", 100, "08:35.563", "08:35.563", "08:36.663"),
    ("speed", 65, "08:36.663", "06:36.663", "08:37.663"),
    ("ignition_status", 1, "07:16.985", "08:36.663", "08:37.663"),
]


def that_morning(minutes_and_seconds: str) -> str:
    return f"2025-10-27T10:{minutes_and_seconds}Z"


@pytest.fixture(scope="module")
def drive(spark):
    """Return DRIVE_EVENTS decoded from JSON with quoted timestamps and zero in unused value slots."""
    records = []
    for offset, (sensor, value, *times) in enumerate(DRIVE_EVENTS):
        device_time, event_time, log_time = map(that_morning, times)
        value_slot = "float_value" if sensor == "odometer" else "int_value"
        payload = {"did": "981", "name": sensor, "float_value": 0, "int_value": "0"}
        payload[value_slot] = value
        payload.update(
            timestamp=str(brute_force.instant(device_time)), eventTime=event_time
        )
        payload.update(
            value_type=SLOT_TAGS[value_slot], string_value="", receivedTime=log_time
        )
        records.append((0, offset, brute_force.instant(log_time), json.dumps(payload)))
    log_schema = "log_partition int, log_offset bigint, row_time bigint, payload string"
    return accepted(decode(spark.createDataFrame(records, log_schema)))


def test_latest_state_merges_signals_into_one_row(drive):
    assert collect_sorted_tuples(latest_state(drive.filter("log_offset < 4"))) == [
        ("981", that_morning("07:16.985"), 101.5, 100, 25, 1, that_morning("07:18.363"))
    ]


def test_history_preserves_event_fields(drive):
    expected = [
        ("ignition_status", 1761559636985, "1", "", "1", 0.0, "07:16.985", "07:18.363"),
        ("odometer", 1761559635000, "0", "", "0", 101.5, "07:15.000", "07:16.334"),
        ("soc", 1761559635234, "1", "", "100", 0.0, "07:15.234", "07:17.334"),
        ("speed", 1761559636061, "1", "", "25", 0.0, "07:16.061", "07:18.334"),
    ]
    assert collect_sorted_tuples(
        deduplicate(drive.filter("log_offset < 4")), *HISTORY.fieldNames()
    ) == [
        ("981", *fields, *map(that_morning, (event_time, log_time, log_time)))
        for *fields, event_time, log_time in expected
    ]


@pytest.mark.parametrize(
    ("recency", "speed"), [(Recency.ARRIVAL, 65), (Recency.EVENT_TIME, 25)]
)
def test_late_reading_updates_state_only_when_ordered_by_arrival(drive, recency, speed):
    assert collect_sorted_tuples(latest_state(drive, recency=recency)) == [
        (
            "981",
            that_morning("08:36.663"),
            102.5,
            100,
            speed,
            1,
            that_morning("08:37.663"),
        )
    ]


def test_duplicate_key_replaces_history_row(drive):
    history = collect_sorted_tuples(
        deduplicate(drive), "log_offset", "versions", "db_ingestion_time"
    )
    assert history == [
        (n, 1 + (n == 7), that_morning(DRIVE_EVENTS[n][-1]))
        for n in (0, 1, 2, 4, 5, 6, 7)
    ]


def test_preaggregating_hot_keys_preserves_rows_and_order(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "signal_events")
    preaggregated_df = deduplicate(events_df, flood_copies=2)
    assert_same_rows(preaggregated_df, deduplicate(events_df))
    keys = [
        tuple(row[name] for name in HISTORY_KEY) for row in preaggregated_df.collect()
    ]
    assert keys == collect_sorted_tuples(preaggregated_df, *HISTORY_KEY)


def test_changelog_populates_state_incrementally(drive):
    assert collect_sorted_tuples(state_changelog(drive), "log_offset", *SIGNALS)[
        :4
    ] == [
        (0, 101.5, None, None, None),
        (1, 101.5, 100, None, None),
        (2, 101.5, 100, 25, None),
        (3, 101.5, 100, 25, 1),
    ]


def test_last_changelog_row_matches_latest_state(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "signal_events")
    last_rows_df = latest_per_key(state_changelog(events_df), ["did"], ARRIVAL).drop(
        *POSITION_COLUMNS
    )
    assert_same_rows(last_rows_df, latest_state(events_df))


def test_state_ignores_invalid_readings_and_rejects_malformed_json(spark):
    # The truncated record is synthetic.
    payloads = [
        '{"did": "junk", "name": "speed", "int_value": "40"}',
        '{"did": "junk", "name": "speed", "int_value": "n/a"}',
        '{"did": "zero", "name": "speed", "int_value": "40"}',
        '{"did": "zero", "name": "speed", "int_value": 0}',
        '{"did": "case", "name": "Speed", "int_value": "9"}',
        '{"did": "slot", "name": "speed", "float_value": 9, "value": 45}',
        '{"name": "speed", "int_value": "50"}',
        '{"did": "cut", "na',
    ]
    state_df, rejects_df = compute_state_and_rejects(make_json_log(spark, payloads))
    assert collect_sorted_tuples(state_df, "did", "speed") == [
        ("case", None),
        ("junk", 40),
        ("slot", None),
        ("zero", 0),
    ]
    assert collect_sorted_tuples(rejects_df, "log_offset", "payload", "reason") == [
        (7, payloads[7], "not_object")
    ]


def test_snapshot_round_trips_through_exploded_events(spark):
    snapshot = {
        "did": "a",
        "device_ts": START_MS,
        "odo": 10.125,
        "soc": 79.9,
        "speed": -0.5,
    }
    records_df = explode_snapshots(make_df(spark, SNAPSHOT, [snapshot]))
    assert json.loads(records_df.orderBy("log_offset").first().payload) == {
        "did": "a",
        "timestamp": START_MS,
        "name": "speed",
        "value_type": "1",
        "int_value": "0",
        "eventTime": "2026-03-07T00:00:00+00:00",
        "receivedTime": "2026-03-07T00:00:00+00:00",
    }
    assert collect_sorted_tuples(
        latest_state(accepted(decode(records_df))), *SIGNALS
    ) == [(10.12, 79, 0, None)]


def test_signal_list_is_configurable(spark):
    events_df = make_event_log(
        spark, [{"did": "a", "sensor_name": "gear", "string_value": "D"}]
    )
    state_df = latest_state(events_df, [SPEED, Signal("gear", "gear", "string_value")])
    assert collect_sorted_tuples(state_df, "speed", "gear") == [(None, "D")]
    with pytest.raises(ValueError, match="'did' cannot be the column"):
        latest_state(events_df, [Signal("gear", "did", "string_value")])


def test_wide_state_has_one_typed_column_per_catalog_entry(spark, odd_dir):
    catalog_df = read_table(spark, odd_dir, "signal_catalog")
    events_df = read_table(spark, odd_dir, "signal_events")
    values_df = catalog.latest_catalog_values(events_df, catalog_df)
    wide_df = catalog.pivot_signals(values_df, catalog.catalog_signals(catalog_df))
    assert wide_df.dtypes == [
        ("did", "string"),
        ("did_2", "string"),
        ("odo", "double"),
        ("soc", "int"),
        ("SOC_2", "int"),
        ("cell.temp (°C)", "string"),
    ]
    default_state_df = latest_state(events_df).select("did", "odo", "soc", "speed")
    assert (
        wide_df.select("did", "odo", "soc", "SOC_2")
        .exceptAll(default_state_df)
        .isEmpty()
    )
