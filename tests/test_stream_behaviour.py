"""Tests for streaming job output between micro-batches. All records are synthetic."""

from unittest.mock import Mock, call, patch

import pytest

from signalstate.functions.times import HOUR_MS, MINUTE_MS
from signalstate.operators.encode import normalize
from signalstate.plans.live.jobs import stream_preview
from signalstate.schemas import LOG_RECORD, LOGGED_EVENT
from signalstate.sources.dataset import read_table
from signalstate.sources.logs import FileLog
from signalstate.sources.stores import open_history_table, open_changelog_state_table
from signalstate.sources.tables import AppendTable, KeyedTable
from signalstate.streaming.activity import ActivitySessions, SilenceAlerts
from signalstate.streaming.archive import LogArchiver
from signalstate.streaming.feeds import AuditHistory
from signalstate.streaming.job import STATE_STORE_DEFAULTS, await_all
from signalstate.streaming.monitoring import MonitoredWriter
from signalstate.streaming.preview import peek
from signalstate.streaming.state import StatePublisher
from signalstate.streaming.stores import EventStores
from signalstate.streaming.windows import WatermarkedWindows
from signalstate.streaming.writers import HistoryWriter, RetryingTable, StateSink
from tests.builders import (
    START_MS,
    make_event_log,
    make_json_log,
    reading,
    format_timestamp,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from tests.streams import feed, split_into_batches


def at(
    minutes: int, did: str | None = "a", value: int = 50, logged: int | None = None
) -> dict:
    """Build a speed reading `minutes` after START_MS. Log time defaults to the event time."""
    row_time = START_MS + (minutes if logged is None else logged) * MINUTE_MS
    event_time = format_timestamp(START_MS + minutes * MINUTE_MS)
    return reading(did, "speed", value, event_time=event_time, row_time=row_time)


def test_publishes_only_updated_vehicles_with_increasing_versions(spark, folder):
    job = StatePublisher(folder)
    feed(job, make_event_log(spark, [at(0, "a"), at(1, "b"), at(2, "a")]))
    feed(job, make_event_log(spark, [reading("a", "soc", 80)], first_offset=3))

    published = collect_sorted_tuples(
        job.changelog.read(), "record_key", "log_offset", "log_partition", "payload"
    )
    assert [key for key, *_ in published] == ["a", "a", "b"]
    older, newer = published[:2]
    assert older[2] == newer[2]
    assert '"soc":null,"speed":50' in older[3] and '"soc":80,"speed":50' in newer[3]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


def test_late_event_merges_two_sessions(spark, folder):
    job = ActivitySessions(folder)
    feed(job, make_event_log(spark, [at(0), at(30)]))
    assert job.sessions.read().count() == 2
    feed(job, make_event_log(spark, [at(15)], first_offset=2))
    assert collect_sorted_tuples(job.sessions.read()) == [
        ("a", START_MS, START_MS + 30 * MINUTE_MS, 3, 3)
    ]


def test_silence_alert_is_triggered_by_other_records_and_retracted_by_late_event(
    spark, folder
):
    job = SilenceAlerts(folder)
    feed(job, make_event_log(spark, [at(0), at(12 * 60, "b")]))
    assert collect_sorted_tuples(job.alerts()) == []
    feed(job, make_event_log(spark, [at(13 * 60, None)], first_offset=2))
    assert collect_sorted_tuples(job.alerts()) == [("a", START_MS, None, 13 * HOUR_MS)]
    feed(job, make_event_log(spark, [at(14 * 60)], first_offset=3))
    assert collect_sorted_tuples(job.alerts()) == [
        ("a", START_MS, START_MS + 14 * HOUR_MS, 14 * HOUR_MS)
    ]
    feed(job, make_event_log(spark, [at(7 * 60)], first_offset=4))
    assert collect_sorted_tuples(job.alerts()) == []


def test_silence_alert_state_reads_stay_bounded_across_batches(spark, folder):
    job = SilenceAlerts(folder)
    original_revise = KeyedTable.revise
    read_counts = []

    def spy_on_revise(table, old_df, *args):
        read_counts.append(old_df.count())
        original_revise(table, old_df, *args)

    monthly_batches = (
        [at(day * 24 * 60) for day in range(start, start + 30)] for start in (0, 30, 60)
    )
    with patch.object(KeyedTable, "revise", spy_on_revise):
        feed(job, *(make_event_log(spark, batch) for batch in monthly_batches))
    assert read_counts == [0, 0, 1, 1, 1, 1]
    assert job.alerts().count() == 89


def test_audit_history_row_is_not_overwritten_by_lower_offset(spark, folder):
    job = AuditHistory(folder)
    feed(job, make_event_log(spark, [at(0, value=1)], first_offset=9))
    feed(job, make_event_log(spark, [at(0, value=2)]))
    assert collect_sorted_tuples(job.table.read(), "log_offset", "int_value") == [
        (9, "1")
    ]


def test_watermarked_windows_close_once_and_divert_late_events(spark, folder):
    job = WatermarkedWindows(folder, quorum=1)
    untimed_event = reading("a", "speed", 5)
    future_event = at(9_000, logged=30)
    feed(
        job,
        make_event_log(spark, [at(10, value=40), untimed_event, future_event, at(80)]),
    )
    assert collect_sorted_tuples(job.report()) == []

    within_grace = at(20, value=60, logged=85)
    after_grace = at(30, logged=91)
    feed(
        job, make_event_log(spark, [within_grace, after_grace, at(400)], first_offset=4)
    )
    lagging_partition_events = [at(40), at(200), at(365)]
    feed(
        job, make_event_log(spark, [*lagging_partition_events, at(900)], first_offset=7)
    )

    assert collect_sorted_tuples(
        job.report(), "window_start", "n_readings", "mean_reading", "late_readings"
    ) == [
        (START_MS, 2, 50.0, 2),
        (START_MS + HOUR_MS, 1, 50.0, 0),
        (START_MS + 3 * HOUR_MS, 0, None, 1),
        (START_MS + 6 * HOUR_MS, 2, 50.0, 0),
    ]
    assert collect_sorted_tuples(job.diverted.read(), "log_offset", "reason") == [
        (1, "untimed"),
        (2, "future"),
        (5, "late"),
        (7, "late"),
        (8, "late"),
    ]


@pytest.mark.parametrize("comes_first", [True, False])
def test_clock_skew_on_one_device_does_not_mark_other_events_late(
    spark, folder, comes_first
):
    job = WatermarkedWindows(folder)
    future = [at(365 * 24 * 60, "wrong clock")]
    early = [at(10, did) for did in "abc"]
    later = [at(m, did) for did in "abc" for m in (20, 200)]
    batches = [future, early, later] if comes_first else [early, future, later]
    feed(
        job,
        *(
            make_event_log(spark, rows, 10 * batch_id)
            for batch_id, rows in enumerate(batches)
        ),
    )
    assert collect_sorted_tuples(job.diverted.read()) == []
    closed_windows = collect_sorted_tuples(
        job.report(), "did", "window_start", "n_readings"
    )
    assert closed_windows == [(did, START_MS, 2) for did in "abc"]


def test_failed_write_is_retried_five_times():
    table = Mock()
    with patch("signalstate.streaming.writers.time.sleep") as mock_sleep:
        table.upsert.side_effect = [OSError("disk")] * 5 + [None]
        RetryingTable(table).upsert("rows", "tag")
        assert mock_sleep.call_args_list == [call(0.75)] * 5

        table.upsert.side_effect = [OSError("disk")] * 6
        with pytest.raises(OSError, match="disk"):
            RetryingTable(table).upsert("rows", "tag")
    assert table.upsert.call_args_list == [call("rows", "tag")] * 12


def test_state_sink_upserts_full_rows_and_never_deletes(spark, folder):
    state_table = open_changelog_state_table(folder / "state")
    job = StateSink(folder, state_table)
    payloads = [
        '{"did": "a", "soc": 80}',
        '{"did": "a", "speed": "5"}',
        None,
        "{}",
        '{"soc": "x"}',
    ]
    feed(job, make_json_log(spark, payloads))
    assert collect_sorted_tuples(state_table.read(), "did", "soc", "speed") == [
        ("a", None, 5)
    ]
    reasons = collect_sorted_tuples(job.quarantine.read(), "log_offset", "reason")
    assert reasons == [(2, "empty"), (3, "no_did"), (4, "bad_soc")]


def test_consumer_lag_increases_on_append_and_decreases_on_catch_up(spark, folder):
    log = AppendTable(folder / "log", LOGGED_EVENT)
    history_table = open_history_table(folder / "history")
    monitored_writer = MonitoredWriter(HistoryWriter(folder / "writer", history_table))

    def get_current_lag():
        current_lag_df = monitored_writer.lag().filter("is_current")
        return collect_sorted_tuples(
            current_lag_df, "end_offset", "consumed_offset", "lag_records"
        )

    log.append(make_event_log(spark, [at(0), at(1)]))
    await_all(monitored_writer.start(log))
    log.append(make_event_log(spark, [at(2), at(3), at(4)], first_offset=10))
    monitored_writer.log_meter.catch_up(log.stream())
    assert get_current_lag() == [(12, 1, 3)]
    monitored_writer.writer_meter.catch_up(log.stream())
    assert get_current_lag() == [(12, 12, 0)]
    assert monitored_writer.lag().filter("records_per_second > 0").count() == 2
    assert collect_sorted_tuples(history_table.read(), "log_offset") == [(12,)]


def test_second_run_consumes_only_new_events_and_retains_inactive_vehicles(
    spark, folder
):
    log = AppendTable(folder / "log", LOGGED_EVENT)
    for offset, events in (
        (0, [at(0, "a", 10), at(1, "b", 20)]),
        (2, [at(2, "a", 30)]),
    ):
        log.append(make_event_log(spark, events, offset))
        stores = EventStores(folder, metered=True)
        stores.catch_up(log)
    assert collect_sorted_tuples(stores.meter.records_per_run(["first", "second"])) == [
        ("a", 1, 1),
        ("b", 1, 0),
    ]
    assert collect_sorted_tuples(stores.per_vehicle(), "did", "speed") == [
        ("a", 30),
        ("b", 20),
    ]
    assert collect_sorted_tuples(stores.per_series()) == [
        ("a", "speed", 1, 2, 2, 1),
        ("b", "speed", 1, 1, 1, 1),
    ]


def test_archive_replay_matches_source_log(spark, folder, odd_dir):
    records_df = read_table(spark, odd_dir, "raw_log")
    log = AppendTable(folder / "log", LOG_RECORD)
    archiver = LogArchiver(folder / "archive")
    for batch_df in split_into_batches(records_df, 2):
        log.append(batch_df)
        await_all([archiver.start(log.stream())])
    await_all([archiver.start(log.stream())])

    archived_log = FileLog(folder / "archive" / "records", file_format="json")
    assert_same_rows(archived_log.read(), records_df)
    assert_same_rows(peek(archived_log.stream(), count=10**6), records_df)


def test_preview_returns_ten_source_rows(spark, data_dir):
    preview_df = stream_preview(spark, data_dir)
    assert collect_sorted_tuples(preview_df, "row_no") == [
        (row_no,) for row_no in range(1, 11)
    ]
    sample_df = preview_df.drop("row_no")
    events_df = normalize(read_table(spark, data_dir, "signal_events"))
    assert sample_df.exceptAll(events_df.select(sample_df.columns)).isEmpty()


def test_peek_stops_unbounded_stream(spark, folder):
    log = AppendTable(folder / "log", LOGGED_EVENT)
    log.append(make_event_log(spark, [at(minute) for minute in range(5)]))
    assert peek(log.stream(), count=3, interval="1 second").count() == 3
    assert spark.streams.active == []
