"""Streaming output is unaffected by batch boundaries, restarts and duplicate deliveries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, pmod

from signalstate.functions.readings import in_range
from signalstate.functions.times import HOUR_MS, period_start
from signalstate.operators.readings import (
    filter_signal_readings,
    filter_valid_event_times,
)
from signalstate.plans.registry import get_all_jobs, get_reference_sql
from signalstate.schemas import POSITION_COLUMNS
from signalstate.sources.dataset import read_table
from signalstate.sources.stores import (
    with_null_log_position,
    open_history_table,
    open_changelog_state_table,
)
from signalstate.streaming.activity import ActivitySessions, SilenceAlerts
from signalstate.streaming.feeds import AuditHistory, ChangeFeed, LowBatteryAlerts
from signalstate.streaming.pairing import SpeedOdometerJoin
from signalstate.streaming.state import (
    FleetStatus,
    LatestReadingsWriter,
    StatePublisher,
    StateWriter,
)
from signalstate.streaming.windows import WatermarkedWindows, SpeedWindows
from signalstate.streaming.writers import HistorySink, StateSink
from tests.compare import assert_same_rows, run_sql
from tests.streams import feed_with_injected_failures, split_into_batches

IN_ORDER, SHUFFLED = (0, 1, 2), (2, 0, 1)

EVENT_STREAMS = [
    (StatePublisher, StatePublisher.newest, "stream_latest_state", SHUFFLED),
    (StateWriter, lambda job: job.table.read(), "stream_latest_state", IN_ORDER),
    (
        LatestReadingsWriter,
        lambda job: job.table.read(),
        "stream_latest_by_event_time",
        SHUFFLED,
    ),
    (ChangeFeed, lambda job: job.feed.read(), "stream_state_changes", IN_ORDER),
    (
        LowBatteryAlerts,
        lambda job: job.alerts.read(),
        "stream_low_battery_alerts",
        IN_ORDER,
    ),
    (AuditHistory, lambda job: job.table.read(), "stream_immutable_history", IN_ORDER),
    (SpeedWindows, SpeedWindows.windows, "stream_speed_windows", SHUFFLED),
    (
        ActivitySessions,
        lambda job: job.sessions.read(),
        "stream_activity_sessions",
        SHUFFLED,
    ),
    (SilenceAlerts, SilenceAlerts.alerts, "stream_silence_alerts", IN_ORDER),
    (SilenceAlerts, SilenceAlerts.alerts, "stream_silence_alerts", SHUFFLED),
    (SpeedOdometerJoin, SpeedOdometerJoin.pairs, "stream_signal_pairing", SHUFFLED),
]


def make_batches(spark, data_dir, table_name, order):
    """Split a log into three batches, in arrival order or interleaved by a hash of log position."""
    records_df = read_table(spark, data_dir, table_name)
    if order == IN_ORDER:
        return split_into_batches(records_df, 3)
    return [
        records_df.filter(pmod(F.hash(*POSITION_COLUMNS), lit(3)) == bucket)
        for bucket in order
    ]


def run_reference_sql(job_name, data_dir):
    return run_sql(get_reference_sql(get_all_jobs()[job_name]), data_dir)


@pytest.mark.parametrize(("job_type", "result", "name", "order"), EVENT_STREAMS)
def test_event_stream_recovers_from_failures(
    spark, folder, odd_dir, job_type, result, name, order
):
    job = job_type(folder)
    feed_with_injected_failures(
        job, make_batches(spark, odd_dir, "signal_events", order)
    )
    assert_same_rows(result(job), run_reference_sql(name, odd_dir))


def test_fleet_status_recovers_from_failures(spark, folder, odd_dir):
    job = FleetStatus(folder)
    initial_state_df = read_table(spark, odd_dir, "state_store")
    job.seed(initial_state_df)
    feed_with_injected_failures(
        job, make_batches(spark, odd_dir, "signal_events", SHUFFLED)
    )
    job.seed(initial_state_df)
    assert_same_rows(
        job.overview.read(), run_reference_sql("stream_fleet_status", odd_dir)
    )


@pytest.mark.parametrize("order", [IN_ORDER, SHUFFLED])
def test_watermarked_windows_process_each_reading_exactly_once(
    spark, folder, odd_dir, order
):
    job = WatermarkedWindows(folder)
    feed_with_injected_failures(
        job, make_batches(spark, odd_dir, "signal_events", order)
    )
    assert not job.windows.read().isEmpty()

    windows_df = job.windows.read().union(job.open_windows())
    assert (
        windows_df.dropDuplicates(["did", "sensor_name", "window_start"]).count()
        == windows_df.count()
    )
    in_range_df = filter_signal_readings(
        read_table(spark, odd_dir, "signal_events")
    ).filter(in_range())
    accepted_df = filter_valid_event_times(
        in_range_df.join(job.diverted.read(), list(POSITION_COLUMNS), "left_anti")
    )
    expected_df = accepted_df.groupBy(
        "did", "sensor_name", period_start("instant", HOUR_MS)
    ).agg(*(aggregate("reading") for aggregate in (count, F.min, F.max, avg)))
    assert_same_rows(windows_df, expected_df.toDF(*windows_df.columns))
    assert accepted_df.count() + job.diverted.read().count() == in_range_df.count()


def test_history_sink_recovers_from_failures(spark, folder, odd_dir):
    history_table = open_history_table(folder / "history")
    history_table.replace(
        with_null_log_position(read_table(spark, odd_dir, "history_store"))
    )
    batches = make_batches(spark, odd_dir, "normalized_log", SHUFFLED)
    feed_with_injected_failures(HistorySink(folder, history_table), batches)
    assert_same_rows(
        history_table.read().drop(*POSITION_COLUMNS),
        run_reference_sql("stream_history_sink", odd_dir),
    )


def test_state_sink_recovers_from_failures(spark, folder, odd_dir):
    state_table = open_changelog_state_table(folder / "state")
    state_table.replace(
        with_null_log_position(read_table(spark, odd_dir, "state_store"))
    )
    feed_with_injected_failures(
        StateSink(folder, state_table),
        make_batches(spark, odd_dir, "state_log", SHUFFLED),
    )
    assert_same_rows(
        state_table.read().drop(*POSITION_COLUMNS),
        run_reference_sql("stream_state_sink", odd_dir),
    )
