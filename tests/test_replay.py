"""Tests for replaying a log stored in unordered files through order-dependent streaming jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from signalstate.functions.times import HOUR_MS
from signalstate.plans.registry import get_all_jobs, get_reference_sql
from signalstate.schemas import LOGGED_EVENT
from signalstate.sources.dataset import open_log
from signalstate.sources.logs import FileLog
from signalstate.streaming.feeds import AuditHistory, ChangeFeed, LowBatteryAlerts
from signalstate.streaming.replay import LogReplay
from signalstate.streaming.windows import WatermarkedWindows
from tests.builders import START_MS, make_event_log, reading, format_timestamp
from tests.compare import assert_same_rows, run_sql
from tests.streams import crash_after


@pytest.mark.parametrize(
    ("job_type", "output", "name"),
    [
        (ChangeFeed, "feed", "stream_state_changes"),
        (LowBatteryAlerts, "alerts", "stream_low_battery_alerts"),
        (AuditHistory, "table", "stream_immutable_history"),
    ],
)
def test_small_batch_replay_matches_reference_sql_after_crash(
    spark, folder, odd_dir, job_type, output, name
):
    source = open_log(spark, odd_dir, "signal_events")
    job = job_type(folder / "job")
    total_records = source.read().count()
    replay = LogReplay(folder / "replay", source, range_records=total_records // 3 + 1)
    with crash_after(job_type, "write", only=lambda job, df, batch: batch.number == 1):
        replay.feed(job)
    assert 0.5 * total_records < replay.read().count() < 0.8 * total_records
    replay.feed(job)
    assert_same_rows(
        getattr(job, output).read(),
        run_sql(get_reference_sql(get_all_jobs()[name]), odd_dir),
    )


def test_watermarked_window_state_stays_bounded(spark, folder):
    timestamps = range(START_MS, START_MS + 9 * 24 * HOUR_MS, HOUR_MS)
    events = [
        reading(None, "soc", 50, row_time=ts, event_time=format_timestamp(ts))
        for ts in timestamps
    ]
    rows = [{**event, "did": did} for did in "abc" for event in events]
    make_event_log(spark, rows).write.parquet((folder / "log").path)
    job = WatermarkedWindows(folder / "job")
    LogReplay(
        folder / "replay", FileLog(folder / "log", LOGGED_EVENT), "row_time", 250
    ).feed(job)

    state_dfs = [
        spark.read.parquet(str(path)) for path in Path(job.folder.path).glob("open/0*")
    ]
    assert [state_df.count() for state_df in state_dfs] == [3 * 2 + 1] * 3
    assert job.report().select(F.sum("n_readings")).first()[0] == len(rows) - 3 * 2
