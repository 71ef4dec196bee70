"""Streaming jobs that process all available typed events and return their stored output."""

from pyspark.sql import DataFrame, SparkSession

from signalstate.folders import work_folder
from signalstate.operators.encode import normalize
from signalstate.operators.listings import head
from signalstate.schemas import HISTORY_KEY, POSITION_COLUMNS
from signalstate.sources.dataset import read_table, open_log
from signalstate.streaming.activity import ActivitySessions, SilenceAlerts
from signalstate.streaming.feeds import AuditHistory, ChangeFeed, LowBatteryAlerts
from signalstate.streaming.job import StreamJob
from signalstate.streaming.pairing import SpeedOdometerJoin
from signalstate.streaming.preview import peek
from signalstate.streaming.replay import LogReplay
from signalstate.streaming.state import (
    FleetStatus,
    LatestReadingsWriter,
    StatePublisher,
)
from signalstate.streaming.windows import WatermarkedWindows, SpeedWindows

PREVIEW_ROWS = 10


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish state updates to a changelog; return each vehicle's latest published row."""
    job = StatePublisher(work_folder(spark, "state-publisher"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.newest()


def stream_latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's latest readings by event time, regardless of batch order."""
    job = LatestReadingsWriter(work_folder(spark, "newest-readings"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.table.read()


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the vehicle count and mean charge per status, seeded from the stored state."""
    job = FleetStatus(work_folder(spark, "fleet-status"))
    job.seed(read_table(spark, data_dir, "state_store"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.overview.read()


def stream_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a full state row to the change feed for every event that changes a signal."""
    job = ChangeFeed(work_folder(spark, "change-feed"))
    _replay_events(job, data_dir)
    return job.feed.read()


def stream_low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when charge falls below 20 percent; reset the alert when it reaches 30."""
    job = LowBatteryAlerts(work_folder(spark, "battery-alerts"))
    _replay_events(job, data_dir)
    return job.alerts.read()


def stream_immutable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an append-only history that keeps the first occurrence of each event."""
    job = AuditHistory(work_folder(spark, "audit-history"))
    _replay_events(job, data_dir)
    return job.table.read()


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics per vehicle over ten-minute windows sliding every five minutes."""
    job = SpeedWindows(work_folder(spark, "speed-windows"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.windows()


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hourly signal window once and return the finalized windows.

    Late readings are routed to a separate output.
    """
    job = WatermarkedWindows(work_folder(spark, "final-windows"))
    _replay_events(job, data_dir, by="row_time")
    return job.report()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events, merging sessions when a late event closes the gap."""
    job = ActivitySessions(work_folder(spark, "sessions"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.sessions.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicles that send no events for more than twelve hours, and when they resume."""
    job = SilenceAlerts(work_folder(spark, "silence-alerts"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.alerts()


def stream_signal_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each speed reading to the latest preceding odometer reading (as-of join)."""
    job = SpeedOdometerJoin(work_folder(spark, "pairs"))
    job.catch_up(_read_event_stream(spark, data_dir))
    return job.pairs()


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows from the live normalized stream."""
    events = normalize(_read_event_stream(spark, data_dir)).select(
        *POSITION_COLUMNS,
        *HISTORY_KEY,
        "int_value",
        "float_value",
        "event_time",
        "db_ingestion_time"
    )
    return head(peek(events, PREVIEW_ROWS), POSITION_COLUMNS, PREVIEW_ROWS)


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_log(spark, data_dir, "signal_events").stream()


def _replay_events(job: StreamJob, data_dir: str, by: str = "log_offset") -> None:
    event_log = open_log(job.folder.spark, data_dir, "signal_events")
    LogReplay(job.folder / "replay", event_log, by).feed(job)
