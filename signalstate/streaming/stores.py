"""History and state tables written directly from typed events, with no intermediate JSON logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from signalstate.folders import Folder
from signalstate.schemas import SERIES_KEY
from signalstate.signals import VEHICLE_SIGNALS, Signals
from signalstate.sources.logs import Log
from signalstate.sources.stores import open_history_table
from signalstate.streaming.job import StreamJob, await_all
from signalstate.streaming.monitoring import BatchMetricsRecorder
from signalstate.streaming.state import StateWriter
from signalstate.streaming.writers import HistoryWriter


class EventStores:
    """Two separately checkpointed streams, with summaries to verify the stores after an incident.

    If ``metered`` is set, the history stream also tracks records consumed per run and vehicle.
    """

    def __init__(
        self,
        folder: Folder,
        signals: Signals = VEHICLE_SIGNALS,
        *,
        metered: bool = False
    ):
        self.history = open_history_table(folder / "history")
        history_writer = HistoryWriter(folder / "history_writer", self.history)
        state_writer = StateWriter(folder / "state_writer", signals)
        self.state = state_writer.table
        self.meter = BatchMetricsRecorder(
            history_writer.folder, history_writer, by="did"
        )
        self.jobs: list[StreamJob] = [
            self.meter if metered else history_writer,
            state_writer,
        ]

    def catch_up(self, event_log: Log) -> None:
        """Resume both streams from their checkpoints and process all available data."""
        await_all(job.start(event_log.stream()) for job in self.jobs)

    def per_vehicle(self) -> DataFrame:
        """Return each vehicle's history row count and stored signal values."""
        counts_df = (
            self.history.read().groupBy("did").agg(count("*").alias("history_rows"))
        )
        return counts_df.join(
            self.state.read().drop("event_time", "ingestion_time"), "did"
        )

    def per_series(self) -> DataFrame:
        """Return each series' history row count, offset range and its vehicle's state row count."""
        history_stats_df = (
            self.history.read()
            .groupBy(*SERIES_KEY)
            .agg(
                count("*").alias("history_rows"),
                F.min("log_offset").alias("least_offset"),
                F.max("log_offset").alias("greatest_offset"),
            )
        )
        state_counts_df = (
            self.state.read().groupBy("did").agg(count("*").alias("state_rows"))
        )
        return history_stats_df.join(state_counts_df, "did", "left").fillna(
            {"state_rows": 0}
        )
