"""Streaming jobs that maintain the latest state of each vehicle.

All are streaming aggregations: events are partially aggregated before the shuffle, and Spark's
state store holds one row per key. There is no watermark, because a parked vehicle must keep its
state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from signalstate.folders import Folder, scratch
from signalstate.functions.ranking import Recency, arrival
from signalstate.functions.times import instant
from signalstate.operators.decode import accepted, decode
from signalstate.operators.encode import encode
from signalstate.operators.state import (
    summarize_fleet_totals,
    fleet_status,
    fleet_totals,
    latest_state,
    merge_state,
    newest_readings,
    update_fleet_totals,
)
from signalstate.payloads import build_state_payload_format
from signalstate.schemas import BIGINT, DOUBLE, LOG_POSITION, SERIES_KEY, STRING, schema
from signalstate.signals import VEHICLE_SIGNALS, Signals, state_schema
from signalstate.sources.managed_logs import Changelog
from signalstate.sources.stores import open_state_table
from signalstate.sources.tables import KeyedTable
from signalstate.streaming.job import BatchContext, StreamJob

# A batch has at most one small row per vehicle, so a few partitions suffice even for a large fleet.
CHANGELOG_PARTITIONS = 8
# Superseded changelog files are retained this long so that in-flight reads can finish.
_READER_GRACE_SECONDS = 120
# Size of the ID range that monotonically_increasing_id reserves for each task.
_ROWS_PER_TASK = 2**33

LATEST_READING = schema(
    schema(did=STRING, sensor_name=STRING, reading=DOUBLE, event_instant=BIGINT),
    LOG_POSITION,
)
FLEET_OVERVIEW = schema(vehicle_status=STRING, n_vehicles=BIGINT, mean_soc=DOUBLE)
_FLEET_TOTALS = schema(
    vehicle_status=STRING, n_vehicles=BIGINT, n_charges=BIGINT, total_soc=BIGINT
)


class StateStream(StreamJob):
    """Passes ``write`` the full state of only those vehicles that a batch updated."""

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        signals: Signals = VEHICLE_SIGNALS,
        recency: Recency = Recency.ARRIVAL,
    ):
        super().__init__(folder)
        self.signals = signals
        self.recency = recency

    def transform(self, stream: DataFrame) -> DataFrame:
        last_record_time = max_by("row_time", arrival())
        return latest_state(
            stream, self.signals, self.recency, row_time=last_record_time
        )


class StateWriter(StateStream):
    """Upserts state updates directly into ``table``."""

    @property
    def table(self) -> KeyedTable:
        """The state table, with one row per vehicle."""
        return open_state_table(self.folder / "table", self.signals)

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        self.table.upsert(batch_df, batch.tag)


class StatePublisher(StateStream):
    """Publishes state updates to ``changelog`` as full JSON rows keyed by vehicle.

    The changelog is compacted automatically, so it grows with fleet size rather than over time.
    """

    @property
    def changelog(self) -> Changelog:
        """The state changelog. A vehicle's partition is fixed and its offsets act as versions."""
        return Changelog(self.folder / "log")

    def seed(self, state_df: DataFrame) -> None:
        """Publish an external snapshot as the initial state, valid until events overwrite it."""
        self._adopted.replace(state_df)
        row_time = coalesce(instant("ingestion_time"), lit(0))
        self._publish(
            self._adopted.read().withColumn("row_time", row_time), 0, "adopted"
        )

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        if self._adopted.version():
            batch_df = merge_state(
                self._adopted.read().withColumn("row_time", lit(None)), batch_df
            )
        self._publish(batch_df, batch.number + 1, batch.tag)
        self.changelog.release(_READER_GRACE_SECONDS)

    def newest(self) -> DataFrame:
        """Return the latest published state of each vehicle."""
        return self._newest_records().select(state_schema(self.signals).fieldNames())

    def restore(self, state_table: KeyedTable) -> None:
        """Rebuild a state table from the changelog alone."""
        state_table.replace(self._newest_records())

    @property
    def _adopted(self) -> KeyedTable:
        return open_state_table(self.folder / "adopted", self.signals)

    def _newest_records(self) -> DataFrame:
        return accepted(
            decode(self.changelog.newest(), build_state_payload_format(self.signals))
        )

    def _publish(self, state_df: DataFrame, sequence_number: int, tag: str) -> None:
        offset = (
            sequence_number * _ROWS_PER_TASK
            + monotonically_increasing_id() % _ROWS_PER_TASK
        )
        versioned_df = state_df.repartition(CHANGELOG_PARTITIONS, "did").withColumns(
            {"log_partition": spark_partition_id(), "log_offset": offset}
        )
        self.changelog.append(
            encode(versioned_df, build_state_payload_format(self.signals)), tag
        )


class LatestReadingsWriter(StreamJob):
    """Keeps each signal's latest reading by event time in ``table``, regardless of batch order."""

    output_mode = "update"

    def __init__(self, folder: Folder, signals: Signals = VEHICLE_SIGNALS):
        super().__init__(folder)
        self.signals = signals
        self.table = KeyedTable(folder / "table", LATEST_READING, SERIES_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return newest_readings(stream, self.signals)

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        self.table.upsert(batch_df, batch.tag)


class FleetStatus(StreamJob):
    """Merges each batch into the stored state in ``vehicles`` and refreshes ``overview``.

    Totals are updated incrementally to avoid rescanning the fleet. Each batch looks up the
    affected vehicles and moves them from the totals of their old status to those of their new one.
    """

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.vehicles = open_state_table(folder / "vehicles")
        self.overview = KeyedTable(
            folder / "overview", FLEET_OVERVIEW, ["vehicle_status"]
        )
        self._totals = KeyedTable(folder / "totals", _FLEET_TOTALS, ["vehicle_status"])

    def seed(self, state_df: DataFrame) -> None:
        """Initialize from a state snapshot, unless the job has already been seeded or run."""
        if not self.overview.version():
            self.vehicles.replace(state_df)
            self.overview.replace(fleet_status(self.vehicles.read()))

    def transform(self, stream: DataFrame) -> DataFrame:
        return latest_state(stream)

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        with scratch(self.folder.spark, "touched-vehicles") as materialize:
            updates_df = materialize(batch_df)
            stored_df = materialize(
                self.vehicles.lookup(updates_df.select("did"), prune_by="did")
            )
            merged_df = merge_state(stored_df, updates_df)
            if self._totals.last_tag() != batch.tag:
                totals_df = update_fleet_totals(
                    self._totals_so_far(), stored_df, merged_df
                )
                self._totals.replace(totals_df, batch.tag)
            self.overview.replace(summarize_fleet_totals(self._totals.read()))
            self.vehicles.upsert(merged_df, batch.tag)

    def _totals_so_far(self) -> DataFrame:
        return (
            self._totals.read()
            if self._totals.version()
            else fleet_totals(self.vehicles.read())
        )
