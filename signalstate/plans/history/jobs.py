"""Batch jobs that build, update or query the event history."""

from pyspark.sql import DataFrame, SparkSession

from signalstate.folders import materialize, work_folder
from signalstate.operators import history, lookups
from signalstate.operators.listings import head, union_with_label
from signalstate.schemas import HISTORY_KEY, POSITION_COLUMNS
from signalstate.sources.dataset import read_table
from signalstate.sources.history_layout import BucketedHistory
from signalstate.sources.stores import with_null_log_position, open_history_table

PREVIEW_ROWS = 3


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events (last write wins) into a history table clustered by key."""
    deduplicated = history.deduplicate(read_table(spark, data_dir, "signal_events"))
    return materialize(deduplicated, "history")


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new events into a copy of the stored history; return each row's merge outcome."""
    table = open_history_table(work_folder(spark, "history"))
    table.replace(with_null_log_position(read_table(spark, data_dir, "history_store")))
    base_version = table.version()
    table.upsert(history.history_rows(read_table(spark, data_dir, "signal_events")))
    return table.outcomes(since=base_version).drop(*POSITION_COLUMNS)


def history_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overwritten history keys and whether their value was resent, changed or erased."""
    return history.audit_overwrites(read_table(spark, data_dir, "signal_events"))


def history_clustered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the history by vehicle, sensor and time, then run time-range lookups against it."""
    table = BucketedHistory(work_folder(spark, "bucketed-history"))
    table.write(read_table(spark, data_dir, "history_store"))
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.range_summaries(requests, table.for_vehicles(requests))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vehicle's state as of each request's timestamp."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.states_as_of(requests, read_table(spark, data_dir, "history_store"))


def fault_freeze_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fault code with the odometer, charge, speed and ignition when it was raised."""
    return lookups.freeze_frames(read_table(spark, data_dir, "history_store"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of the history and state tables, in key order."""
    events = read_table(spark, data_dir, "history_store").select(
        *HISTORY_KEY, "int_value", "float_value", "event_time"
    )
    states = read_table(spark, data_dir, "state_store").drop("ingestion_time")
    previews = {
        "history": head(events, HISTORY_KEY, PREVIEW_ROWS),
        "state": head(states, ["did"], PREVIEW_ROWS),
    }
    return union_with_label("store_name", previews)
