"""Batch jobs that compute, update or look up the latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size

from signalstate.folders import materialize, work_folder
from signalstate.functions.ranking import Recency
from signalstate.operators import catalog, lookups, snapshots, state
from signalstate.operators.decode import accepted, decode
from signalstate.operators.readings import filter_signal_readings
from signalstate.payloads import build_state_payload_format
from signalstate.schemas import POSITION_COLUMNS
from signalstate.sources.dataset import read_table
from signalstate.sources.stores import (
    with_null_log_position,
    open_changelog_state_table,
    open_quarantine_table,
    open_state_table,
)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each vehicle's latest odometer, charge, speed and ignition from the raw log."""
    folder = work_folder(spark, "latest-state")
    states_df, rejected_df = state.compute_state_and_rejects(
        read_table(spark, data_dir, "raw_log")
    )
    open_quarantine_table(folder / "quarantine").append(rejected_df)
    table = open_state_table(folder / "state")
    table.replace(states_df)
    return table.read()


def latest_state_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest state by event time, so late readings never overwrite newer ones."""
    events_df = read_table(spark, data_dir, "signal_events")
    return state.latest_state(events_df, recency=Recency.EVENT_TIME)


def latest_state_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest state by record time, for vehicles that span multiple log partitions."""
    events_df = accepted(decode(read_table(spark, data_dir, "raw_log")))
    partition_count = size(collect_set("log_partition")).cast("bigint")
    return state.latest_state(
        events_df, recency=Recency.RECORD_TIME, n_partitions=partition_count
    )


def latest_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per vehicle and sensor, including sensors not in the state."""
    return state.get_latest_sensor_values(read_table(spark, data_dir, "signal_events"))


def state_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's full state after each of its events."""
    return state.state_changelog(read_table(spark, data_dir, "signal_events"))


def state_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new events into a copy of the stored state, signal by signal."""
    table = open_state_table(work_folder(spark, "state"))
    table.replace(read_table(spark, data_dir, "state_store"))
    base_version = table.version()
    updates_df = state.latest_state(read_table(spark, data_dir, "signal_events"))
    table.upsert(state.merge_state(table.read(), updates_df))
    return table.outcomes(since=base_version, rewritten="updated")


def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog into a copy of the stored state and report each row's outcome."""
    table = open_changelog_state_table(work_folder(spark, "state"))
    table.replace(with_null_log_position(read_table(spark, data_dir, "state_store")))
    base_version = table.version()
    updates_df = accepted(
        decode(read_table(spark, data_dir, "state_log"), build_state_payload_format())
    )
    table.upsert(updates_df.filter(col("did").isNotNull()))
    return table.outcomes(since=base_version).drop(*POSITION_COLUMNS)


def catalog_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide state table of catalog signals from the full log; return it in long format."""
    folder = work_folder(spark, "catalog-state")
    catalog_df = read_table(spark, data_dir, "signal_catalog")
    events_df = read_table(spark, data_dir, "signal_events")
    values_df = (folder / "values").store(
        catalog.latest_catalog_values(events_df, catalog_df)
    )
    folder.publish(
        "state", catalog.pivot_signals(values_df, catalog.catalog_signals(catalog_df))
    )
    return values_df


def state_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode wide snapshots into raw log records and aggregate them into a state table."""
    records_df = snapshots.explode_snapshots(
        read_table(spark, data_dir, "device_snapshots")
    )
    events_df = filter_signal_readings(
        accepted(decode(materialize(records_df, "raw-log")))
    )
    states_df = state.latest_state(events_df, last_ts=F.max("device_ts"))
    return materialize(states_df.drop("event_time", "ingestion_time"), "state")


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored vehicle state for each request."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    return lookups.lookup_current_states(
        requests_df, read_table(spark, data_dir, "state_store")
    )
