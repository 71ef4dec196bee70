"""Jobs that detect stale, invalid or inconsistent data in events and stores."""

from pyspark.sql import DataFrame, SparkSession

from signalstate.folders import work_folder
from signalstate.operators import audits, catalog
from signalstate.sources.dataset import read_table


def signal_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail catalog validation; count the outcomes per day and sensor."""
    events = read_table(spark, data_dir, "signal_events")
    validated = catalog.validate(events, read_table(spark, data_dir, "signal_catalog"))
    report, invalid_events = catalog.report_and_faults(validated)
    work_folder(spark, "quality").publish("quarantine", invalid_events)
    return report


def signal_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each vehicle's state values, flagging stale or missing ones."""
    return audits.signal_freshness(read_table(spark, data_dir, "signal_events"))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored state and the latest readings in the stored history."""
    history = read_table(spark, data_dir, "history_store")
    return audits.reconcile_stores(history, read_table(spark, data_dir, "state_store"))


def order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state values that are incorrect because of late or resent events."""
    return audits.find_order_mismatches(read_table(spark, data_dir, "signal_events"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order events per vehicle."""
    return audits.late_events(read_table(spark, data_dir, "signal_events"))


def state_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that report an odometer rollback or movement with the ignition off."""
    return audits.contradictions(read_table(spark, data_dir, "signal_events"))


def vehicle_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled IDs that split a vehicle's data, each with its likely canonical ID."""
    return audits.find_id_variants(read_table(spark, data_dir, "signal_events"))
