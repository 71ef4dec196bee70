"""Jobs that rewrite, inspect or profile the logs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from signalstate.folders import materialize, work_folder
from signalstate.operators import logs, sketches
from signalstate.operators.decode import accepted, decode
from signalstate.operators.listings import head, union_with_label
from signalstate.schemas import POSITION_COLUMNS
from signalstate.sources.dataset import read_table
from signalstate.sources.managed_logs import RetainedLog

JSON_LOGS = ("raw_log", "normalized_log", "state_log")
EVENT_LOGS = ("raw_log", "normalized_log", "signal_events")
HEAD_RECORDS = 10
RETENTION_CUTOFF = datetime(2026, 3, 10, tzinfo=timezone.utc)


def rekey_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the raw log by the payload's vehicle ID; return the old-to-new position mapping."""
    rekeyed = logs.rekey_by_device(read_table(spark, data_dir, "raw_log"))
    return logs.rekey_mapping(
        work_folder(spark, "rekeyed-log").store(rekeyed, "log_partition")
    )


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the state changelog to the latest record per key, dropping deleted keys."""
    return materialize(
        logs.compact(read_table(spark, data_dir, "state_log")), "compacted-log"
    )


def expire_logs(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Drop each partition's expired prefix from copies of the event logs; report the removals."""
    folder = work_folder(spark, "retained-logs")
    reports = {}
    for name in EVENT_LOGS:
        records = read_table(spark, data_dir, name)
        log = RetainedLog(folder / name, records.schema)
        log.append(records)
        reports[name] = log.expire(round(cutoff.timestamp() * 1_000))
        log.release()
    return union_with_label("log_name", reports)


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, offset range, time range and key skew of each partition of each log."""
    tables = {name: read_table(spark, data_dir, name) for name in JSON_LOGS}
    events = read_table(spark, data_dir, "signal_events").withColumnRenamed(
        "did", "record_key"
    )
    return logs.profile(
        union_with_label("log_name", {**tables, "signal_events": events}), "log_name"
    )


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each JSON log without decoding them."""
    tables = {name: read_table(spark, data_dir, name) for name in JSON_LOGS}
    return union_with_label(
        "log_name",
        {n: head(log, POSITION_COLUMNS, HEAD_RECORDS) for n, log in tables.items()},
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the raw log, to validate a copy before a rebuild."""
    return logs.offset_gaps(read_table(spark, data_dir, "raw_log"))


def partition_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose raw records have missing or incorrect keys, or span partitions."""
    return logs.audit_keys(accepted(decode(read_table(spark, data_dir, "raw_log"))))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in raw payloads to detect schema drift."""
    return logs.profile_fields(read_table(spark, data_dir, "raw_log"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches; estimate hourly, daily and overall distinct vehicles and history keys."""
    hourly = sketches.build_hourly_activity_sketches(
        read_table(spark, data_dir, "signal_events")
    )
    return sketches.estimate_activity(materialize(hourly, "hourly-sketches"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of measurement-to-gateway and gateway-to-log latency."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "signal_events")
    )


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten senders by raw record count, using memory independent of fleet size."""
    return sketches.estimate_top_keys(read_table(spark, data_dir, "raw_log"))
