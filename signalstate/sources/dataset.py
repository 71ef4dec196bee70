"""Readers for a dataset, a folder of input tables stored as ``<name>.parquet`` files or folders."""

from pyspark.sql import DataFrame, SparkSession

from signalstate import schemas
from signalstate.folders import Folder
from signalstate.signals import state_schema
from signalstate.sources.logs import FileLog

TABLES = {
    "raw_log": schemas.LOG_RECORD,
    "normalized_log": schemas.LOG_RECORD,
    "state_log": schemas.LOG_RECORD,
    "signal_events": schemas.LOGGED_EVENT,
    "history_store": schemas.HISTORY,
    "recent_history": schemas.HISTORY,
    "state_store": state_schema(),
    "device_snapshots": schemas.SNAPSHOT,
    "lookup_requests": schemas.LOOKUP_REQUEST,
    "signal_catalog": schemas.CATALOG_ENTRY,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        _location(spark, data_dir, name).path
    )


def open_log(spark: SparkSession, data_dir: str, name: str) -> FileLog:
    """Open a dataset log as a streaming source."""
    return FileLog(_location(spark, data_dir, name), TABLES[name])


def _location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"
