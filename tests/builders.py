"""Helpers for building small test inputs."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalstate.schemas import HISTORY, LOG_RECORD, LOGGED_EVENT

# 2026-03-07T00:00:00Z, the day before daylight saving time starts in New York.
START_MS = 1_772_841_600_000


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def format_timestamp(epoch_ms: int) -> str:
    """Format epoch milliseconds as an ISO-8601 string in UTC."""
    return (
        datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=epoch_ms)
    ).isoformat()


def reading(did: str | None, sensor: str, value: float, **columns) -> dict:
    """Build a sensor event, storing the value in the column for that sensor's type."""
    value_field = (
        {"float_value": float(value)}
        if sensor == "odometer"
        else {"int_value": str(value)}
    )
    return {"did": did, "sensor_name": sensor, **value_field, **columns}


def with_log_positions(rows: Iterable[Mapping], first_offset: int = 0) -> list[dict]:
    """Add default log positions: partition 0, consecutive offsets and times one second apart."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "row_time": START_MS + 1_000 * offset,
            **row,
        }
        for offset, row in enumerate(rows, first_offset)
    ]


def make_event_log(
    spark: SparkSession, rows: Iterable[Mapping], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of typed events in arrival order."""
    return make_df(spark, LOGGED_EVENT, with_log_positions(rows, first_offset))


def make_json_log(
    spark: SparkSession, payloads: Iterable[str | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of keyless log records in arrival order."""
    return make_df(
        spark,
        LOG_RECORD,
        with_log_positions(({"payload": p} for p in payloads), first_offset),
    )


def make_history(
    spark: SparkSession, samples: Iterable[tuple[str, str, int, float]]
) -> DataFrame:
    """Build a history DataFrame from (vehicle ID, sensor, ms after START_MS, value) tuples."""
    rows = (
        reading(did, sensor, value, device_ts=START_MS + ms)
        for did, sensor, ms, value in samples
    )
    return make_df(spark, HISTORY, rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
