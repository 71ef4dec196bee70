"""Serialize typed rows into log records with a vehicle key and a JSON payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from signalstate.functions.numbers import finite
from signalstate.functions.times import ingestion_text
from signalstate.payloads import NORMALIZED_PAYLOAD, PayloadFormat
from signalstate.schemas import DOUBLE, LOG_RECORD


def wire_columns(fields: PayloadFormat) -> list[Column]:
    """Alias payload columns to their JSON names. NaN and infinity, invalid in JSON, become null."""
    return [
        (finite if field.data_type == DOUBLE else col)(field.column).alias(field.name)
        for field in fields
    ]


def with_payload(
    df: DataFrame, fields: PayloadFormat, *, sparse: bool = False
) -> DataFrame:
    """Add the vehicle ID as ``record_key`` and a JSON ``payload``, omitting nulls if ``sparse``."""
    payload = to_json(
        struct(*wire_columns(fields)), {"ignoreNullFields": str(sparse).lower()}
    )
    return df.withColumns({"record_key": col("did"), "payload": payload})


def encode(
    df: DataFrame, fields: PayloadFormat = NORMALIZED_PAYLOAD, *, sparse: bool = False
) -> DataFrame:
    """Encode rows with a log position and ``row_time`` as log records. Inverse of decoding."""
    return with_payload(df, fields, sparse=sparse).select(LOG_RECORD.fieldNames())


def normalize(events: DataFrame) -> DataFrame:
    """Add the ingestion timestamp to each event.

    Uses the log record's timestamp rather than the wall clock, so replays are deterministic.
    """
    return events.withColumn("db_ingestion_time", ingestion_text("row_time"))
