"""Jobs that decode, encode and export events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalstate.folders import materialize, work_folder
from signalstate.operators import readings, snapshots
from signalstate.operators.decode import (
    accepted,
    decode,
    decode_changelog,
    rejected,
    recover_rejects,
)
from signalstate.operators.encode import encode, normalize
from signalstate.operators.listings import union_with_label
from signalstate.payloads import NORMALIZED_PAYLOAD, get_payload_columns
from signalstate.schemas import POSITION_COLUMNS, VALUE_SLOTS
from signalstate.sources import documents
from signalstate.sources.dataset import read_table
from signalstate.sources.stores import open_quarantine_table


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw records into a typed table, accepting both quoted and unquoted numbers."""
    events = accepted(decode(read_table(spark, data_dir, "raw_log")))
    return materialize(events, "typed-events")


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that cannot be decoded, each with its reject reason."""
    quarantine = open_quarantine_table(work_folder(spark, "quarantine"))
    quarantine.append(rejected(decode(read_table(spark, data_dir, "raw_log"))))
    return quarantine.read()


def salvage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that can be unambiguously recovered from rejected raw records."""
    return recover_rejects(decode_rejects(spark, data_dir))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all valid raw records in batch mode, for backfills."""
    events = normalize(accepted(decode(read_table(spark, data_dir, "raw_log"))))
    key = col("did").alias("did_key")
    return events.select(
        *POSITION_COLUMNS, key, *get_payload_columns(NORMALIZED_PAYLOAD)
    )


def encode_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed events as a normalized log; return its records with their decoded values."""
    events = normalize(read_table(spark, data_dir, "signal_events"))
    log = materialize(encode(events), "normalized-log")
    return decode(log, NORMALIZED_PAYLOAD).select(
        *POSITION_COLUMNS,
        "record_key",
        "payload",
        "device_ts",
        *VALUE_SLOTS,
        "db_ingestion_time",
    )


def decode_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the state changelog, classifying records as states, tombstones or malformed."""
    return decode_changelog(read_table(spark, data_dir, "state_log"))


def route_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event's reading to its signal's typed column, or report why it has no reading."""
    return readings.route_signals(read_table(spark, data_dir, "signal_events"))


def fragment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide snapshots into a raw log of one event per signal; return the decoded events."""
    records = snapshots.explode_snapshots(
        read_table(spark, data_dir, "device_snapshots")
    )
    return decode(materialize(records, "raw-log")).select(
        "did",
        "device_ts",
        "sensor_name",
        "value_type",
        "float_value",
        "int_value",
        "event_time",
        "received_time",
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both stores as JSON documents with a nested ``_id``, then read them back."""
    folder = work_folder(spark, "documents")

    def export_store(
        store: str, doc_schema: documents.DocumentShape, ts_field: str
    ) -> DataFrame:
        df = read_table(spark, data_dir, f"{store}_store")
        documents.write_documents(df, doc_schema, folder / store)
        id_fields = doc_schema.schema["_id"].dataType.fieldNames()
        return documents.read_documents(doc_schema, folder / store).select(
            *(col("_id")[field].alias(f"id_{field}") for field in id_fields),
            col("eventTime").alias("event_time"),
            col(ts_field).alias("ingestion_time"),
            "doc_json",
        )

    exported = {
        "history": export_store(
            "history", documents.HISTORY_DOCUMENT, "dbIngestion_time"
        ),
        "state": export_store("state", documents.STATE_DOCUMENT, "ingestion_time"),
    }
    return union_with_label("store_name", exported)
