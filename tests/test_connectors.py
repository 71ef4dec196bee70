"""Tests for the Kafka, MongoDB and table MERGE connectors. No external service is contacted."""

from datetime import datetime, timezone
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrameWriter

from signalstate.operators.history import history_rows
from signalstate.schemas import HISTORY_KEY
from signalstate.sources.documents import HISTORY_DOCUMENT, DocumentCollection
from signalstate.sources.logs import KafkaLog, to_kafka
from signalstate.sources.tables import CatalogTable
from tests.builders import (
    START_MS,
    make_event_log,
    make_json_log,
    reading,
    collect_sorted_tuples,
)


def test_kafka_source_reads_from_earliest_offset(spark):
    sent_at = datetime.fromtimestamp(START_MS / 1_000, timezone.utc)
    messages_df = spark.createDataFrame(
        [
            ("Prüf".encode(), b"{}", "raw", 3, 2**40, sent_at),
            (None, None, "raw", 4, 0, sent_at),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    session = Mock()
    session.readStream.load.return_value = messages_df

    records_df = KafkaLog(
        session, "broker:9092", "signals", {"minPartitions": "64"}
    ).stream()
    assert collect_sorted_tuples(records_df) == [
        (3, 2**40, START_MS, "Prüf", "{}"),
        (4, 0, START_MS, None, None),
    ]
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "signals",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "200000000",
        "maxRecordsPerPartition": "1000000",
        "minPartitions": "64",
    }


def test_to_kafka_preserves_record_order_and_timestamps(spark):
    messages_df = to_kafka(make_json_log(spark, list("abcdef")).repartition(3))
    actual = messages_df.selectExpr("value", "unix_millis(timestamp)").collect()
    assert actual == [(value, START_MS + 1_000 * n) for n, value in enumerate("abcdef")]


def test_mongodb_upsert_writes_latest_record_per_id(spark):
    events_df = make_event_log(
        spark, [reading(did, "soc", value) for value, did in enumerate("aab", 1)]
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as save:
        DocumentCollection(HISTORY_DOCUMENT, {"collection": "history"}).upsert(
            history_rows(events_df)
        )

    (writer,), options = save.call_args
    assert options == {
        "format": "mongodb",
        "mode": "append",
        "operationType": "replace",
        "upsertDocument": True,
        "collection": "history",
    }
    documents = collect_sorted_tuples(
        writer._df, "_id.did", "_id.sensor_name", "_id.timestamp", "int_value"
    )
    assert documents == [("a", "soc", None, "2"), ("b", "soc", None, "3")]


def test_merge_is_valid_but_unsupported_on_plain_parquet(spark, folder):
    history_df = history_rows(make_event_log(spark, [reading("a", "soc", 1)]))
    spark.catalog.createTable("merge_target", folder.path, "parquet", history_df.schema)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        CatalogTable("merge_target", HISTORY_KEY).upsert(history_df)
