"""Jobs that run the ingestion pipeline, or one of its stages, over a stored log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from signalstate.folders import materialize, work_folder
from signalstate.operators.listings import union_with_label
from signalstate.operators.lookups import lookup_series_and_states
from signalstate.payloads import NORMALIZED_PAYLOAD, get_payload_columns
from signalstate.schemas import HISTORY_KEY, POSITION_COLUMNS
from signalstate.sources.dataset import read_table, open_log
from signalstate.sources.documents import (
    HISTORY_DOCUMENT,
    STATE_DOCUMENT,
    DocumentFiles,
)
from signalstate.sources.stores import (
    with_null_log_position,
    open_history_table,
    open_changelog_state_table,
)
from signalstate.streaming.archive import LogArchiver
from signalstate.streaming.ingestion import Ingestion
from signalstate.streaming.inspection import LOG_NAMES, GenerationInspector
from signalstate.streaming.job import await_all, running
from signalstate.streaming.mirrors import mirroring
from signalstate.streaming.replay import LogReplay
from signalstate.streaming.writers import HistorySink, Normalizer, StateSink

logger = logging.getLogger(__name__)

INTERVAL = "250 milliseconds"


def ingest_history_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into both stores; return each vehicle's state and history row count."""
    pipeline = Ingestion(work_folder(spark, "ingestion"))
    pipeline.run(open_log(spark, data_dir, "raw_log"))
    row_counts = pipeline.history().groupBy("did").agg(count("*").alias("history_rows"))
    return pipeline.state().join(row_counts, "did", "right")


def rebuild_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild copies of the stored history and state from the raw log; return the new history."""
    pipeline = _adopted(spark, data_dir)
    pipeline.run(open_log(spark, data_dir, "raw_log"), replace=True)
    return pipeline.history()


def live_store_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lookups on the seeded stores of a live pipeline that ingests and compacts them."""
    pipeline = _adopted(spark, data_dir)
    replay = LogReplay(pipeline.folder / "replay", open_log(spark, data_dir, "raw_log"))
    with running(pipeline.run(replay, interval=INTERVAL)) as drain:
        for _ in replay.release():
            pipeline.compact()
            drain()
        requests = read_table(spark, data_dir, "lookup_requests")
        results = lookup_series_and_states(
            requests, pipeline.history(), pipeline.state()
        )
        return materialize(results, "answers")


def restore_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog during ingestion, then restore the state from the changelog alone."""
    pipeline = Ingestion(work_folder(spark, "ingestion"))
    pipeline.adopt(None, read_table(spark, data_dir, "state_store"))
    publisher = pipeline.current().state_publisher
    replay = LogReplay(pipeline.folder / "replay", open_log(spark, data_dir, "raw_log"))
    with running(pipeline.run(replay, interval=INTERVAL)) as drain:
        for _ in replay.release():
            publisher.changelog.compact()
            drain()
    publisher.changelog.compact()
    publisher.changelog.release()

    restored = open_changelog_state_table(work_folder(spark, "restored-state"))
    publisher.restore(restored)
    grouped = publisher.changelog.read().groupBy(col("record_key").alias("did"))
    record_counts = grouped.agg(count("*").alias("changelog_records"))
    return restored.read().drop(*POSITION_COLUMNS).join(record_counts, "did")


def replace_with_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both stores while their mirrors are running; return both document collections."""
    pipeline = _adopted(spark, data_dir)
    folder = work_folder(spark, "collections")
    history = DocumentFiles(HISTORY_DOCUMENT, folder / "history")
    state = DocumentFiles(STATE_DOCUMENT, folder / "state")
    with mirroring(pipeline.mirrors(history=history, state=state), INTERVAL) as drain:
        drain()
        pipeline.run(open_log(spark, data_dir, "raw_log"), replace=True)
        drain()
    ingestion_time = col("db_ingestion_time").alias("ingestion_time")
    events = history.read().select(
        *HISTORY_KEY, "int_value", "float_value", ingestion_time
    )
    documents = union_with_label(
        "store_name", {"history": events, "state": state.read().drop("event_time")}
    )
    return documents.select(*documents.drop("ingestion_time").columns, "ingestion_time")


def inspect_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the running pipeline's outputs, and log their schemas and sample records."""
    pipeline = Ingestion(work_folder(spark, "ingestion"))
    with running(
        pipeline.run(open_log(spark, data_dir, "raw_log"), interval=INTERVAL)
    ) as drain:
        inspector = GenerationInspector(pipeline.current())
        for name, (source, schema) in inspector.describe().items():
            logger.info(
                "%s is fed by %s and holds %s", name, source, schema.simpleString()
            )
        drain()
        for name in LOG_NAMES:
            logger.info("First records of %s: %s", name, inspector.head(name).collect())
            logger.info("Live records of %s: %s", name, inspector.peek(name).collect())
        return materialize(inspector.census(), "census")


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a normalized log keyed by vehicle; return the published records."""
    normalizer = Normalizer(work_folder(spark, "normalizer"))
    normalizer.catch_up(open_log(spark, data_dir, "raw_log").stream())
    key = col("record_key").alias("did_key")
    return normalizer.log.read().select(
        *POSITION_COLUMNS, key, *get_payload_columns(NORMALIZED_PAYLOAD)
    )


def stream_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the normalized log into a copy of the stored history; return the updated history."""
    folder = work_folder(spark, "history-sink")
    history = open_history_table(folder / "history")
    history.replace(
        with_null_log_position(read_table(spark, data_dir, "history_store"))
    )
    HistorySink(folder, history).catch_up(
        open_log(spark, data_dir, "normalized_log").stream()
    )
    return history.read().drop(*POSITION_COLUMNS)


def stream_state_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the state changelog into a copy of the stored state; return the updated state."""
    folder = work_folder(spark, "state-sink")
    state = open_changelog_state_table(folder / "state")
    state.replace(with_null_log_position(read_table(spark, data_dir, "state_store")))
    StateSink(folder, state).catch_up(open_log(spark, data_dir, "state_log").stream())
    return state.read().drop(*POSITION_COLUMNS)


def archive_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records unchanged into daily partitions; return the archive's manifest."""
    archiver = LogArchiver(work_folder(spark, "archive"))
    await_all([archiver.start(open_log(spark, data_dir, "raw_log").stream())])
    return archiver.manifest()


def _adopted(spark: SparkSession, data_dir: str) -> Ingestion:
    pipeline = Ingestion(work_folder(spark, "ingestion"))
    pipeline.adopt(
        read_table(spark, data_dir, "history_store"),
        read_table(spark, data_dir, "state_store"),
    )
    return pipeline
