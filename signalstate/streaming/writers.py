"""Ingestion jobs that normalize the raw log and load the history and state stores from logs."""

import logging
import time
from abc import abstractmethod
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from signalstate.folders import Folder
from signalstate.operators.decode import accepted, decode, rejected
from signalstate.operators.encode import normalize, with_payload
from signalstate.operators.history import history_rows
from signalstate.payloads import (
    NORMALIZED_PAYLOAD,
    RAW_PAYLOAD,
    PayloadFormat,
    build_state_payload_format,
)
from signalstate.schemas import HISTORY, LOG_RECORD, schema
from signalstate.signals import VEHICLE_SIGNALS, Signals
from signalstate.sources.stores import open_quarantine_table
from signalstate.sources.tables import AppendTable, Upsertable
from signalstate.streaming.job import BatchContext, StreamJob, cached

logger = logging.getLogger(__name__)

# Normalized records store typed fields alongside the JSON, so Spark jobs need not parse it again.
NORMALIZED_RECORD = schema(LOG_RECORD, HISTORY)


@dataclass(frozen=True)
class RetryingTable:
    """A table wrapper that retries failed upserts after a fixed delay."""

    table: Upsertable
    retries: int = 5
    pause_seconds: float = 0.75

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert with retries, raising the last error if all attempts fail."""
        for attempt in range(1, self.retries + 1):
            try:
                return self.table.upsert(df, tag)
            except (OSError, Py4JJavaError, PySparkException) as error:
                logger.warning(
                    "Write failed, retry %d of %d: %s", attempt, self.retries, error
                )
                time.sleep(self.pause_seconds)
        return self.table.upsert(df, tag)


class DecodingJob(StreamJob):
    """Decodes a JSON log, routing invalid records to ``quarantine`` instead of failing."""

    def __init__(self, folder: Folder, payload_format: PayloadFormat):
        super().__init__(folder)
        self.fields = payload_format
        self.quarantine = open_quarantine_table(folder / "quarantine")

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Decode and validate records, adding typed fields and a rejection ``reason``, if any."""
        return decode(records_df, self.fields)

    def transform(self, stream: DataFrame) -> DataFrame:
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        return self.screen(stream).withColumn("payload", rejected_payload)

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        with cached(batch_df):
            if not rejected(batch_df).isEmpty():
                self.quarantine.append(rejected(batch_df), batch.tag)
            self.write_valid(accepted(batch_df), batch)

    @abstractmethod
    def write_valid(self, valid_df: DataFrame, batch: BatchContext) -> None:
        """Write the valid decoded records of a batch."""


class Normalizer(DecodingJob):
    """Publishes each valid raw record once to ``log``, keyed by vehicle, at its source position."""

    def __init__(self, folder: Folder):
        super().__init__(folder, RAW_PAYLOAD)
        self.log = AppendTable(folder / "log", NORMALIZED_RECORD)

    def write_valid(self, valid_df: DataFrame, batch: BatchContext) -> None:
        self.log.append(
            with_payload(normalize(valid_df), NORMALIZED_PAYLOAD), batch.tag
        )


class HistorySink(DecodingJob):
    """Upserts events from a normalized JSON log into a history table."""

    def __init__(self, folder: Folder, history: Upsertable):
        super().__init__(folder, NORMALIZED_PAYLOAD)
        self.history = history

    def write_valid(self, valid_df: DataFrame, batch: BatchContext) -> None:
        self.history.upsert(valid_df, batch.tag)


class StateSink(DecodingJob):
    """Upserts full rows from a state changelog into a state table, retrying failed writes.

    Null payloads are not treated as tombstones. They are quarantined, as are rows with no
    vehicle ID.
    """

    def __init__(
        self, folder: Folder, state: Upsertable, signals: Signals = VEHICLE_SIGNALS
    ):
        super().__init__(folder, build_state_payload_format(signals))
        self.state = RetryingTable(state)

    def screen(self, records_df: DataFrame) -> DataFrame:
        reason = coalesce("reason", when(col("did").isNull(), "no_did"))
        return super().screen(records_df).withColumn("reason", reason)

    def write_valid(self, valid_df: DataFrame, batch: BatchContext) -> None:
        self.state.upsert(valid_df, batch.tag)


class HistoryWriter(StreamJob):
    """Upserts already decoded events into a history table."""

    def __init__(self, folder: Folder, history: Upsertable):
        super().__init__(folder)
        self.history = history

    def transform(self, stream: DataFrame) -> DataFrame:
        return history_rows(stream)

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        self.history.upsert(batch_df, batch.tag)
