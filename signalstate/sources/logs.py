"""Logs backed by Parquet files, JSON files or a Kafka topic, read from the earliest record."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from signalstate.folders import Folder
from signalstate.schemas import LOG_RECORD

# A stream processing a backlog checkpoints after about this much input.
BACKLOG_BATCH_BYTES = 256 * 2**30
BACKLOG_BATCH_RECORDS = 200_000_000
# Split a hot Kafka partition across tasks, each reading at most this many records.
_RECORDS_PER_TASK = 1_000_000
# By default, a file stream skips files more than a week older than the newest one it has seen.
NO_AGE_LIMIT = "36500d"


class Log(Protocol):
    """A source of records that each have a log position and a timestamp."""

    def read(self) -> DataFrame:
        """Read the existing records as a batch."""

    def stream(self) -> DataFrame:
        """Stream existing and new records."""


class LogSink(Protocol):
    """A sink for keyed records."""

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Publish records. A retried batch has the same tag."""


@dataclass(frozen=True)
class FileLog:
    """A log stored as a single file or an append-only folder of files.

    Streams read files by modification time, up to ``max_batch_bytes`` per micro-batch. Without
    that limit, a batch contains all unread files. Jobs that need batches in arrival order should
    use :class:`~signalstate.streaming.replay.LogReplay`.
    """

    location: Folder
    schema: StructType = field(default_factory=lambda: LOG_RECORD)
    file_format: str = "parquet"
    max_batch_bytes: int | None = BACKLOG_BATCH_BYTES

    def read(self) -> DataFrame:
        """Read the existing records as a batch."""
        reader = self.location.spark.read.option("mode", "FAILFAST")
        return self._load(reader, self.location.path)

    def stream(self) -> DataFrame:
        """Stream existing and new records, failing fast if the log does not exist."""
        path = self.location.path
        if not self.location.exists():
            raise FileNotFoundError(f"There is no log at {path}")
        if self.location.is_file():
            # A file stream rejects a single file path, but accepts a glob that matches it.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        reader = self.location.spark.readStream.options(
            maxFileAge=NO_AGE_LIMIT, mode="FAILFAST"
        )
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return self._load(reader, path)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.load(path, self.file_format, self.schema).select(
            self.schema.fieldNames()
        )


@dataclass(frozen=True)
class KafkaLog:
    """A topic with UTF-8 keys and values. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the existing records as a batch."""
        return from_kafka(self.spark.read.load(format="kafka", **self._read_options()))

    def stream(self) -> DataFrame:
        """Stream existing and new records in micro-batches of bounded size."""
        options = {
            "maxOffsetsPerTrigger": str(BACKLOG_BATCH_RECORDS),
            **self._read_options(),
        }
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Publish records at least once. Kafka cannot deduplicate retried batches by ``tag``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka(df).write.save(format="kafka", mode="append", **options)

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.options,
        }


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source columns to the log record schema."""
    return messages_df.select(
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        unix_millis("timestamp").alias("row_time"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert log records to the Kafka sink schema, preserving timestamps and per-partition order.

    Kafka only preserves order per producer, so each source partition is written by a single task.
    """
    sorted_df = records_df.repartition("log_partition").sortWithinPartitions(
        "log_offset"
    )
    return sorted_df.select(
        col("record_key").alias("key"),
        col("payload").alias("value"),
        timestamp_millis("row_time").alias("timestamp"),
    )
