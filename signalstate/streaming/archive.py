"""An archive of every raw record exactly as it was received, as JSON Lines partitioned by day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from signalstate.folders import Folder
from signalstate.functions.times import utc_day
from signalstate.schemas import DATE, LOG_RECORD, schema
from signalstate.streaming.job import trigger

ARCHIVED_RECORD = schema(LOG_RECORD, utc_day=DATE)


@dataclass(frozen=True)
class LogArchiver:
    """Archives raw log records.

    Spark's file sink tracks its committed files, so a restart does not create duplicates.
    """

    folder: Folder

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Archive a batch every ``interval``, or run until caught up if no interval is given."""
        dated_df = records_df.select(
            *LOG_RECORD.fieldNames(), utc_day("row_time").alias("utc_day")
        )
        return (
            dated_df.writeStream.format("json")
            .partitionBy("utc_day")
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger(interval))
            .start((self.folder / "records").path)
        )

    def read(self) -> DataFrame:
        """Read the archived records."""
        return self.folder.spark.read.schema(ARCHIVED_RECORD).json(
            (self.folder / "records").path
        )

    def manifest(self) -> DataFrame:
        """Summarize the archive by day and log partition, for reconciliation against the log."""
        payload_size = octet_length("payload")
        return (
            self.read()
            .groupBy("utc_day", "log_partition")
            .agg(
                count("*").alias("n_records"),
                count_if(payload_size.isNull()).alias("null_payloads"),
                count_if(payload_size == 0).alias("empty_payloads"),
                F.sum(coalesce(payload_size, lit(0))).alias("payload_bytes"),
                F.min("log_offset").alias("least_offset"),
                F.max("log_offset").alias("greatest_offset"),
            )
        )
