"""Throughput and consumer lag metrics for streaming jobs."""

import time
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lead, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from signalstate.folders import Folder
from signalstate.operators.listings import union_with_label
from signalstate.schemas import BIGINT, DOUBLE, LOGGED_EVENT, STRING, schema
from signalstate.sources.logs import Log
from signalstate.sources.tables import AppendTable
from signalstate.streaming.job import BatchContext, StreamJob

_BATCH_METRICS = schema(
    run_id=STRING,
    batch_no=BIGINT,
    observed_at=BIGINT,
    busy_seconds=DOUBLE,
    n_records=BIGINT,
    greatest_offset=BIGINT,
)


class BatchMetricsRecorder(StreamJob):
    """Appends record counts per run and batch to ``ledger``, grouped by the ``by`` column.

    When wrapping a ``job``, which must be stateless, it records what that job has written.
    Otherwise it reads only log positions, so it can track the end of a log cheaply.
    """

    def __init__(
        self, folder: Folder, job: StreamJob | None = None, by: str = "log_partition"
    ):
        super().__init__(folder)
        self.job = job
        self.by = by
        group_schema = schema(**{by: LOGGED_EVENT[by].dataType})
        self.ledger = AppendTable(
            folder / "ledger", schema(group_schema, _BATCH_METRICS)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream if self.job else stream.select(self.by, "log_offset")

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        busy_seconds = None
        if self.job:
            start_time = time.monotonic()
            self.job.write(self.job.transform(batch_df), batch)
            busy_seconds = time.monotonic() - start_time
        metrics_df = batch_df.groupBy(self.by).agg(
            lit(batch.run_id).alias("run_id"),
            lit(batch.number).alias("batch_no"),
            lit(time.time_ns() // 1_000_000).alias("observed_at"),
            lit(busy_seconds).alias("busy_seconds"),
            count("*").alias("n_records"),
            F.max("log_offset").alias("greatest_offset"),
        )
        self.ledger.append(metrics_df, batch.tag)

    def records_per_run(self, columns: Sequence[str]) -> DataFrame:
        """Return record counts per ``by`` value for the first non-empty runs, one column each."""
        metrics_df = self.ledger.read()
        runs_df = (
            metrics_df.groupBy("run_id")
            .agg(F.min("batch_no").alias("first"))
            .orderBy("first")
        )
        run_ids = [run.run_id for run in runs_df.take(len(columns))]
        run_totals = (
            F.sum(when(col("run_id") == run_id, col("n_records")).otherwise(0)).alias(
                name
            )
            for name, run_id in zip_longest(columns, run_ids)
        )
        return metrics_df.groupBy(self.by).agg(*run_totals)


class MonitoredWriter:
    """Runs a writer while recording metrics for both the writer and its source log."""

    def __init__(self, writer: StreamJob):
        self.log_meter = BatchMetricsRecorder(writer.folder / "log_meter")
        self.writer_meter = BatchMetricsRecorder(writer.folder, writer)

    def start(self, log: Log, interval: str | None = None) -> list[StreamingQuery]:
        """Start both queries. ``interval`` behaves as in :meth:`StreamJob.start`."""
        recorders = (self.log_meter, self.writer_meter)
        return [recorder.start(log.stream(), interval) for recorder in recorders]

    def lag(self) -> DataFrame:
        """Return the consumer lag per partition each time the log or the writer advanced.

        Only the two metrics tables are read, so this is safe to call while the queries run.
        ``moved`` names the side that advanced, ``records_per_second`` is the writer's throughput,
        and ``is_current`` marks each partition's latest row.
        """
        metrics = {
            "log": self.log_meter.ledger.read(),
            "writer": self.writer_meter.ledger.read(),
        }
        running_window = Window.partitionBy("log_partition").orderBy(
            "observed_at", "moved"
        )
        is_writer = col("moved") == "writer"
        record_count = col("n_records")
        offset = col("greatest_offset")
        consumed_count = F.sum(when(is_writer, record_count).otherwise(0)).over(
            running_window
        )
        produced_count = F.sum(when(~is_writer, record_count)).over(running_window)
        return union_with_label("moved", metrics).select(
            "log_partition",
            "observed_at",
            "moved",
            F.max(offset).over(running_window).alias("end_offset"),
            F.max(when(is_writer, offset))
            .over(running_window)
            .alias("consumed_offset"),
            consumed_count.alias("consumed_records"),
            # Clamp to zero: the writer can consume a record before the log's recorder counts it.
            greatest(produced_count - consumed_count, lit(0)).alias("lag_records"),
            try_divide(record_count, "busy_seconds").alias("records_per_second"),
            lead("moved").over(running_window).isNull().alias("is_current"),
        )
