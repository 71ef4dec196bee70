"""Replay a stored log as a stream of ordered ranges, regardless of the order of its files."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lpad

from signalstate.folders import Folder
from signalstate.functions.columns import range_index
from signalstate.operators.logs import range_starts
from signalstate.sources.logs import BACKLOG_BATCH_RECORDS, FileLog
from signalstate.sources.tables import AppendTable
from signalstate.streaming.job import BatchContext, StreamJob


class LogReplay(StreamJob):
    """A log that replays the records of ``source`` one range of the ``by`` column at a time.

    New source files are first range-partitioned into staging folders in one stateless pass.
    Releasing a range is then a rename, so after a crash both the replay and its consumer resume
    from the range they had reached. A backlog is split into at least ``min_ranges`` ranges, each
    holding up to roughly ``range_records`` records.
    """

    def __init__(
        self,
        folder: Folder,
        source: FileLog,
        by: str = "log_offset",
        range_records: int = BACKLOG_BATCH_RECORDS,
        min_ranges: int = 2,
    ):
        super().__init__(folder)
        self.source = replace(source, max_batch_bytes=None)
        self.by = by
        self.range_records = range_records
        self.min_ranges = min_ranges
        self._waiting = folder / "waiting"
        self._released = AppendTable(folder / "released", source.schema)

    def read(self) -> DataFrame:
        """Return the records released so far."""
        return self._released.read()

    def stream(self) -> DataFrame:
        """Stream the records of past and future releases. A range is never split across batches."""
        return self._released.stream(in_order=True)

    def release(self) -> Iterator[str]:
        """Release one range per iteration and yield its name."""
        self.catch_up(self.source.stream())
        self._released.folder.create()
        for batch_tag in self._waiting.names():
            for partition in (self._waiting / batch_tag).names():
                range_name = f"{batch_tag}-{partition.removeprefix('range=')}"
                (self._waiting / batch_tag / partition).rename(
                    self._released.folder / range_name
                )
                yield range_name

    def feed(self, job: StreamJob) -> None:
        """Replay the source through ``job``, one batch per range."""
        if self._released.version():
            job.catch_up(self.stream())
        for _ in self.release():
            job.catch_up(self.stream())

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        if not (self._waiting / batch.tag).exists():
            lower_bounds = range_starts(
                batch_df, self.by, self.range_records, self.min_ranges
            )
            range_id = lpad(
                range_index(col(self.by), lower_bounds).cast("string"), 10, "0"
            )
            partitioned_df = batch_df.withColumn("range", range_id).hint(
                "rebalance", "range"
            )
            self._waiting.publish(batch.tag, partitioned_df, "range")
