"""Replication of the application's outputs to external systems.

A mirror tracks versions rather than files. On each trigger it looks up the output's current
generation and reads the changes since the last version it sent. It is therefore unaffected by how
writes were batched or compacted, and automatically switches to the rebuilt output after a replace.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from signalstate.folders import Folder, work_folder
from signalstate.operators.logs import range_starts
from signalstate.schemas import LOG_RECORD
from signalstate.sources.logs import LogSink
from signalstate.sources.tables import AppendTable, KeyedTable, Upsertable
from signalstate.streaming.job import HighWaterMark, running

# Ordering on a topic requires one producer task per partition, so this also caps rows per task.
FORWARDED_RECORDS = 10_000_000
_POLL_SECONDS = 0.1

Output = AppendTable | KeyedTable


class Mirror(ABC):
    """Replicates an output to ``target`` with at-least-once delivery.

    ``current`` returns the current generation and its output table.
    """

    def __init__(
        self,
        folder: Folder,
        current: Callable[[], tuple[str, Output]],
        target: LogSink | Upsertable,
    ):
        self.folder = folder
        self.current = current
        self.target = target

    def is_behind(self) -> bool:
        """Return whether the current output has unreplicated writes."""
        generation, output = self.current()
        return output.version() > (HighWaterMark(self.folder / generation).read() or 0)

    def catch_up(self) -> None:
        """Replicate all pending writes."""
        generation, output = self.current()
        high_water_mark = HighWaterMark(self.folder / generation)
        sent_version = high_water_mark.read() or 0
        latest_version = output.version()
        if latest_version > sent_version:
            self._send(
                output,
                sent_version,
                latest_version,
                f"{generation}-{latest_version:010d}",
            )
            high_water_mark.raise_to(latest_version)

    def start(self, interval: str) -> StreamingQuery:
        """Replicate every ``interval`` (e.g. ``10 seconds``). An error terminates the query."""
        rate_stream = self.folder.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        checkpoint = work_folder(self.folder.spark, "mirror-ticks")
        writer = rate_stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.catch_up()
        )
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=checkpoint.path
        )

    @abstractmethod
    def _send(
        self, output: Output, after_version: int, end_version: int, tag: str
    ) -> None:
        """Send the changes in the version range ``(after_version, end_version]``."""


class TableMirror(Mirror):
    """Upserts the current row for each changed key, so stale versions are never sent."""

    def _send(
        self, output: KeyedTable, after_version: int, end_version: int, tag: str
    ) -> None:
        self.target.upsert(output.changed(after_version), tag)


class LogMirror(Mirror):
    """Appends new log records to the target in ascending offset ranges."""

    def _send(
        self, output: Output, after_version: int, end_version: int, tag: str
    ) -> None:
        records_df = output.written(after_version, end_version).select(
            LOG_RECORD.fieldNames()
        )
        start_offsets = range_starts(records_df, "log_offset", FORWARDED_RECORDS)
        for index, (start, end) in enumerate(
            zip(start_offsets, [*start_offsets[1:], 2**63])
        ):
            in_range = col("log_offset").between(start, end - 1)
            self.target.append(
                records_df.filter(in_range), f"{tag}-{index:06d}-{start}-{end}"
            )


@contextmanager
def mirroring(mirrors: Sequence[Mirror], interval: str) -> Iterator[Callable[[], None]]:
    """Run the mirrors until exit, yielding a function that blocks until they have caught up."""
    queries = [mirror.start(interval) for mirror in mirrors]

    def drain() -> None:
        for mirror, query in zip(mirrors, queries):
            while mirror.is_behind() and not query.awaitTermination(_POLL_SECONDS):
                continue

    with running(queries):
        yield drain
