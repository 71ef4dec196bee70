"""Preview a live stream without affecting the jobs that consume it."""

from threading import Event

from pyspark.sql import DataFrame

from signalstate.folders import Folder, work_folder
from signalstate.sources.tables import AppendTable
from signalstate.streaming.job import BatchContext, StreamJob

_POLL_SECONDS = 0.05


class _PreviewJob(StreamJob):
    def __init__(self, folder: Folder, stream: DataFrame, count: int):
        super().__init__(folder)
        self.rows = AppendTable(folder / "rows", stream.schema)
        self.complete = Event()
        self._count = count
        self._missing = count

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        if self._missing:
            self.rows.append(batch_df.limit(self._missing), batch.tag)
            self._missing = self._count - self.rows.read().count()
        if not self._missing:
            self.complete.set()


def peek(stream: DataFrame, count: int = 10, interval: str | None = None) -> DataFrame:
    """Return up to ``count`` arbitrary rows of a stream, stopping the query once it has enough.

    With an ``interval``, wait for more rows to arrive. Otherwise, read only the available data.
    """
    job = _PreviewJob(work_folder(stream.sparkSession, "peek"), stream, count)
    query = job.start(stream, interval)
    try:
        # Stopping in the middle of a batch would be logged as an error, so let it finish.
        while not (job.complete.is_set() and query.lastProgress):
            if query.awaitTermination(_POLL_SECONDS):
                break
    finally:
        query.stop()
    return job.rows.read()
