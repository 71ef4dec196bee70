"""Shared streaming job infrastructure: checkpoints, triggers and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalstate.folders import Folder, is_local

# State grows with the fleet and never expires, so it is kept on disk rather than on the heap.
# These defaults apply only to settings that the session has not configured.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchContext:
    """Identifies a micro-batch. ``stream_id`` is stable across restarts; ``run_id`` is not."""

    stream_id: str
    run_id: str
    number: int

    @property
    def tag(self) -> str:
        """Idempotency key that is unique to this batch and stable across retries."""
        return f"{self.number:010d}-{self.stream_id}"


@dataclass(frozen=True)
class HighWaterMark:
    """A monotonically increasing value, persisted as the name of an empty folder."""

    folder: Folder

    def read(self) -> int | None:
        """Return the highest recorded value, or None if there is none."""
        return max(map(int, self.folder.names()), default=None)

    def raise_to(self, value: int) -> None:
        """Advance the mark to ``value``, unless it is already at or above it."""
        previous = self.read()
        marker = self.folder / str(value)
        if previous is None:
            marker.create()
        elif value > previous:
            (self.folder / str(previous)).rename(marker)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and any tables it owns in ``folder``.

    Starting a job on the same folder resumes from the checkpoint. Spark retries the last batch
    if the job stopped before committing it, so :meth:`write` must pass ``batch.tag`` to the
    tables. A job that reads back one of its own tables must write that table last, so that
    either all writes have completed or the retry sees the same data as the first attempt.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``10 seconds``), or run until caught up if omitted."""
        query_future: Future[StreamingQuery] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query = query_future.result()
            self.write(batch_df, BatchContext(query.id, query.runId, batch_id))

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger(interval))
            .foreachBatch(process_batch)
        )
        with _use_state_store_defaults(stream.sparkSession):
            query_future.set_result(writer.start())
        return query_future.result()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        await_all([self.start(stream)])


def trigger(interval: str | None) -> dict[str, str | bool]:
    """Return ``DataStreamWriter.trigger`` kwargs for a processing-time or available-now trigger."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    active_queries: list[StreamingQuery] = []
    with ThreadPoolExecutor(max_workers=32) as pool:
        try:
            for query in queries:
                active_queries.append(query)
            futures = [pool.submit(query.awaitTermination) for query in active_queries]
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()
        finally:
            for query in active_queries:
                query.stop()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until the queries have caught up, and stop them on exit.

    List upstream queries first. The yielded function raises the error of a failed query.
    """

    def drain() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        yield drain
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults temporarily. A query copies the session config when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
