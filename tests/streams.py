"""Helpers for running streaming jobs batch by batch, with restarts and injected failures."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from signalstate.folders import Folder
from signalstate.schemas import ARRIVAL
from signalstate.sources.tables import AppendTable
from signalstate.streaming.job import StreamJob

CRASH_MESSAGE = "crash made up for the test"


def split_into_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a log into batches of roughly equal size, in arrival order."""
    table = df.toArrow().sort_by([(name, "ascending") for name in ARRIVAL])
    size = -(-len(table) // n_batches)
    return [
        df.sparkSession.createDataFrame(table.slice(n * size, size))
        for n in range(n_batches)
    ]


def feed(job: StreamJob, *batches: DataFrame) -> DataFrame:
    """Append each batch to the job's input, restarting the job each time. Return the input stream."""
    for batch_df in batches:
        input_table = AppendTable(job.folder / "test-input", batch_df.schema)
        input_table.append(batch_df.coalesce(2))
        job.catch_up(input_table.stream())
    return input_table.stream()


def feed_with_injected_failures(job: StreamJob, batches: Iterable[DataFrame]) -> None:
    """Run :func:`feed` on three batches, failing the second batch twice before it succeeds.

    The first attempt fails right after its first write. The second fails after all its writes, but
    before the checkpoint is committed.
    """
    first_df, second_df, third_df = batches
    stream_df = feed(job, first_df)
    with crash_after(
        Folder, "rename", only=lambda source, target: "test-input" not in target.path
    ):
        feed(job, second_df)
    with crash_after(type(job), "write"):
        job.catch_up(stream_df)
    feed(job, third_df)


@contextmanager
def crash_after(cls: type, method: str, only=lambda *args: True) -> Iterator[None]:
    """Patch a method to raise after it runs, and assert that this fails a streaming query."""
    original = getattr(cls, method)

    def call_then_raise(*args):
        original(*args)
        if only(*args):
            raise RuntimeError(CRASH_MESSAGE)

    with patch.object(cls, method, call_then_raise), pytest.raises(
        StreamingQueryException, match=CRASH_MESSAGE
    ):
        yield
