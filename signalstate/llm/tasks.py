"""Run vectorized code in Spark tasks on Arrow batches sized independently of the session config."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalstate.llm.frames import with_struct_fields
from signalstate.llm.kernels.arrays import lengths_to_bounds, changes, run_bounds
from signalstate.session import ship_library

Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]

MAX_BATCH_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 950_000
_ROW_BYTES = 64
_TEXT_TYPES = pa.string(), pa.binary(), pa.large_string(), pa.large_binary()


def map_stream(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator, with output matching ``schema_ddl``."""
    _prepare(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            pa.RecordBatch.from_pydict(output, arrow_schema) for output in func(batches)
        )
        yield from coalesce_batches(results, MAX_BATCH_BYTES)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(map_partition, schema_ddl)


def map_texts(rows: DataFrame, func: BatchFunction, schema_ddl: str) -> DataFrame:
    """Map each size-limited batch to any number of output rows. ``text`` must be non-null."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, split_batch(batch, MAX_BATCH_BYTES))

    return map_stream(rows, map_partition, schema_ddl)


def annotate(
    rows: DataFrame, func: BatchFunction, schema_ddl: str, **inputs: Column
) -> DataFrame:
    """Add the ``schema_ddl`` columns that ``func`` computes per row from ``text`` and other inputs."""
    _prepare(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(arrays), input_names)
        outputs = map(func, split_batch(batch, MAX_BATCH_BYTES))
        output_batches = [
            pa.RecordBatch.from_pydict(output, arrow_schema) for output in outputs
        ]
        table = pa.Table.from_batches(output_batches, arrow_schema)
        return table.to_struct_array().combine_chunks()

    return with_struct_fields(rows, compute_columns(*inputs.values()))


def split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    text_columns = (column for column in batch.columns if column.type in _TEXT_TYPES)
    offsets = lengths_to_bounds(
        sum(pc.binary_length(column).to_numpy() for column in text_columns) + _ROW_BYTES
    )
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by their non-null integer ``keys``, across batch boundaries."""
    buffer, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            run_bounds(np.any([changes(v) for v in key_arrays], axis=0))
        ):
            key = [column[start] for column in key_arrays]
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield _concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate whole batches until they reach ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield _concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size unless already configured.

    Each batch has several off-heap copies, and at Spark's default of 64 MB that overhead outweighs
    the processing itself. The config is read when the plan executes, so it must remain set.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
