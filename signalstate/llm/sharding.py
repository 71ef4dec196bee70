"""Assign rows to size-balanced shards using only built-in Spark functions.

Rows are ordered by a hash of their keys, giving a deterministic shuffle. Quantiles of a
size-weighted sample of those hashes split the key space into ranges, and oversized ranges are
resampled and split again. Each range is sorted independently; the exact range totals then give each
row's global byte offset, which determines its shard. Sampling affects only how the work is
distributed, never the result.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    greatest,
    lit,
    lpad,
    rand,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from signalstate.folders import materialize
from signalstate.functions.columns import constant_array, range_index
from signalstate.llm.frames import temp_column_name

_RANGES_PER_SHARD = 4
_SAMPLES_PER_RANGE = 16


class _KeyRange(NamedTuple):
    """A key range from ``start`` (inclusive) to the next range's start (exclusive)."""

    start: str
    rows: int = 0
    bytes: int = 0
    divisible: bool = False


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    keys: Sequence[str],
    range_bytes: int = 2**31,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot``, a contiguous index within the shard.

    A shard's total ``size`` differs from the mean by less than the largest row; a size that is
    null or below 1 counts as 1. Rows sharing the first of the ``keys`` are adjacent but may span
    shard boundaries, so heavy duplication cannot overfill a shard. Nulls are treated as ordinary
    key values. Rows that match on all keys get adjacent slots, smaller rows first.

    The input is materialized once, so select only the required columns. Each task sorts ranges of
    at most about ``range_bytes``, and about 16 sampled keys per range are collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    entry_col = temp_column_name()
    range_col = temp_column_name()
    rank_col = temp_column_name()
    # Append the partition ID as a salt so that even a large set of identical rows can be split.
    key_parts = [*(xxhash64(name) for name in keys), spark_partition_id()]
    key = concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)).alias("key")
    weight = greatest(size.cast("long"), lit(1)).alias("size")
    keyed_df = materialize(
        rows.withColumn(entry_col, struct(key, weight)), "shard-input"
    )
    key = col(entry_col)["key"]
    weight = col(entry_col)["size"]

    ranges = _balanced_ranges(
        keyed_df.select(f"{entry_col}.*"), num_shards, range_bytes
    )
    row_offsets = _prefix_sums(key_range.rows for key_range in ranges)
    byte_offsets = _prefix_sums(key_range.bytes for key_range in ranges)
    total_bytes = max(sum(key_range.bytes for key_range in ranges), 1)

    range_window = Window.partitionBy(range_col).orderBy(key, weight)
    running_bytes = F.sum(weight).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    twice_midpoint = (2 * (byte_offsets[col(range_col)] + running_bytes) - weight).cast(
        "decimal(20)"
    )
    ranked_df = keyed_df.withColumn(range_col, _range_index(key, ranges)).withColumns(
        {
            "shard": call_function(
                "div", twice_midpoint * num_shards, lit(2 * total_bytes)
            ).cast("int"),
            rank_col: row_offsets[col(range_col)] + row_number().over(range_window) - 1,
        }
    )
    shard_counts = dict(ranked_df.groupBy("shard").count().collect())
    shard_offsets = _prefix_sums(
        shard_counts.get(shard, 0) for shard in range(num_shards)
    )
    slot = col(rank_col) - shard_offsets[col("shard")]
    return ranked_df.withColumn("slot", slot).drop(entry_col, range_col, rank_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot. ``path`` must not already exist."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _balanced_ranges(
    entries_df: DataFrame, num_shards: int, range_bytes: int
) -> list[_KeyRange]:
    """Split the key space repeatedly until no divisible range exceeds twice the target size."""
    ranges = _compute_range_stats(entries_df, [_KeyRange("")])
    target_bytes = max(
        min(ranges[0].bytes / (num_shards * _RANGES_PER_SHARD), range_bytes), 1
    )
    for attempt in count():
        oversized = [
            key_range.divisible and key_range.bytes > 2 * target_bytes
            for key_range in ranges
        ]
        if not any(oversized):
            break
        split_keys = _find_split_keys(
            entries_df, ranges, oversized, target_bytes, attempt
        )
        starts = sorted({*split_keys, *(key_range.start for key_range in ranges)})
        ranges = _compute_range_stats(
            entries_df, [_KeyRange(start) for start in starts]
        )
    return ranges


def _compute_range_stats(
    entries_df: DataFrame, ranges: list[_KeyRange]
) -> list[_KeyRange]:
    divisible = F.min(xxhash64("key")) != F.max(xxhash64("key"))
    grouped = entries_df.groupBy(_range_index(col("key"), ranges).alias("index"))
    stats_rows = grouped.agg(F.count("*"), F.sum("size"), divisible).collect()
    stats = {index: values for index, *values in stats_rows}
    return [
        _KeyRange(key_range.start, *stats.get(index, ()))
        for index, key_range in enumerate(ranges)
    ]


def _find_split_keys(
    entries_df: DataFrame,
    ranges: list[_KeyRange],
    oversized: list[bool],
    target_bytes: float,
    seed: int,
) -> list[str]:
    """Return keys that split the oversized ranges into subranges of about ``target_bytes``."""
    stride = target_bytes / _SAMPLES_PER_RANGE
    sampled_df = entries_df.filter(rand(seed) * stride < col("size")).withColumn(
        "index", _range_index(col("key"), ranges)
    )
    oversized_df = sampled_df.filter(constant_array(oversized, "boolean")[col("index")])
    weight = F.sum(greatest("size", lit(stride)))
    samples = sorted(oversized_df.groupBy("index", "key").agg(weight).collect())

    split_keys = []
    for index, range_samples in groupby(samples, key=lambda row: row[0]):
        _, keys, weights = zip(*range_samples)
        cumulative_weights = list(accumulate(weights))
        num_parts = math.ceil(ranges[index].bytes / target_bytes)
        for part in range(1, num_parts):
            position = bisect_left(
                cumulative_weights, cumulative_weights[-1] * part / num_parts
            )
            split_keys.append(keys[position])
            if weights[position] * num_parts >= cumulative_weights[-1]:
                # Isolate a hot key in its own range by adding a boundary just after it.
                split_keys.append(keys[position] + "0")
    return split_keys


def _range_index(key: Column, ranges: list[_KeyRange]) -> Column:
    return range_index(key, [key_range.start for key_range in ranges], "string")


def _prefix_sums(values: Iterable[int]) -> Column:
    return constant_array(accumulate(values, initial=0))
