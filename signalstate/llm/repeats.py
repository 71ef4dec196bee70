"""Exact substring deduplication: removes every long byte string that repeats in a corpus.

A global suffix array of a large corpus would be too big to build, but it is not needed: two
suffixes only have to be compared if they begin with the same window of ``min_bytes``, and that
window then has the same anchor in both. The work is therefore partitioned by content:

1. Every anchor that occurs more than once is assigned a *bucket* (the ``home`` column), the lowest
   ID of any text region containing it. A window whose anchor is unique cannot be repeated.
2. Texts are split into *pieces* of adjacent windows that share a bucket, and the pieces are
   shuffled by bucket. Identical pieces are deduplicated and carry their number of copies.
3. Each task builds the Burrows-Wheeler transforms of small shards of its pieces and merges them by
   interleave refinement. This gives the longest common prefix (LCP) of adjacent suffixes, and an
   interval of suffixes that share their first ``min_bytes`` is a repeated window.

A bucket becomes skewed when one passage occurs in many different contexts. Its pieces are then
hash-partitioned into *blocks*, and step 3 finds the windows that repeat within a block. To find
repeats across blocks, each block emits one occurrence of each of its distinct windows. These go
through the same steps again, with whole windows as anchors and regions of only ``min_bytes``. This
strips the context, so each bucket then contains only distinct excerpts of one short region.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from signalstate.folders import Store, materialize, scratch
from signalstate.llm.frames import (
    join_findings,
    broadcast_if_small,
    fingerprint,
    per_key,
    lookup_texts,
)
from signalstate.llm.kernels import anchors, bwt
from signalstate.llm.kernels.arrays import (
    binary_array,
    lengths_to_bounds,
    changes,
    flatten_bytes,
    row_indices,
    run_bounds,
)
from signalstate.llm.tasks import (
    Columns,
    annotate,
    coalesce_batches,
    groups,
    map_stream,
    map_texts,
)

_REGION_BYTES = 2**15
# Hash partitioning is uneven, so the mean block size is only this fraction of the bucket limit.
_BLOCK_SHARE = 0.25
_RUNS = "key binary, first long, last long"


class _MergedPieces(NamedTuple):
    """Concatenated pieces, with masks marking the start of each window that is ``repeated``
    among them and of the ``earliest`` occurrence of each distinct window.
    """

    pieces: pa.RecordBatch
    bounds: np.ndarray
    repeated: np.ndarray
    earliest: np.ndarray

    def runs(self, mask: np.ndarray) -> Columns:
        """Return each run in ``mask`` as a piece and the ``first`` and ``last`` offsets in it."""
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        return {
            "row": rows,
            "key": self.pieces["key"].take(rows),
            "first": starts - self.bounds[rows],
            "last": ends - 1 - self.bounds[rows],
        }


@dataclass(frozen=True)
class RepeatRemover:
    """Finds the bytes of ``text`` covered by a repeated substring of at least ``min_bytes``.

    Occurrences may be in the same document and may overlap, but a substring never spans documents.
    All occurrences count as repeats, including the first one and those in duplicate rows.

    The other settings only affect partitioning: the shard size, how many bytes of small buckets
    are merged together, and the size above which a bucket is split further.
    """

    min_bytes: int = 200
    shard_bytes: int = 2**15
    merge_bytes: int = 2**17
    max_home_bytes: int = 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= anchors.MAX_WINDOW_BYTES:
            raise ValueError(
                f"min_bytes must lie between 1 and {anchors.MAX_WINDOW_BYTES}"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``repeats``, the maximal runs of repeated bytes as (``start``, exclusive ``end``)."""
        key = fingerprint(_utf8())
        texts = docs.select(
            key.alias("key"), _utf8().alias("text"), lit(1).alias("copies")
        )
        with scratch(docs.sparkSession, "repeated-windows") as store:
            windows = self._repeated_windows(texts, max(self.min_bytes // 3, 1), store)
            spans = materialize(self._spans(windows), "repeats")
        return join_findings(docs, key, spans).withColumn(
            "repeats", coalesce("repeats", array())
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Add ``repeats`` and the remaining bytes as ``remainder``, which may be invalid UTF-8."""
        inputs = {"text": _utf8(), "repeats": col("repeats")}
        return annotate(
            self.find(docs), _remove_repeated_bytes, "remainder binary", **inputs
        )

    def _repeated_windows(
        self, texts: DataFrame, anchor_bytes: int, store: Store
    ) -> DataFrame:
        """Return runs of repeated windows per ``key``, as start offsets ``first`` to ``last``."""
        text_pieces = self._cut(texts, anchor_bytes, store)
        pieces = _deduplicate_pieces(text_pieces)
        run_dfs = []
        if anchor_bytes < self.min_bytes:
            piece_sizes = text_pieces.select("home", "piece", "n_bytes").distinct()
            bucket_sizes = piece_sizes.groupBy("home").agg(
                F.sum("n_bytes").alias("load")
            )
            skewed_buckets = store(
                bucket_sizes.filter(col("load") > self.max_home_bytes)
            )
            if not skewed_buckets.isEmpty():
                skewed_buckets = broadcast_if_small(skewed_buckets)
                run_dfs.append(
                    self._crowded_windows(pieces.join(skewed_buckets, "home"), store)
                )
                pieces = pieces.join(skewed_buckets, "home", "left_anti")

        run_dfs.append(map_stream(_repartition_by_home(pieces), self._search, _RUNS))
        return _map_runs_to_texts(reduce(DataFrame.union, run_dfs), text_pieces)

    def _crowded_windows(self, pieces: DataFrame, store: Store) -> DataFrame:
        """Find repeated windows in skewed buckets, whose ``load`` is too large for one merge."""
        n_blocks = ceil(col("load") / max(self.max_home_bytes * _BLOCK_SHARE, 1))
        salted_key = xxhash64("home", pmod(xxhash64("key"), n_blocks))
        blocks = _repartition_by_home(
            pieces.withColumn("home", salted_key).drop("load")
        )
        runs = store(map_stream(blocks, self._search_blocks, f"{_RUNS}, text binary"))
        within_block_runs = runs.filter(col("text").isNull()).drop("text")
        excerpts = runs.filter(col("text").isNotNull()).withColumns(
            {"piece": fingerprint(col("text")), "start": col("first"), "copies": lit(1)}
        )
        excerpt_texts = excerpts.select(col("piece").alias("key"), "text", "copies")
        cross_block_runs = self._repeated_windows(excerpt_texts, self.min_bytes, store)
        return within_block_runs.union(_map_runs_to_texts(cross_block_runs, excerpts))

    def _cut(self, texts: DataFrame, anchor_bytes: int, store: Store) -> DataFrame:
        """Split each distinct text into pieces, with their ``home`` bucket and ``start`` offset."""
        region_bytes = (
            _REGION_BYTES if anchor_bytes < self.min_bytes else self.min_bytes
        )
        with scratch(texts.sparkSession, "anchors") as temp_store:
            schema = "anchor long, key binary, first int, last int, recurs boolean"
            runs = temp_store(
                map_texts(texts, partial(self._anchor, anchor_bytes), schema)
            )
            region_id = xxhash64("key", floor(col("first") / region_bytes))
            recurs = (count("*") > 1) | bool_or("recurs")
            buckets = per_key(
                runs, "anchor", F.min(region_id).alias("home"), recurs.alias("twice")
            )
            routes = sort_array(collect_set(struct("first", "last", "home"))).alias(
                "routes"
            )
            routing = store(
                runs.join(buckets.filter("twice"), "anchor").groupBy("key").agg(routes)
            )
        routed = lookup_texts(texts, routing, F.sum("copies").alias("copies")).join(
            routing, "key"
        )
        schema = "home long, key binary, start long, text binary, copies long"
        metadata_cols = {"piece": fingerprint(col("text")), "n_bytes": length("text")}
        pieces = map_texts(routed, partial(self._slice, region_bytes), schema)
        return store(pieces.withColumns(metadata_cols))

    def _spans(self, windows: DataFrame) -> DataFrame:
        """Merge adjacent or overlapping windows into byte spans."""
        window_spec = Window.partitionBy("key").orderBy("first", "last")
        prev_max_last = F.max("last").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        span_bounds = F.min("first").alias("start"), (
            F.max("last") + self.min_bytes
        ).alias("end")
        return (
            windows.withColumn("gap", col("first") > prev_max_last + self.min_bytes)
            .withColumn("span", count_if("gap").over(window_spec))
            .groupBy("key", "span")
            .agg(*span_bounds)
            .groupBy("key")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
        )

    def _anchor(self, anchor_bytes: int, batch: pa.RecordBatch) -> Columns:
        runs = anchors.find_anchor_runs(
            *flatten_bytes(batch["text"]), self.min_bytes, anchor_bytes
        )
        recurs = runs.hits * batch["copies"].to_numpy()[runs.row] > 1
        return {**runs._asdict(), "key": batch["key"].take(runs.row), "recurs": recurs}

    def _slice(self, region_bytes: int, batch: pa.RecordBatch) -> Columns:
        """Extract runs of windows that share a bucket as pieces, with no window in two pieces."""
        data, bounds = flatten_bytes(batch["text"])
        rows, first, last, buckets = _flatten_records(batch["routes"])
        # Duplicates of a text may have reported the same windows with different run boundaries.
        last = np.maximum.accumulate(bounds[rows] + last)
        prev_last = np.append(-1, last[:-1])
        first = np.maximum(bounds[rows] + first, prev_last + 1)
        is_run_start = changes(rows) | changes(buckets) | (first > prev_last + 1)
        offset_in_run = first - np.maximum.accumulate(first * is_run_start)
        runs = run_bounds(is_run_start | changes(offset_in_run // region_bytes))
        non_empty = first[runs[:-1]] <= last[runs[1:] - 1]
        start_indices = runs[:-1][non_empty]
        ends = last[runs[1:] - 1][non_empty] + self.min_bytes
        return {
            "home": buckets[start_indices],
            "key": batch["key"].take(rows[start_indices]),
            "start": first[start_indices] - bounds[rows[start_indices]],
            "text": [
                data[start:end].tobytes()
                for start, end in zip(first[start_indices], ends)
            ],
            "copies": batch["copies"].take(rows[start_indices]),
        }

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (merged.runs(merged.repeated) for merged in self._merge_homes(batches))

    def _search_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield runs of repeated windows (null ``text``) and excerpts covering each window once."""
        for merged in self._merge_homes(batches):
            repeated = merged.runs(merged.repeated)
            distinct = merged.runs(merged.earliest)
            yield {**repeated, "text": [None] * len(repeated["row"])}
            texts = merged.pieces["text"].to_pylist()
            spans = zip(
                distinct["row"], distinct["first"], distinct["last"] + self.min_bytes
            )
            yield {
                **distinct,
                "text": [texts[row][start:end] for row, start, end in spans],
            }

    def _merge_homes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_MergedPieces]:
        return map(
            self._merge_shards,
            coalesce_batches(groups(batches, ["home"]), self.merge_bytes),
        )

    def _merge_shards(self, pieces: pa.RecordBatch) -> _MergedPieces:
        """Find the repeated windows among the pieces of one or more complete buckets."""
        # Round-robin puts adjacent pieces in different shards, leaving few ties in each sort.
        shard_ids = np.arange(len(pieces)) % (
            pieces["text"].nbytes // self.shard_bytes + 1
        )
        pieces = pieces.take(np.argsort(shard_ids, kind="stable"))
        symbols, bounds = bwt.append_terminators(*flatten_bytes(pieces["text"]))
        at_size_limit = changes(bounds[:-1] // (bwt.MAX_SHARD_SYMBOLS // 2))
        splits = bounds[run_bounds(changes(np.sort(shard_ids)) | at_size_limit)]
        shards = [
            bwt.transform(shard, self.min_bytes)
            for shard in np.split(symbols, splits[1:-1])
        ]
        interleave, lcp = bwt.merge([shard.before for shard in shards], self.min_bytes)

        shard_starts = [offset + shard.starts for offset, shard in zip(splits, shards)]
        suffix_array = np.concatenate(shard_starts)[interleave]
        intervals = run_bounds(lcp < self.min_bytes)
        copies = np.repeat(pieces["copies"].to_numpy(), np.diff(bounds))
        in_range = np.arange(len(symbols)) + self.min_bytes < np.repeat(
            bounds[1:], np.diff(bounds)
        )
        occurrences = np.add.reduceat((copies * in_range)[suffix_array], intervals[:-1])
        repeated = np.empty(len(symbols), bool)
        repeated[suffix_array] = np.repeat(occurrences > 1, np.diff(intervals))
        earliest = np.zeros(len(symbols), bool)
        earliest[np.minimum.reduceat(suffix_array, intervals[:-1])] = occurrences > 0
        return _MergedPieces(pieces, bounds, repeated, earliest)


def _utf8() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    grouped = pieces.groupBy("home", col("piece").alias("key"), "text")
    return grouped.agg(F.sum("copies").alias("copies"))


def _repartition_by_home(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("home").sortWithinPartitions("home")


def _map_runs_to_texts(runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Convert run offsets within pieces to offsets within their source texts."""
    piece_runs = runs.withColumnRenamed("key", "piece")
    offsets = [(col("start") + col(name)).alias(name) for name in ("first", "last")]
    return (
        pieces.select("piece", "key", "start")
        .join(piece_runs, "piece")
        .select("key", *offsets)
    )


def _flatten_records(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = row_indices(lengths_to_bounds(lists.value_lengths().to_numpy()))
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def _remove_repeated_bytes(batch: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    rows, starts, ends = _flatten_records(batch["repeats"])
    span_bounds = (bounds[rows, None] + np.column_stack([starts, ends])).ravel()
    lengths = np.diff(span_bounds, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
    return {
        "remainder": binary_array(
            data[keep_mask], bounds - lengths_to_bounds(n_removed)
        )
    }
