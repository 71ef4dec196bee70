"""Append-only, keyed and daily tables on plain Parquet.

Parquet has no MERGE, and rewriting a table for every batch would not scale. Instead, each write
adds one folder and files are immutable: a failed write leaves the table unchanged, and a running
reader keeps its snapshot. A table supports a single writer and one concurrent compaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, takewhile
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when
from pyspark.sql.types import StructType

from signalstate.folders import Folder
from signalstate.operators.keyed import (
    cluster_by_keys,
    hash_prefixed_keys,
    latest_per_key,
    semi_join,
    prune_by_values,
)
from signalstate.schemas import ARRIVAL, BIGINT, BOOLEAN, schema
from signalstate.sources.logs import BACKLOG_BATCH_BYTES, NO_AGE_LIMIT

VERSION_COLUMN = "_version"
_DELETED_COLUMN = "_deleted"


class Upsertable(Protocol):
    """A sink that stores one row per key and supports upserts."""

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Insert rows, fully replacing existing rows with the same key."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that can also be read as a stream."""

    folder: Folder
    schema: StructType

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append rows. A repeated tag is ignored, which makes batch retries idempotent."""
        if tag and (self.folder / tag).exists():
            _write_to_noop_sink(df)
        else:
            self.folder.publish(
                tag or uuid4().hex, df.select(_cast_columns(self.schema))
            )

    def read(self) -> DataFrame:
        """Read all rows."""
        if not self.folder.exists():
            return _create_empty_df(self.folder, self.schema)
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def version(self) -> int:
        """Return the last batch ID plus one, or 0 if empty. For stream-written tables only."""
        return max(self._by_version(), default=0)

    def written(self, after: int, upto: int) -> DataFrame:
        """Read the versions in ``(after, upto]``. Deleting old batches does not renumber them."""
        paths = [
            path
            for version, path in self._by_version().items()
            if after < version <= upto
        ]
        return _load(self.folder, self.schema, paths)

    def stream(self, *, in_order: bool = False) -> DataFrame:
        """Stream existing and new rows. With ``in_order``, no write is split across batches."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "maxFileAge", NO_AGE_LIMIT
        )
        if not in_order:
            reader = reader.option("maxBytesPerTrigger", BACKLOG_BATCH_BYTES)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def _by_version(self) -> dict[int, str]:
        names = self.folder.names()
        return {
            int(name.partition("-")[0]) + 1: (self.folder / name).path for name in names
        }


@dataclass(frozen=True)
class Segment:
    """A folder of a keyed table that covers versions ``first`` through ``last``.

    A segment that starts at 0 is a snapshot and supersedes all older segments.
    """

    first: int
    last: int
    tag: str = ""
    revision: int = 0

    @classmethod
    def named(cls, name: str) -> Segment:
        first, last, *tag = name.split("-", 2)
        last, _, revision = last.partition(".")
        return cls(int(first), int(last), "".join(tag), int(revision or 0))

    @property
    def name(self) -> str:
        version_range = f"{self.first:010d}-{self.last:010d}"
        return (
            version_range
            + f".{self.revision}" * bool(self.revision)
            + f"-{self.tag}" * bool(self.tag)
        )

    @property
    def is_snapshot(self) -> bool:
        return self.first == 0

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class VersionedTable:
    """A table of versioned writes, several of which can be compacted into one segment.

    Each row stores its write version, so a reader can resume from a version after any rewrite.
    """

    folder: Folder
    schema: StructType

    def version(self) -> int:
        """Return the current version, which is the number of writes so far."""
        return _version(self._parts())

    def written(self, after: int = 0, upto: int | None = None) -> DataFrame:
        """Read the rows still stored for versions in ``(after, upto]``; all versions by default."""
        segments = [segment for segment in self._parts() if segment.last > after]
        in_range = col(VERSION_COLUMN).between(
            after + 1, _version(segments) if upto is None else upto
        )
        df = self._scan(segments).filter(in_range)
        # A concurrent compaction and merge can each write a copy of the same row.
        has_overlap = any(
            later.first <= earlier.last for earlier, later in pairwise(segments)
        )
        return self._visible(df.distinct() if has_overlap else df)

    def superseded(self) -> list[str]:
        """Return the paths of the segments that new readers no longer need."""
        return [(self.folder / segment.name).path for segment, _ in self._covered()]

    def release(self, grace_seconds: float = 0) -> None:
        """Delete segments written by this process and superseded at least ``grace_seconds`` ago.

        The grace period lets in-flight reads finish. :meth:`superseded` lists any that remain.
        """
        for segment, replacement in self._covered():
            if (
                not grace_seconds
                or (self.folder / replacement.name).age_seconds() >= grace_seconds
            ):
                (self.folder / segment.name).discard()

    def _add(self, df: DataFrame, is_deleted: Column, tag: str) -> None:
        segments = self._parts()
        if tag and segments and segments[-1].tag == tag:
            _write_to_noop_sink(df)
        else:
            version = _version(segments) + 1
            versioned_df = self._stamp(df, version, is_deleted)
            self.folder.publish(Segment(version, version, tag).name, versioned_df)

    def _parts(self) -> list[Segment]:
        return _get_active_segments(self.folder.names())

    def _covered(self) -> list[tuple[Segment, Segment]]:
        """Pair each superseded segment with the active segment that covers its last version."""
        names = self.folder.names()
        active = _get_active_segments(names)
        superseded = (
            segment for segment in map(Segment.named, names) if segment not in active
        )
        return [
            (segment, next(s for s in active if s.last >= segment.last))
            for segment in superseded
        ]

    def _stamp(self, df: DataFrame, version: int, is_deleted: Column) -> DataFrame:
        version_col = lit(version).cast(BIGINT).alias(VERSION_COLUMN)
        return df.select(
            *_cast_columns(self.schema), version_col, is_deleted.alias(_DELETED_COLUMN)
        )

    def _scan(self, segments: list[Segment]) -> DataFrame:
        storage_schema = schema(
            self.schema, **{VERSION_COLUMN: BIGINT, _DELETED_COLUMN: BOOLEAN}
        )
        return _load(
            self.folder, storage_schema, [(self.folder / s.name).path for s in segments]
        )

    def _rewrite(self, segments: list[Segment], df: DataFrame) -> None:
        """Replace the oldest ``segments`` with ``df``, which must include the metadata columns."""
        revision = segments[-1].revision + 1 if segments[-1].is_snapshot else 0
        self.folder.publish(
            Segment(0, segments[-1].last, segments[-1].tag, revision).name, df
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter(~col(_DELETED_COLUMN)).drop(VERSION_COLUMN, _DELETED_COLUMN)


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, using null-safe key equality.

    Rows with the same key are ranked by the ``order`` columns (nulls lowest), then by version, and
    the highest is kept. An upsert writes only its own rows; readers deduplicate. Once there are
    ``merge_after`` small segments of the same size they are merged, which keeps the segment count
    low when streaming. Every file is sorted by key, so a filter on the first key column can skip
    most data even before compaction.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    merge_after: int = 16

    def read(self) -> DataFrame:
        """Read the current rows in a single scan that supports predicate pushdown on key columns.

        Deduplication takes one shuffle, or none if the table has just been compacted.
        """
        segments = self._parts()
        df = self._scan(segments)
        return self._visible(df if _is_compacted(segments) else self._winners(df))

    def lookup(self, keys_df: DataFrame, prune_by: str | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a subset of the key.

        If ``keys_df`` has few distinct ``prune_by`` values, they are pushed down to the scan.
        """
        segments = self._parts()
        df = self._scan(segments)
        if segments and prune_by:
            df = prune_by_values(df, keys_df, prune_by)
        return self._visible(self._winners(semi_join(df, keys_df)) if segments else df)

    def changed(self, since: int) -> DataFrame:
        """Return the current row of each key written after version ``since``.

        A key is included even if the write did not replace its current row.
        """
        if not since:
            return self.read()
        return self.lookup(
            self.written(since).select(*self.keys), prune_by=self.keys[0]
        )

    def outcomes(self, since: int, rewritten: str = "replaced") -> DataFrame:
        """Return the current rows, labeled with the effect of writes after version ``since``.

        The ``outcome`` column is ``inserted``, ``kept``, or the label passed as ``rewritten``.
        """
        version = col(VERSION_COLUMN)
        rank = struct(*self.order, VERSION_COLUMN)
        value_columns = [
            name for name in self.schema.fieldNames() if name not in self.keys
        ]
        per_key_df = (
            self._scan(self._parts())
            .groupBy(*hash_prefixed_keys(self.keys))
            .agg(
                max_by(struct(*value_columns, _DELETED_COLUMN), rank).alias("winner"),
                max_by(~col(_DELETED_COLUMN), when(version <= since, rank)).alias(
                    "existed"
                ),
                F.max(version > since).alias("written"),
            )
        )
        outcome = (
            when(~col("written"), "kept")
            .when(col("existed"), rewritten)
            .otherwise("inserted")
        )
        current_df = per_key_df.select(*self.keys, "winner.*", outcome.alias("outcome"))
        return current_df.filter(~col(_DELETED_COLUMN)).select(
            *self.schema.fieldNames(), "outcome"
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        version = self.version() + 1
        self.folder.publish(
            Segment(0, version, tag).name, self._stamp(df, version, lit(False))
        )

    def last_tag(self) -> str:
        """Return the tag of the latest write."""
        return "".join(segment.tag for segment in self._parts()[-1:])

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Insert rows, fully replacing existing rows with the same key.

        A write that repeats the previous write's tag is ignored, so batch retries are idempotent.
        """
        self._add(df, lit(False), tag)

    def revise(self, old_df: DataFrame, new_df: DataFrame, tag: str = "") -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the difference."""
        row = struct(*_cast_columns(self.schema))
        combined_df = old_df.select(*self.keys, row.alias("old")).unionByName(
            new_df.select(*self.keys, row.alias("new")), allowMissingColumns=True
        )
        paired_df = combined_df.groupBy(*self.keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changes_df = paired_df.filter(~col("old").eqNullSafe(col("new"))).select(
            coalesce("new", "old").alias("row"),
            col("new").isNull().alias(_DELETED_COLUMN),
        )
        self._add(
            changes_df.select("row.*", _DELETED_COLUMN), col(_DELETED_COLUMN), tag
        )

    def compact(self) -> None:
        """Rewrite the table as one snapshot clustered by key, which can be read without a shuffle.

        The snapshot covers only the versions it has read, so concurrent upserts are safe.
        """
        segments = self._parts()
        if not _is_compacted(segments):
            current_df = self._winners(self._scan(segments)).filter(
                ~col(_DELETED_COLUMN)
            )
            self._rewrite(segments, cluster_by_keys(current_df, self.keys))

    def _add(self, df: DataFrame, is_deleted: Column, tag: str) -> None:
        super()._add(df, is_deleted, tag)
        self._merge_small_parts(self._parts())

    def _merge_small_parts(self, segments: list[Segment]) -> None:
        latest = segments[-1]
        small_segments = list(
            takewhile(
                lambda s: not s.is_snapshot and s.writes <= latest.writes,
                reversed(segments),
            )
        )
        if len(small_segments) >= self.merge_after:
            merged = Segment(small_segments[-1].first, latest.last, latest.tag)
            self.folder.publish(
                merged.name,
                cluster_by_keys(self._winners(self._scan(small_segments)), self.keys),
            )
            self._merge_small_parts([*segments[: -len(small_segments)], merged])

    def _stamp(self, df: DataFrame, version: int, is_deleted: Column) -> DataFrame:
        return super()._stamp(df, version, is_deleted).sortWithinPartitions(*self.keys)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.order, VERSION_COLUMN])


@dataclass(frozen=True)
class CatalogTable:
    """An existing table in a format that supports MERGE, such as Delta Lake or Iceberg.

    Stream writers accept it in place of a :class:`KeyedTable`; both deduplicate the same way.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ARRIVAL

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Merge rows by key. The merge is idempotent, so the tag is not stored."""
        columns = df.sparkSession.table(self.name).columns
        source_df = (
            latest_per_key(df, self.keys, self.order).select(columns).alias("incoming")
        )
        merge_condition = " AND ".join(
            f"incoming.{key} <=> {self.name}.{key}" for key in self.keys
        )
        source_rank, target_rank = (
            struct(*(f"{table}.{name}" for name in self.order))
            for table in ("incoming", self.name)
        )
        merge = source_df.mergeInto(self.name, expr(merge_condition))
        merge.whenMatched(
            source_rank >= target_rank
        ).updateAll().whenNotMatched().insertAll().merge()


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``utc_day``. A write overwrites only the partitions it contains."""

    folder: Folder
    schema: StructType

    def write(self, df: DataFrame) -> None:
        """Publish a new revision of every daily partition present in ``df``."""
        staging = self.folder.draft()
        rebalanced_df = df.select(_cast_columns(self.schema)).hint(
            "rebalance", "utc_day"
        )
        rebalanced_df.write.partitionBy("utc_day").parquet(staging.path)
        for name in staging.names():
            partition = self.folder / name
            partition.create()
            revisions = [
                int(revision.removeprefix("revision="))
                for revision in partition.names()
            ]
            (staging / name).rename(
                partition / f"revision={max(revisions, default=0) + 1:06d}"
            )

    def read(self) -> DataFrame:
        """Read the latest revision of every daily partition."""
        partitions = [self.folder / name for name in self.folder.names()]
        paths = [(p / revision).path for p in partitions for revision in p.names()[-1:]]
        if not paths:
            return _create_empty_df(self.folder, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.fieldNames())


def _get_active_segments(names: list[str]) -> list[Segment]:
    """Return the segments that have not been superseded, oldest first."""
    segments: list[Segment] = []
    for segment in sorted(
        map(Segment.named, names), key=lambda s: (s.first, -s.last, -s.revision)
    ):
        if segment.last > _version(segments):
            segments.append(segment)
    return segments


def _is_compacted(segments: list[Segment]) -> bool:
    return all(segment.is_snapshot for segment in segments)


def _version(segments: list[Segment]) -> int:
    return segments[-1].last if segments else 0


def _cast_columns(table_schema: StructType) -> list[Column]:
    return [
        col(f.name).cast(f.dataType.simpleString()).alias(f.name) for f in table_schema
    ]


def _load(folder: Folder, table_schema: StructType, paths: list[str]) -> DataFrame:
    return (
        folder.spark.read.schema(table_schema).parquet(*paths)
        if paths
        else _create_empty_df(folder, table_schema)
    )


def _create_empty_df(folder: Folder, table_schema: StructType) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
    return folder.spark.createDataFrame([], table_schema).limit(0)


def _write_to_noop_sink(df: DataFrame) -> None:
    # A stateful stream commits its state only if the batch is evaluated, even on a retry.
    df.write.format("noop").mode("append").save()
