"""Logs whose size is bounded by key-based compaction or time-based retention.

Records keep their log positions. A reader that tracks the log's ``version`` and uses ``written``
to fetch later records sees no duplicates, even if compaction or expiry runs between reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalstate.folders import Folder, materialize
from signalstate.operators.joins import join_per_key
from signalstate.operators.logs import retention
from signalstate.operators.sequences import BY_ARRIVAL
from signalstate.schemas import ARRIVAL, BIGINT, INT, LOG_RECORD, schema
from signalstate.sources.logs import BACKLOG_BATCH_BYTES, NO_AGE_LIMIT
from signalstate.sources.tables import (
    VERSION_COLUMN,
    KeyedTable,
    Segment,
    VersionedTable,
)

_START_OFFSET = schema(log_partition=INT, start_offset=BIGINT)


class Changelog(KeyedTable):
    """A compacted log that retains at least the latest record for each key."""

    def __init__(self, folder: Folder, merge_after: int = KeyedTable.merge_after):
        super().__init__(folder, LOG_RECORD, ["record_key"], ARRIVAL, merge_after)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append records, compacting recent segments every ``merge_after`` writes."""
        self.upsert(df, tag)

    def read(self) -> DataFrame:
        """Read all records not yet removed by compaction."""
        return self.written()

    def newest(self) -> DataFrame:
        """Return the latest record for each key."""
        return super().read()

    def stream(self) -> DataFrame:
        """Stream existing and new records with at-least-once delivery.

        If compaction deletes a file, the reader picks up its replacements, so it never misses the
        latest record for a key. Consumers must use the log position to identify that record.
        """
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).options(
            maxFileAge=NO_AGE_LIMIT,
            maxBytesPerTrigger=BACKLOG_BATCH_BYTES,
            ignoreMissingFiles=True,
        )
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class RetainedLog(VersionedTable):
    """A log with time-based retention that expires records from the start of each partition."""

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append records. A write with the same tag as the previous write is ignored."""
        self._add(df, lit(False), tag)

    def read(self) -> DataFrame:
        """Read the retained records."""
        return self.written()

    def start_offsets(self) -> DataFrame:
        """Return each partition's start offset after its last expiry, even if it is now empty."""
        return self._starts.read()

    def expire(self, cutoff_ms: int) -> DataFrame:
        """Apply :func:`~signalstate.operators.logs.retention` and return its report.

        Only segments up to the last one with an expired record are rewritten, and they are replaced
        atomically. Call :meth:`release` to free their storage.
        """
        report_df = materialize(retention(self.read(), cutoff_ms), "retention")
        offsets_df = report_df.select(_START_OFFSET.fieldNames())
        is_expired = col("log_offset") < col("start_offset")

        def scan_with_start_offsets(segments: list[Segment]) -> DataFrame:
            return join_per_key(
                self._scan(segments), offsets_df, ["log_partition"], BY_ARRIVAL
            )

        segments = self._parts()
        max_expired_version = (
            scan_with_start_offsets(segments)
            .filter(is_expired)
            .select(F.max(VERSION_COLUMN))
            .first()[0]
        )
        # Persist start offsets first, since they cannot be recomputed for an emptied partition.
        self._starts.upsert(offsets_df)
        if max_expired_version is not None:
            affected_segments = [s for s in segments if s.first <= max_expired_version]
            self._rewrite(
                affected_segments,
                scan_with_start_offsets(affected_segments)
                .filter(~is_expired)
                .drop("start_offset"),
            )
        return report_df

    @property
    def _starts(self) -> KeyedTable:
        folder = self.folder / "_starts"
        return KeyedTable(folder, _START_OFFSET, ["log_partition"], ["start_offset"])
