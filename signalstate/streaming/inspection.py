"""Read-only inspection of the pipeline's logs and tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    unix_millis,
)
from pyspark.sql.types import StructType

from signalstate.operators import listings, logs
from signalstate.schemas import LOG_RECORD, POSITION_COLUMNS
from signalstate.sources.logs import Log
from signalstate.streaming.ingestion import Generation
from signalstate.streaming.preview import peek

LOG_NAMES = "normalized", "changelog"


@dataclass(frozen=True)
class GenerationInspector:
    """A read-only view of one generation's outputs, safe to use while ingestion is running."""

    outputs: Generation

    def describe(self) -> dict[str, tuple[str, StructType]]:
        """Return the upstream source and schema of each output."""
        outputs = self.outputs
        return {
            "quarantine": ("raw log", outputs.normalizer.quarantine.schema),
            "normalized": ("raw log", outputs.normalized_log.schema),
            "history": ("normalized", outputs.history.schema),
            "changelog": ("normalized", outputs.changelog.schema),
            "state": ("changelog", outputs.state.schema),
        }

    def census(self) -> DataFrame:
        """Return each output's current and stored row counts, vehicle counts and time range."""
        outputs = self.outputs
        row_time = col("row_time")
        rejects_df = outputs.normalizer.quarantine.read()
        events_df = outputs.normalized_log.read()
        history = outputs.history
        state = outputs.state
        changelog = outputs.changelog
        changes_df = changelog.newest().withColumnRenamed("record_key", "did")
        stats_by_output = {
            "quarantine": _compute_summary_stats(rejects_df, row_time, rejects_df),
            "normalized": _compute_summary_stats(events_df, row_time, events_df),
            "history": _compute_summary_stats(
                history.read(), _to_epoch_millis("db_ingestion_time"), history.written()
            ),
            "changelog": _compute_summary_stats(
                changes_df, row_time, changelog.written()
            ),
            "state": _compute_summary_stats(
                state.read(), _to_epoch_millis("ingestion_time"), state.written()
            ),
        }
        return listings.union_with_label("output_name", stats_by_output)

    def head(self, log_name: str, count: int = 10) -> DataFrame:
        """Return the first ``count`` records of a log, ordered by partition and offset."""
        records_df = self._log(log_name).read().select(LOG_RECORD.fieldNames())
        return listings.head(records_df, POSITION_COLUMNS, count)

    def profile(self, log_name: str) -> DataFrame:
        """Return the size, offsets, times and key skew of each partition of a log."""
        return logs.profile(self._log(log_name).read()).orderBy("log_partition")

    def peek(
        self, log_name: str, count: int = 10, interval: str | None = None
    ) -> DataFrame:
        """Preview a log through a stream with its own checkpoint; see :func:`preview.peek`."""
        return peek(
            self._log(log_name).stream().select(LOG_RECORD.fieldNames()),
            count,
            interval,
        )

    def _log(self, name: str) -> Log:
        return dict(
            zip(LOG_NAMES, (self.outputs.normalized_log, self.outputs.changelog))
        )[name]


def _to_epoch_millis(column_name: str) -> Column:
    return unix_millis(col(column_name).try_cast("timestamp"))


def _compute_summary_stats(
    current_df: DataFrame, row_time: Column, stored_df: DataFrame
) -> DataFrame:
    zero = lit(0).cast("long")
    has_vehicle_id = "did" in current_df.columns
    return current_df.agg(
        F.count("*").alias("n_entries"),
        (count_distinct("did") if has_vehicle_id else zero).alias("n_vehicles"),
        (count_if(isnull("did")) if has_vehicle_id else zero).alias("null_dids"),
        F.min(row_time).alias("least_row_time"),
        F.max(row_time).alias("greatest_row_time"),
        lit(stored_df.count()).cast("long").alias("stored_records"),
    )
