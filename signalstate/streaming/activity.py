"""Vehicle activity sessions and inactivity alerts that handle arbitrarily late events.

Spark's session windows need either a watermark, which drops late events, or complete mode, which
rewrites every session with every batch. These jobs merge each batch into the stored sessions of
the affected vehicles, and write only what changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    least,
    lit,
    nullif,
    when,
)

from signalstate.folders import Folder
from signalstate.functions.readings import is_signal
from signalstate.functions.times import HOUR_MS, MINUTE_MS, period_start
from signalstate.operators.readings import filter_valid_event_times
from signalstate.schemas import BIGINT, STRING, schema
from signalstate.signals import SPEED
from signalstate.sources.tables import KeyedTable
from signalstate.streaming.job import BatchContext, HighWaterMark, StreamJob, cached

SPAN = schema(did=STRING, first_instant=BIGINT, last_instant=BIGINT)
# Key by end time first so that scans can skip old spans.
SPAN_KEY = ("last_instant", "did")
SESSION = schema(SPAN, n_events=BIGINT, speed_events=BIGINT)
SILENCE = schema(did=STRING, silent_from=BIGINT, silent_until=BIGINT)
_OPEN_SILENCE_END = 2**63 - 1


class ActivitySessions(StreamJob):
    """Sessionizes each vehicle's events by event time and stores the result in ``sessions``."""

    def __init__(self, folder: Folder, max_gap_ms: int = 15 * MINUTE_MS):
        super().__init__(folder)
        self.max_gap_ms = max_gap_ms
        self.sessions = KeyedTable(folder / "sessions", SESSION, SPAN_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_event_times(stream.filter(col("did").isNotNull())).select(
            "did",
            "instant",
            lit(1).alias("n_events"),
            when(is_signal(SPEED), 1).otherwise(0).alias("speed_events"),
        )

    def write(self, df: DataFrame, batch: BatchContext) -> None:
        count_columns = ["n_events", "speed_events"]
        with cached(
            _build_bucketed_spans(df, self.max_gap_ms, count_columns)
        ) as new_spans_df:
            cutoff_ms = new_spans_df.select(
                F.min("first_instant") - self.max_gap_ms
            ).first()[0]
            stored_df = self.sessions.lookup(new_spans_df.select("did")).filter(
                col("last_instant") >= cutoff_ms
            )
            merged_df = _merge_spans(
                stored_df.unionByName(new_spans_df), self.max_gap_ms, count_columns
            )
            self.sessions.revise(stored_df, merged_df, batch.tag)


class SilenceAlerts(StreamJob):
    """Maintains a table of periods in which a vehicle sent nothing for longer than ``limit_ms``.

    The current time is the latest record time in the whole log, so other vehicles' records trigger
    the alert for an inactive one. A late record that falls within a gap shortens or retracts it.

    A batch reads only the activity spans and gaps that end near or after its earliest record.
    """

    def __init__(self, folder: Folder, limit_ms: int = 12 * HOUR_MS):
        super().__init__(folder)
        self.limit_ms = limit_ms
        self.spells = KeyedTable(folder / "spells", SPAN, SPAN_KEY)
        self.silences = KeyedTable(folder / "alerts", SILENCE, ["silent_until", "did"])
        self._clock = HighWaterMark(folder / "clock")

    def alerts(self) -> DataFrame:
        """Return the current alerts. A null ``resumed_at`` means the vehicle is still inactive."""
        resumed_at = nullif("silent_until", lit(_OPEN_SILENCE_END))
        duration_ms = coalesce(resumed_at, lit(self._clock.read())) - col("silent_from")
        derived_columns = {"resumed_at": resumed_at, "silent_ms": duration_ms}
        return self.silences.read().withColumns(derived_columns).drop("silent_until")

    def transform(self, stream: DataFrame) -> DataFrame:
        # Keep null vehicle IDs as their own group, because they advance the high-water mark.
        return stream.select("did", col("row_time").alias("instant"))

    def write(self, df: DataFrame, batch: BatchContext) -> None:
        with cached(_build_bucketed_spans(df, self.limit_ms)) as new_spans_df:
            high_water_mark = self._clock.read()
            earliest_ms, now_ms = new_spans_df.select(
                least(F.min("first_instant"), lit(high_water_mark)),
                greatest(F.max("last_instant"), lit(high_water_mark)),
            ).first()
            if now_ms is not None:
                self._revise(new_spans_df, earliest_ms - self.limit_ms, now_ms, batch)
                self._clock.raise_to(now_ms)

    def _revise(
        self, new_spans_df: DataFrame, cutoff_ms: int, now_ms: int, batch: BatchContext
    ) -> None:
        """Update the activity spans and alerts that end at or after ``cutoff_ms``.

        A span that ended earlier cannot be extended, and its alert has already been raised.
        """
        stored_df = self.spells.read().filter(col("last_instant") >= cutoff_ms)
        with cached(
            _merge_spans(stored_df.unionByName(new_spans_df), self.limit_ms)
        ) as merged_df:
            alerts_df = self.silences.lookup(merged_df.select("did"))
            alerts_df, gap_start = alerts_df.filter(
                col("silent_until") >= cutoff_ms
            ), col("silent_from")
            prior_span_ends_df = alerts_df.filter(gap_start < cutoff_ms).select(
                "did", gap_start, gap_start
            )
            gaps_df = _find_inactivity_gaps(
                merged_df.union(prior_span_ends_df),
                overdue_before=now_ms - self.limit_ms,
            )
            self.silences.revise(alerts_df, gaps_df, batch.tag)
            self.spells.revise(stored_df, merged_df, batch.tag)


def _find_inactivity_gaps(spans_df: DataFrame, overdue_before: int) -> DataFrame:
    """Return the gap after each activity span.

    The gap after a vehicle's last span is included only if it starts before ``overdue_before``.
    """
    window = Window.partitionBy("did").orderBy("first_instant")
    gaps_df = spans_df.filter(col("did").isNotNull()).select(
        "did",
        col("last_instant").alias("silent_from"),
        lead("first_instant", default=_OPEN_SILENCE_END)
        .over(window)
        .alias("silent_until"),
    )
    has_ended = col("silent_until") != _OPEN_SILENCE_END
    return gaps_df.filter(has_ended | (col("silent_from") < overdue_before))


def _build_bucketed_spans(
    events_df: DataFrame, max_gap_ms: int, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into one span per vehicle and time bucket.

    Buckets are ``max_gap_ms`` wide, so no gap within a span can exceed that limit.
    """
    return (
        events_df.groupBy("did", period_start("instant", max_gap_ms).alias("period"))
        .agg(
            F.min("instant").alias("first_instant"),
            F.max("instant").alias("last_instant"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("period")
    )


def _merge_spans(
    spans_df: DataFrame, max_gap_ms: int, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap_ms`` apart.

    The number of spans per vehicle is bounded by the time range, not by the event count.
    """
    window = Window.partitionBy("did").orderBy("first_instant")
    max_previous_end = F.max("last_instant").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", col("first_instant") - max_previous_end > max_gap_ms
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("did", "session")
        .agg(
            F.min("first_instant").alias("first_instant"),
            F.max("last_instant").alias("last_instant"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("session")
    )
