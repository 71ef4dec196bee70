"""Event-time window aggregations, either updated indefinitely or finalized after a grace period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    timestamp_millis,
    unix_millis,
    when,
)

from signalstate.folders import Folder
from signalstate.functions.columns import evaluate_once
from signalstate.functions.readings import in_range
from signalstate.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    instant,
    period_start,
    utc_day,
)
from signalstate.operators.readings import signal_rows, filter_valid_event_times
from signalstate.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ENVELOPE,
    INT,
    POSITION_COLUMNS,
    SERIES_KEY,
    STRING,
    schema,
)
from signalstate.signals import SPEED
from signalstate.sources.tables import AppendTable, KeyedTable
from signalstate.streaming.deduplication import deduplicate_batch, with_key_counts
from signalstate.streaming.job import BatchContext, StreamJob, cached

SPEED_TOTALS = schema(
    utc_day=DATE,
    did=STRING,
    window_start=BIGINT,
    n_readings=BIGINT,
    total=BIGINT,
    max_speed=INT,
)
SIGNAL_WINDOW = schema(
    did=STRING,
    sensor_name=STRING,
    window_start=BIGINT,
    n_readings=BIGINT,
    min_reading=DOUBLE,
    max_reading=DOUBLE,
    mean_reading=DOUBLE,
)
# ``clock`` is the latest record time seen in the window. The row with a null ``did`` is a sentinel
# rather than a window, and its ``clock`` stores the watermark.
_OPEN_WINDOW = schema(SIGNAL_WINDOW, clock=BIGINT)
_WINDOW_KEY = (*SERIES_KEY, "window_start")
LATE_READING = schema(
    ENVELOPE,
    did=STRING,
    sensor_name=STRING,
    window_start=BIGINT,
    instant=BIGINT,
    reading=DOUBLE,
    reason=STRING,
)


class SpeedWindows(StreamJob):
    """Upserts sliding-window speed statistics whenever a batch changes them.

    Resent events are deduplicated. Late events are always accepted, so state is never evicted.
    If that is too expensive, use :class:`WatermarkedWindows`.
    """

    output_mode = "update"
    _SAME_READING = ("did", "device_ts", "instant", "speed")
    _SAME_WINDOW = ("utc_day", "did", "window_start")

    def __init__(
        self,
        folder: Folder,
        length_ms: int = 10 * MINUTE_MS,
        slide_ms: int = 5 * MINUTE_MS,
    ):
        super().__init__(folder)
        self.length_ms = length_ms
        self.slide_ms = slide_ms
        self._totals = KeyedTable(folder / "table", SPEED_TOTALS, self._SAME_WINDOW)

    def windows(self) -> DataFrame:
        """Return speed statistics for each vehicle and non-empty window."""
        mean = (col("total") / col("n_readings")).alias("mean_speed")
        return self._totals.read().select(
            "did", "window_start", "n_readings", mean, "max_speed"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        speed_df = filter_valid_event_times(
            signal_rows(stream, [SPEED]).filter(in_range([SPEED]))
        )
        typed_df = speed_df.withColumn("speed", col("reading").cast("int"))
        return with_key_counts(
            typed_df.select(*self._SAME_READING, *POSITION_COLUMNS), self._SAME_READING
        )

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        window = F.window(
            timestamp_millis("instant"),
            _format_duration(self.length_ms),
            _format_duration(self.slide_ms),
        )
        window_start = unix_millis("window.start")
        windowed_df = deduplicate_batch(batch_df, self._SAME_READING).select(
            "did", "speed", window
        )
        partials_df = windowed_df.select(
            utc_day(window_start).alias("utc_day"),
            "did",
            window_start.alias("window_start"),
            lit(1).alias("n_readings"),
            col("speed").alias("total"),
            col("speed").alias("max_speed"),
        )
        with cached(self._add_up(partials_df)) as delta_df:
            stored_df = self._totals.lookup(
                delta_df.select(*self._SAME_WINDOW), prune_by="utc_day"
            )
            self._totals.upsert(
                self._add_up(stored_df.unionByName(delta_df)), batch.tag
            )

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self._SAME_WINDOW).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
            F.max("max_speed").alias("max_speed"),
        )


class WatermarkedWindows(StreamJob):
    """Appends each vehicle's hourly signal statistics to ``windows`` once, when they are final.

    The watermark is the median of the active vehicles' latest record times, and advances only
    while at least ``quorum`` vehicles are active. Spark's built-in watermark tracks the global
    maximum, so one producer with clock skew would make every other producer's data late.

    A window closes when the watermark passes ``grace_ms`` after its end, and only open windows are
    kept as state. Every reading is counted in its window or appended to ``diverted`` with a reason:

    * ``late``: it was logged after the grace period, or its window had already been closed;
    * ``future``: its event time is more than ``max_clock_lead_ms`` ahead of its record time;
    * ``untimed``: its event time cannot be parsed.
    """

    def __init__(
        self,
        folder: Folder,
        length_ms: int = HOUR_MS,
        grace_ms: int = 30 * MINUTE_MS,
        max_clock_lead_ms: int = 5 * MINUTE_MS,
        quorum: int = 3,
    ):
        super().__init__(folder)
        self.length_ms = length_ms
        self.grace_ms = grace_ms
        self.max_clock_lead_ms = max_clock_lead_ms
        self.quorum = quorum
        self.windows = AppendTable(folder / "windows", SIGNAL_WINDOW)
        self.diverted = AppendTable(folder / "diverted", LATE_READING)
        self._state = KeyedTable(folder / "open", _OPEN_WINDOW, _WINDOW_KEY)

    def open_windows(self) -> DataFrame:
        """Return the running statistics of windows that are not yet finalized."""
        return self._state.read().filter(col("did").isNotNull()).drop("clock")

    def report(self) -> DataFrame:
        """Return the closed windows, each with the number of ``late_readings`` it excludes.

        Late readings without a closed window also get a row, with ``n_readings`` set to 0.
        """
        late_df = self.diverted.read().filter(col("reason") == "late")
        late_counts_df = late_df.groupBy(*_WINDOW_KEY).agg(
            F.count("*").alias("late_readings")
        )
        joined_df = self.windows.read().join(late_counts_df, list(_WINDOW_KEY), "full")
        return joined_df.fillna({"n_readings": 0, "late_readings": 0})

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = col("instant")
        record_time = col("row_time")
        reason = (
            when(event_time.isNull(), "untimed")
            .when(event_time - self.max_clock_lead_ms > record_time, "future")
            .when(self._is_closed_at(record_time), "late")
        )
        return (
            signal_rows(stream)
            .filter(in_range())
            .withColumn("instant", evaluate_once(instant("event_time")))
            .withColumn("window_start", period_start(event_time, self.length_ms))
            .withColumn("reason", reason)
            .select(LATE_READING.fieldNames())
        )

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        if self._state.last_tag() == batch.tag:
            return
        state_df = self._state.read()
        is_window = col("did").isNotNull()
        previous_watermark = lit(
            state_df.filter(~is_window).select(F.max("clock")).first()[0]
        )
        reason = coalesce(
            "reason", when(self._is_closed_at(previous_watermark), "late")
        )
        classified_df = batch_df.withColumn("reason", reason)
        self.diverted.append(classified_df.filter(col("reason").isNotNull()), batch.tag)

        on_time_df = _to_partial_windows(classified_df.filter(col("reason").isNull()))
        with cached(
            _merge_partial_windows(state_df.filter(is_window).unionByName(on_time_df))
        ) as windows_df:
            watermark = lit(self._watermark(windows_df, previous_watermark))
            self.windows.append(
                windows_df.filter(self._is_closed_at(watermark)), batch.tag
            )
            watermark_df = self.folder.spark.range(1, numPartitions=1).select(
                watermark.alias("clock")
            )
            open_windows_df = windows_df.filter(~self._is_closed_at(watermark))
            self._state.replace(
                open_windows_df.unionByName(watermark_df, True), batch.tag
            )

    def _is_closed_at(self, timestamp_ms: Column) -> Column:
        deadline = col("window_start") + (self.length_ms + self.grace_ms)
        return coalesce(deadline < timestamp_ms, lit(False))

    def _watermark(
        self, windows_df: DataFrame, previous_watermark: Column
    ) -> int | None:
        vehicle_times_df = windows_df.groupBy("did").agg(F.max("clock").alias("clock"))
        median = when(F.count("*") >= self.quorum, percentile_approx("clock", 0.5))
        return vehicle_times_df.select(greatest(median, previous_watermark)).first()[0]


def _to_partial_windows(readings_df: DataFrame) -> DataFrame:
    return readings_df.select(
        *_WINDOW_KEY,
        lit(1).alias("n_readings"),
        *(col("reading").alias(f"{stat}_reading") for stat in ("min", "max", "mean")),
        col("row_time").alias("clock"),
    )


def _merge_partial_windows(partials_df: DataFrame) -> DataFrame:
    count = F.sum("n_readings")
    return partials_df.groupBy(*_WINDOW_KEY).agg(
        count.alias("n_readings"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        (F.sum(col("mean_reading") * col("n_readings")) / count).alias("mean_reading"),
        F.max("clock").alias("clock"),
    )


def _format_duration(millis: int) -> str:
    return f"{millis} milliseconds"
