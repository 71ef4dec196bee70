"""Append-only feeds that depend on event order. Batches must arrive in that order.

``applyInPandasWithState`` would send all of a high-volume vehicle's events in a batch to one task.
The change feed and the alerts keep their state in a keyed table instead, and process each batch
with the sliced windows of :mod:`signalstate.operators.sequences`. For a stored log,
:class:`~signalstate.streaming.replay.LogReplay` produces ordered, bounded batches.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from signalstate.folders import Folder
from signalstate.functions.ranking import arrival
from signalstate.functions.readings import in_range, when_signal
from signalstate.functions.times import DAY_MS
from signalstate.operators.history import history_rows
from signalstate.operators.keyed import hash_prefixed_keys, anti_join
from signalstate.operators.readings import filter_signal_readings
from signalstate.operators.sequences import (
    BY_ARRIVAL,
    previous,
    running_count,
    with_running_aggregates,
)
from signalstate.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    HISTORY_KEY,
    INT,
    LOG_POSITION,
    LOGGED_EVENT,
    POSITION_COLUMNS,
    POSITIONED_HISTORY,
    SERIES_KEY,
    STRING,
    schema,
)
from signalstate.signals import SOC, VEHICLE_SIGNALS, Signals, signal_schema
from signalstate.sources.tables import AppendTable, KeyedTable
from signalstate.streaming.job import BatchContext, StreamJob, cached

CHANGE = schema(LOG_POSITION, did=STRING, sensor_name=STRING, previous_reading=DOUBLE)
LAST_READING = schema(did=STRING, sensor_name=STRING, reading=DOUBLE)
BATTERY_ALERT = schema(
    LOG_POSITION, did=STRING, row_time=BIGINT, soc=INT, alert_no=BIGINT
)
BATTERY_STATE = schema(did=STRING, armed=BOOLEAN, alerts=BIGINT)

# Device times are clamped to this range of epoch days, which spans 1970 to 2106.
_FIRST_DAY, _LAST_DAY = 0, 50_000
_MAX_TIME_RANGES = 32


class ChangeFeed(StreamJob):
    """Appends the vehicle's full state to ``feed`` for every reading that changes a signal."""

    def __init__(self, folder: Folder, signals: Signals = VEHICLE_SIGNALS):
        super().__init__(folder)
        self.signals = signals
        self.feed = AppendTable(folder / "feed", schema(CHANGE, signal_schema(signals)))
        self.state = KeyedTable(folder / "state", LAST_READING, SERIES_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_signal_readings(stream, self.signals).select(
            *POSITION_COLUMNS, *SERIES_KEY, "reading"
        )

    def write(self, df: DataFrame, batch: BatchContext) -> None:
        with cached(df):
            state_df = self.state.lookup(df.select("did"))
            self.feed.append(
                self._changes(_union_with_stored_state(state_df, df)), batch.tag
            )
            latest_df = df.groupBy(*SERIES_KEY).agg(
                max_by("reading", arrival()).alias("reading")
            )
            self.state.upsert(latest_df, batch.tag)

    def _changes(self, timeline_df: DataFrame) -> DataFrame:
        previous_values = {
            signal.column: previous(when_signal(signal)) for signal in self.signals
        }
        current_values = {
            s.column: coalesce(when_signal(s), col(s.column)) for s in self.signals
        }
        previous_reading = coalesce(
            *(when_signal(signal, signal.column) for signal in self.signals)
        )
        return (
            with_running_aggregates(timeline_df, ["did"], BY_ARRIVAL, **previous_values)
            .where(col("is_new") & ~previous_reading.eqNullSafe(col("reading")))
            .withColumns({"previous_reading": previous_reading, **current_values})
        )


class LowBatteryAlerts(StreamJob):
    """Appends to ``alerts`` when charge falls below ``low``, and re-arms at ``recovered``."""

    def __init__(self, folder: Folder, low: int = 20, recovered: int = 30):
        super().__init__(folder)
        self.low = low
        self.recovered = recovered
        self.alerts = AppendTable(folder / "alerts", BATTERY_ALERT)
        self.state = KeyedTable(folder / "state", BATTERY_STATE, ["did"])

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter to low or recovered charge readings, flagging the recovered ones as ``armed``."""
        soc = col("reading").cast("int")
        filtered_df = filter_signal_readings(stream, [SOC]).where(
            in_range([SOC]) & ((soc < self.low) | (soc >= self.recovered))
        )
        armed = (soc >= self.recovered).alias("armed")
        return filtered_df.select(
            *POSITION_COLUMNS, "did", "row_time", soc.alias("soc"), armed
        )

    def write(self, df: DataFrame, batch: BatchContext) -> None:
        with cached(df), cached(self.state.lookup(df.select("did"))) as state_df:
            with cached(self._raise_alerts(state_df, df)) as alerts_df:
                self.alerts.append(alerts_df, batch.tag)
                self.state.upsert(self._next_state(state_df, df, alerts_df), batch.tag)

    @staticmethod
    def _raise_alerts(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        timeline_df = _union_with_stored_state(
            state_df.select("did", "armed"), batch_df
        )
        lagged_df = with_running_aggregates(
            timeline_df, ["did"], BY_ARRIVAL, was_armed=previous("armed")
        )
        should_alert = col("is_new") & ~col("armed") & coalesce("was_armed", lit(True))
        numbered_df = with_running_aggregates(
            lagged_df.where(should_alert), ["did"], BY_ARRIVAL, in_batch=running_count()
        )
        alert_no = col("in_batch") + coalesce("alerts", lit(0))
        return numbered_df.join(
            state_df.select("did", "alerts"), "did", "left"
        ).withColumn("alert_no", alert_no)

    @staticmethod
    def _next_state(
        state_df: DataFrame, batch_df: DataFrame, alerts_df: DataFrame
    ) -> DataFrame:
        counts_df = state_df.select("did", "alerts").union(
            alerts_df.select("did", "alert_no")
        )
        totals_df = counts_df.groupBy("did").agg(F.max("alerts").alias("alerts"))
        armed_df = batch_df.groupBy("did").agg(
            max_by("armed", arrival()).alias("armed")
        )
        return armed_df.join(totals_df, "did", "left")


class AuditHistory(StreamJob):
    """Appends the first event to arrive for each history key to ``table``, never updating a row.

    Batches are deduplicated against the table itself. Its files are sorted by device time, so a
    batch reads back only the keys of the days it contains.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = AppendTable(folder / "table", POSITIONED_HISTORY)

    def write(self, df: DataFrame, batch: BatchContext) -> None:
        value_struct = struct(
            *(name for name in LOGGED_EVENT.fieldNames() if name not in HISTORY_KEY)
        )
        first_event = min_by(value_struct, arrival()).alias("first")
        per_key_df = df.groupBy(*hash_prefixed_keys(HISTORY_KEY)).agg(first_event)
        deduplicated_df = per_key_df.select(*HISTORY_KEY, "first.*")
        if self.table.version():
            stored_df = self.table.read().where(_build_day_range_filter(df))
            deduplicated_df = anti_join(deduplicated_df, stored_df.select(*HISTORY_KEY))
        self.table.append(
            history_rows(deduplicated_df.sortWithinPartitions("device_ts")), batch.tag
        )


def _build_day_range_filter(events_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches every device time in ``events_df``."""
    device_ts = col("device_ts")
    day = least(greatest(floor(device_ts / DAY_MS), lit(_FIRST_DAY)), lit(_LAST_DAY))
    days, has_null_ts = events_df.select(
        sort_array(collect_set(when(device_ts.isNotNull(), day))),
        bool_or(device_ts.isNull()),
    ).first()
    widest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *days[-1:], *(day for gap in widest_gaps for day in gap)]
    )
    range_filters = [
        device_ts.between(
            start_day * DAY_MS if start_day > _FIRST_DAY else -(2**63),
            (end_day + 1) * DAY_MS - 1 if end_day < _LAST_DAY else 2**63 - 1,
        )
        for start_day, end_day in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_filters, device_ts.isNull() & lit(has_null_ts))


def _union_with_stored_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union the batch, flagged ``is_new``, with stored state rows that sort before any record."""
    sentinel_position = {"log_offset": lit(-(2**63)), "log_partition": lit(-1)}
    seed_df = state_df.withColumns({**sentinel_position, "is_new": lit(False)})
    return batch_df.withColumn("is_new", lit(True)).unionByName(
        seed_df, allowMissingColumns=True
    )
