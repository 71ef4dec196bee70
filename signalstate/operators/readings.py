"""Extract valid readings from events and history rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from signalstate.functions.columns import evaluate_once
from signalstate.functions.readings import (
    in_range,
    is_any_signal,
    numeric_reading,
    signal_values,
)
from signalstate.functions.times import instant
from signalstate.schemas import HISTORY_KEY, POSITION_COLUMNS
from signalstate.signals import VEHICLE_SIGNALS, Signals

# Device times outside the years 2000 to 2099 come from clocks that were reset or report seconds.
EARLIEST_DEVICE_TS = 946_684_800_000
LATEST_DEVICE_TS = 4_102_444_800_000 - 1


def route_signals(events: DataFrame, signals: Signals = VEHICLE_SIGNALS) -> DataFrame:
    """Route each event's reading to its signal's typed column.

    ``outcome`` is ``routed``, ``unreadable``, or ``other_sensor`` for sensors not in ``signals``.
    """
    signal_columns = signal_values(signals)
    has_value = greatest(
        lit(False), *(col(name).isNotNull() for name in signal_columns)
    )
    outcome = (
        when(has_value, "routed")
        .when(is_any_signal(signals), "unreadable")
        .otherwise("other_sensor")
    )
    return events.withColumns(signal_columns).select(
        *POSITION_COLUMNS, "did", *signal_columns, outcome.alias("outcome")
    )


def signal_rows(events: DataFrame, signals: Signals = VEHICLE_SIGNALS) -> DataFrame:
    """Keep events for ``signals`` with a vehicle ID and add ``reading`` (null if unparseable)."""
    signal_events = events.filter(col("did").isNotNull() & is_any_signal(signals))
    return signal_events.withColumn("reading", evaluate_once(numeric_reading(signals)))


def filter_signal_readings(
    events: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Keep events for ``signals`` with a vehicle ID and a non-null ``reading``."""
    return signal_rows(events, signals).filter(col("reading").isNotNull())


def filter_valid_event_times(events: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``instant`` and drop events where parsing fails."""
    parsed = events.withColumn("instant", evaluate_once(instant("event_time")))
    return parsed.filter(col("instant").isNotNull())


def filter_plausible_device_times(history: DataFrame) -> DataFrame:
    """Keep history rows whose device time falls in the years 2000 to 2099."""
    return history.filter(
        col("device_ts").between(EARLIEST_DEVICE_TS, LATEST_DEVICE_TS)
    )


def extract_samples(
    history: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Extract clean time series as ``did``, ``sensor_name``, ``device_ts`` and ``reading``.

    Each sample has a vehicle ID, a plausible device time and a reading within its signal's range.
    History keys are unique, so timestamps are unique within a series.
    """
    readings = signal_rows(filter_plausible_device_times(history), signals)
    return readings.filter(in_range(signals)).select(*HISTORY_KEY, "reading")
