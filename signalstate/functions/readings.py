"""Expressions that extract signal values from events.

Only the sensor name determines which value column (slot) is read. Producers fill unused slots
with zero and sometimes set the wrong ``value_type`` tag, so neither is reliable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from signalstate.functions.columns import ColumnOrName, as_column
from signalstate.functions.numbers import finite, parse_integer
from signalstate.signals import VEHICLE_SIGNALS, Signal, Signals, validate_signals

_SLOT_READERS = {
    "float_value": finite,
    "int_value": parse_integer,
    "string_value": as_column,
}


def slot_value(slot: str) -> Column:
    """Return the typed value of a slot, or null if it is invalid."""
    return _SLOT_READERS[slot](slot)


def is_signal(signal: Signal) -> Column:
    """Return whether the row's sensor name exactly matches this signal's sensor."""
    return col("sensor_name") == signal.sensor


def is_any_signal(signals: Signals) -> Column:
    """Return whether the row's sensor name matches any of the given signals."""
    return col("sensor_name").isin([signal.sensor for signal in signals])


def when_signal(signal: Signal, value: ColumnOrName = "reading") -> Column:
    """Return ``value`` for this signal's rows and null otherwise."""
    return when(is_signal(signal), as_column(value))


def signal_values(signals: Signals = VEHICLE_SIGNALS) -> dict[str, Column]:
    """Return one typed expression per state column. At most one is non-null for each event."""
    validate_signals(signals)
    return {
        signal.column: when_signal(signal, slot_value(signal.slot))
        for signal in signals
    }


def numeric_reading(signals: Signals = VEHICLE_SIGNALS) -> Column:
    """Return an event's reading as a double for any of the given numeric signals."""
    slots = dict.fromkeys(signal.slot for signal in signals)
    candidates = [
        when(is_any_signal([s for s in signals if s.slot == slot]), slot_value(slot))
        for slot in slots
    ]
    return coalesce(*(candidate.try_cast("double") for candidate in candidates))


def in_range(signals: Signals = VEHICLE_SIGNALS) -> Column:
    """Return whether the ``reading`` column is within the physical range of the row's sensor."""
    reading = col("reading")
    return coalesce(*(when_signal(s, reading.between(s.low, s.high)) for s in signals))
