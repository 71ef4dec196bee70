"""The signals that make up a vehicle's state."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql.types import DataType, StructType

from signalstate.schemas import DOUBLE, INT, LOG_RECORD, LOGGED_EVENT, STRING, schema

# An event has one slot per value type: the type each slot is read as, and its tag on the wire.
SLOT_TYPES = {"float_value": DOUBLE, "int_value": INT, "string_value": STRING}
SLOT_TAGS = {"float_value": "0", "int_value": "1", "string_value": "2"}


@dataclass(frozen=True)
class Signal:
    """One sensor: its name in events, its column in the state and the slot that holds its value.

    ``low`` and ``high`` bound what the sensor can physically read. Analyses leave out readings
    beyond them; the state shows whatever was sent.
    """

    sensor: str
    column: str
    slot: str
    low: float = -inf
    high: float = inf

    @property
    def data_type(self) -> DataType:
        """The type of the signal's state column."""
        return SLOT_TYPES.get(self.slot, STRING)


Signals = Sequence[Signal]

ODOMETER = Signal("odometer", "odo", "float_value", low=0)
SOC = Signal("soc", "soc", "int_value", low=0, high=100)
SPEED = Signal("speed", "speed", "int_value", low=0, high=180)
IGNITION = Signal("ignition_status", "ignition", "int_value", low=0, high=1)
VEHICLE_SIGNALS = (ODOMETER, SOC, SPEED, IGNITION)


def validate_signals(signals: Signals) -> None:
    """Refuse a signal list from which no state can be built."""
    taken = {
        *LOGGED_EVENT.fieldNames(),
        *LOG_RECORD.fieldNames(),
        "ingestion_time",
        "reason",
    }
    for signal in signals:
        if signal.slot not in SLOT_TYPES:
            raise ValueError(f"Events have no slot named {signal.slot!r}")
        if not signal.column.isidentifier() or signal.column.lower() in taken:
            raise ValueError(
                f"{signal.column!r} cannot be the column of {signal.sensor!r}"
            )
        taken.add(signal.column.lower())


def signal_schema(signals: Signals = VEHICLE_SIGNALS) -> StructType:
    """One typed column per signal."""
    return schema(**{signal.column: signal.data_type for signal in signals})


def state_schema(signals: Signals = VEHICLE_SIGNALS) -> StructType:
    """The row that holds a vehicle's latest state."""
    identity = schema(did=STRING, event_time=STRING)
    return schema(identity, signal_schema(signals), ingestion_time=STRING)
