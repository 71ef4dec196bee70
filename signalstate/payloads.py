"""JSON payload formats of the three logs: field-to-column mappings and data types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType

from signalstate.schemas import BIGINT, DOUBLE, STRING
from signalstate.signals import VEHICLE_SIGNALS, Signals


@dataclass(frozen=True)
class PayloadField:
    """A JSON field definition. ``fault`` is the reject reason for an unparseable numeric value."""

    name: str
    column: str
    data_type: DataType = STRING
    fault: str | None = None

    @property
    def is_text(self) -> bool:
        """Whether this is a string field, which accepts any JSON value."""
        return self.data_type == STRING


PayloadFormat = Sequence[PayloadField]

# Payload format sent by vehicles.
RAW_PAYLOAD = (
    PayloadField("did", "did"),
    PayloadField("timestamp", "device_ts", BIGINT, "bad_timestamp"),
    PayloadField("name", "sensor_name"),
    PayloadField("value_type", "value_type"),
    PayloadField("float_value", "float_value", DOUBLE, "bad_float"),
    PayloadField("string_value", "string_value"),
    PayloadField("int_value", "int_value"),
    PayloadField("eventTime", "event_time"),
    PayloadField("receivedTime", "received_time"),
)

# Payload format expected by consumers of the normalized log.
NORMALIZED_PAYLOAD = (
    PayloadField("did", "did"),
    PayloadField("timestamp", "device_ts", BIGINT, "bad_timestamp"),
    PayloadField("sensor_name", "sensor_name"),
    PayloadField("value_type", "value_type"),
    PayloadField("string_value", "string_value"),
    PayloadField("int_value", "int_value"),
    PayloadField("float_value", "float_value", DOUBLE, "bad_float"),
    PayloadField("eventTime", "event_time"),
    PayloadField("receivedTime", "received_time"),
    PayloadField("dbIngestion_time", "db_ingestion_time"),
)


def build_state_payload_format(signals: Signals = VEHICLE_SIGNALS) -> PayloadFormat:
    """Build the payload format expected by state changelog consumers: a full state row."""
    return (
        PayloadField("did", "did"),
        PayloadField("eventTime", "event_time"),
        *(
            PayloadField(s.column, s.column, s.data_type, f"bad_{s.column}")
            for s in signals
        ),
        PayloadField("ingestion_time", "ingestion_time"),
    )


def get_payload_columns(fields: PayloadFormat) -> list[str]:
    """Return the payload's column names in serialization order."""
    return [field.column for field in fields]
