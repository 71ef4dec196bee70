"""Explicit schemas and keys for the logs and stores. The library never infers a schema.

BIGINT timestamps are epoch milliseconds. Timestamp strings are preserved as sent.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The unique key of a log record, and the sort columns for arrival order.
POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL = ("log_offset", "log_partition")

# The keys of a sensor's time series and of a single event, then the event's non-key columns.
SERIES_KEY = ("did", "sensor_name")
HISTORY_KEY = (*SERIES_KEY, "device_ts")
VALUE_SLOTS = ("string_value", "int_value", "float_value")
EVENT_CONTENT_COLUMNS = ("value_type", *VALUE_SLOTS, "event_time", "received_time")

LOG_POSITION = schema(log_partition=INT, log_offset=BIGINT)
ENVELOPE = schema(LOG_POSITION, row_time=BIGINT)
LOG_RECORD = schema(ENVELOPE, record_key=STRING, payload=STRING)
REJECTED_RECORD = schema(LOG_RECORD, reason=STRING)

EVENT = schema(
    did=STRING,
    sensor_name=STRING,
    device_ts=BIGINT,
    value_type=STRING,
    string_value=STRING,
    int_value=STRING,
    float_value=DOUBLE,
    event_time=STRING,
    received_time=STRING,
)
LOGGED_EVENT = schema(ENVELOPE, EVENT)
HISTORY = schema(EVENT, db_ingestion_time=STRING)
POSITIONED_HISTORY = schema(HISTORY, LOG_POSITION)

SNAPSHOT = schema(
    did=STRING,
    device_ts=BIGINT,
    odo=DOUBLE,
    speed=DOUBLE,
    soc=DOUBLE,
    ignition=INT,
    received_ts=BIGINT,
)
LOOKUP_REQUEST = schema(
    request_id=BIGINT, did=STRING, sensor_name=STRING, from_ts=BIGINT, to_ts=BIGINT
)
CATALOG_ENTRY = schema(
    sensor_name=STRING,
    state_column=STRING,
    value_slot=STRING,
    value_type=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
)
