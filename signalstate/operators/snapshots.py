"""Convert wide snapshots to log records, for fleets that report all signals at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from signalstate.functions.numbers import round_hundredths
from signalstate.functions.times import sender_text
from signalstate.operators.encode import encode
from signalstate.operators.logs import partition_for_key
from signalstate.payloads import RAW_PAYLOAD
from signalstate.signals import SLOT_TAGS, VEHICLE_SIGNALS, Signal, Signals

# Values of this magnitude are uninitialized memory or error sentinels, not real sensor readings.
MAX_MAGNITUDE = 1e15
# Only identical events tie in this order, so a retried task assigns the same offsets.
_LOG_ORDER = ("device_ts", "did", "value", "sensor_name", "row_time")


def explode_snapshots(
    snapshots: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Unpivot snapshots into one raw log record per valid value, in the format vehicles send.

    Floats are rounded to two decimals and integers are truncated toward zero. Offsets increase by
    device time and then by value, so ingesting the log in arrival order keeps the latest readings.
    """
    events = snapshots.dropna(subset=["did", "device_ts"]).select(
        "did",
        "device_ts",
        coalesce("received_ts", "device_ts").alias("row_time"),
        inline(array(*map(_build_signal_struct, signals))),
    )
    sorted_events = events.filter(F.abs("value") < MAX_MAGNITUDE).orderBy(*_LOG_ORDER)
    value = col("value")
    is_float = col("value_type") == SLOT_TAGS["float_value"]
    raw_events = sorted_events.withColumns(
        {
            "log_partition": partition_for_key("did"),
            "log_offset": monotonically_increasing_id(),
            "float_value": when(is_float, round_hundredths(value)),
            "int_value": when(~is_float, value.cast("bigint").cast("string")),
            "string_value": lit(None).cast("string"),
            "event_time": sender_text("device_ts"),
            "received_time": sender_text("row_time"),
        }
    )
    return encode(raw_events, RAW_PAYLOAD, sparse=True)


def _build_signal_struct(signal: Signal) -> Column:
    return struct(
        lit(signal.sensor).alias("sensor_name"),
        lit(SLOT_TAGS[signal.slot]).alias("value_type"),
        col(signal.column).cast("double").alias("value"),
    )
