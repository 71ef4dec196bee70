"""Batch lookups against the history and state tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.readings import when_signal
from signalstate.operators.joins import join_per_key
from signalstate.operators.keyed import prune_by_values
from signalstate.operators.readings import filter_signal_readings
from signalstate.operators.sequences import (
    BY_DEVICE_TIME,
    Order,
    as_of_join,
    latest,
    running_count,
    upcoming,
)
from signalstate.schemas import HISTORY_KEY, SERIES_KEY, VALUE_SLOTS
from signalstate.signals import VEHICLE_SIGNALS, Signals

# Defaults for open-ended (null) request bounds.
_MIN_TIMESTAMP = -(2**63)
_MAX_TIMESTAMP = 2**63 - 1

_BY_REQUEST = Order("request_id", 2**16)


def lookup_current_states(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Look up the current state of each requested vehicle, flagging matches with ``is_found``."""
    request_keys = requests.select("request_id", "did")
    flagged_state = state.withColumn("is_found", lit(True))
    joined = join_per_key(request_keys, flagged_state, ["did"], _BY_REQUEST, "left")
    return joined.select("request_id", *flagged_state.columns).fillna(
        {"is_found": False}
    )


def with_state_as_of(
    df: DataFrame,
    history: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    order: Order = BY_DEVICE_TIME,
) -> DataFrame:
    """Add the state of each row's ``did`` as of its ``device_ts``, rebuilt from the history.

    ``oldest_ts`` and ``newest_ts`` are the min and max device times of the selected readings.
    """
    value_aggs = {
        signal.column: latest(when_signal(signal).cast(signal.data_type))
        for signal in signals
    }
    timestamp_aggs = {
        f"{signal.column}_ts": latest(when_signal(signal, "device_ts"))
        for signal in signals
    }
    readings = filter_signal_readings(
        history.filter(col("device_ts").isNotNull()), signals
    )
    return as_of_join(
        df, readings, ["did"], order, **value_aggs, **timestamp_aggs
    ).select(
        *df.columns,
        *value_aggs,
        array_min(array(*timestamp_aggs)).alias("oldest_ts"),
        array_max(array(*timestamp_aggs)).alias("newest_ts"),
    )


def states_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each requested vehicle's state as of ``to_ts``, or its latest state if that is null."""
    probes = requests.select(
        "request_id",
        "did",
        _bound_or_default("to_ts", _MAX_TIMESTAMP).alias("device_ts"),
    )
    max_ts = probes.select(F.max("device_ts")).first()[0]
    pruned_history = prune_by_values(history, probes.dropna(), "did").filter(
        col("device_ts") <= max_ts
    )
    return with_state_as_of(probes, pruned_history).drop("device_ts")


def freeze_frames(history: DataFrame, fault_sensor: str = "fault_code") -> DataFrame:
    """Return each reported fault with the vehicle's state at the time of the fault."""
    fault_events = history.filter(
        (col("sensor_name") == fault_sensor) & (col("string_value") != "")
    )
    faults = fault_events.select(
        "did", "device_ts", col("string_value").alias("fault")
    ).dropna()
    return with_state_as_of(faults, history)


def range_summaries(
    requests: DataFrame, history: DataFrame, order: Order = BY_DEVICE_TIME
) -> DataFrame:
    """Return the row count and last row of each requested series from ``from_ts`` to ``to_ts``.

    A range join would duplicate a high-volume vehicle's rows for each of its requests. Instead,
    an as-of join runs at both bounds, and the count is the difference between the two ranks.
    """
    lower = _bound_or_default("from_ts", _MIN_TIMESTAMP)
    upper = _bound_or_default("to_ts", _MAX_TIMESTAMP)
    probes = requests.select(
        "request_id",
        *SERIES_KEY,
        posexplode(array(lower, upper)).alias("side", "device_ts"),
    )
    value_columns = ("int_value", "float_value", "string_value")
    joined = as_of_join(
        probes,
        prune_by_values(history, requests.dropna(subset=SERIES_KEY), "did").dropna(
            subset="device_ts"
        ),
        SERIES_KEY,
        order,
        rank=running_count(),
        last=latest(struct("device_ts", *value_columns)),
        next_ts=upcoming("device_ts"),
    )

    is_lower = col("side") == 0
    rank = coalesce("rank", lit(0))
    is_exact_match = col("last.device_ts").eqNullSafe(col("device_ts"))
    first_ts = when(is_exact_match, col("device_ts")).otherwise(col("next_ts"))
    per_request = joined.groupBy("request_id").agg(
        F.sum(when(is_lower, is_exact_match.cast("int") - rank).otherwise(rank)).alias(
            "n_rows"
        ),
        min_by(first_ts, "side").alias("first_ts"),
        max_by("last", "side").alias("last"),
    )
    has_rows = col("n_rows") > 0
    return per_request.select(
        "request_id",
        greatest("n_rows", lit(0)).alias("n_rows"),
        when(has_rows, col("first_ts")).alias("first_ts"),
        when(has_rows, col("last.device_ts")).alias("last_ts"),
        *(
            when(has_rows, col("last")[slot]).alias(f"last_{slot}")
            for slot in value_columns
        ),
    )


def lookup_series_and_states(
    requests: DataFrame, history: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each request's in-range row count, latest series timestamp and vehicle state."""
    null_values = {
        name: lit(None).cast(history.schema[name].dataType) for name in VALUE_SLOTS
    }
    # Deduplicating a live table on read costs a shuffle, so materialize its keys for both lookups.
    pruned_history = prune_by_values(history, requests.dropna(subset=SERIES_KEY), "did")
    history_keys = materialize(pruned_history.select(*HISTORY_KEY), "asked-keys")
    latest_timestamps = history_keys.groupBy(*SERIES_KEY).agg(
        F.max("device_ts").alias("newest_ts")
    )
    requests_with_ts = join_per_key(
        requests, latest_timestamps, SERIES_KEY, _BY_REQUEST, "left"
    )
    pruned_state = prune_by_values(state, requests, "did").drop(
        "event_time", "ingestion_time"
    )
    return (
        range_summaries(requests, history_keys.withColumns(null_values))
        .select("request_id", "n_rows")
        .join(requests_with_ts.select("request_id", "newest_ts"), "request_id")
        .join(
            lookup_current_states(requests, pruned_state).drop("did", "is_found"),
            "request_id",
        )
    )


def _bound_or_default(column: str, default: int) -> Column:
    return coalesce(column, lit(default))
