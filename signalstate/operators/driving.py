"""Driving metrics: trips, distance, utilization, harsh manoeuvres and fleet concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from signalstate.functions.readings import when_signal
from signalstate.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_start,
    utc_day,
)
from signalstate.operators.chain_rules import PlausibleRise
from signalstate.operators.readings import extract_samples
from signalstate.operators.sequences import (
    BY_DEVICE_TIME,
    Order,
    previous,
    with_running_aggregates,
)
from signalstate.signals import IGNITION, ODOMETER, SOC, SPEED, Signal, Signals

# Allow an increase up to the distance at top speed, plus 1 km for low-resolution sensors.
ODOMETER_RISE = PlausibleRise(slack=1.0, per_hour=SPEED.high)
# Maximum time to forward-fill a reading when no newer one follows.
HOLD_MS = 30 * MINUTE_MS


def trips(history: DataFrame, order: Order = BY_DEVICE_TIME) -> DataFrame:
    """Return one row per trip (ignition on to off) with its distance, SOC used and maximum speed.

    Both trip boundaries are inclusive. A trip still in progress has a null ``end_ts``.
    """
    ignition = when_signal(IGNITION)
    # On equal timestamps, sort ignition-on first, then the other signals, then ignition-off.
    tiebreaker = when(ignition == 1, 0).when(ignition == 0, 2).otherwise(1)
    with_ignition = with_running_aggregates(
        extract_samples(history).withColumn("turn", tiebreaker),
        ["did"],
        order.then("turn"),
        earlier_ignition=previous(ignition),
        last_off_ts=previous(when(ignition == 0, col("device_ts"))),
    )

    def compute_delta(signal: Signal) -> Column:
        sample_ts = when_signal(signal, "device_ts")
        return max_by("reading", sample_ts) - min_by("reading", sample_ts)

    return (
        with_ignition.filter((ignition == 1) | (col("earlier_ignition") == 1))
        .groupBy("did", "last_off_ts")
        .agg(
            F.min("device_ts").alias("start_ts"),
            F.max(when(ignition == 0, col("device_ts"))).alias("end_ts"),
            compute_delta(ODOMETER).alias("distance_km"),
            (-compute_delta(SOC)).cast("int").alias("soc_used"),
            F.max(when_signal(SPEED)).cast("int").alias("max_speed"),
            count(when_signal(SPEED)).alias("speed_samples"),
        )
        .drop("last_off_ts")
    )


def daily_distance(history: DataFrame, order: Order = BY_DEVICE_TIME) -> DataFrame:
    """Sum the kilometres driven per vehicle and UTC day, excluding implausible odometer deltas."""
    delta = col("reading") - col("earlier_reading")
    is_plausible = ODOMETER_RISE.allows(delta, col("elapsed_ms"))
    return (
        _with_previous_sample(history, ODOMETER, order)
        .groupBy("did", utc_day("device_ts").alias("utc_day"))
        .agg(
            F.sum(when(is_plausible, delta).otherwise(0.0)).alias("distance_km"),
            count("*").alias("n_steps"),
            count_if(~is_plausible).alias("rejected_steps"),
        )
    )


def harsh_speed_changes(
    history: DataFrame, max_kmh_per_second: float = 5, order: Order = BY_DEVICE_TIME
) -> DataFrame:
    """Return the speed samples whose acceleration or deceleration exceeds ``max_kmh_per_second``.

    Elapsed time is clamped to at least one second, so jitter between close samples is not reported.
    """
    delta = col("reading") - col("earlier_reading")
    acceleration = delta * SECOND_MS / greatest("elapsed_ms", lit(SECOND_MS))
    harsh_samples = _with_previous_sample(history, SPEED, order).filter(
        F.abs(acceleration) > max_kmh_per_second
    )
    return harsh_samples.select(
        "did",
        "device_ts",
        col("earlier_reading").cast("int").alias("previous_speed"),
        col("reading").cast("int").alias("speed"),
        "elapsed_ms",
        acceleration.alias("kmh_per_second"),
    )


def daily_utilization(history: DataFrame, hold_ms: int = HOLD_MS) -> DataFrame:
    """Compute on, moving and idle time and the time-weighted mean speed per vehicle and UTC day."""
    start, speed = col("span_start"), col("speed")
    known_speed_ms = greatest(least("ignition_until", "speed_until") - start, lit(0))
    moving_ms = F.sum(when(speed > 0, known_speed_ms).otherwise(0))
    idle_ms = F.sum(when(speed == 0, known_speed_ms).otherwise(0))
    return (
        _ignition_on_spans(history, [SPEED], hold_ms)
        .groupBy("did", utc_day("hour_start").alias("utc_day"))
        .agg(
            F.sum(col("ignition_until") - start).alias("on_ms"),
            moving_ms.alias("moving_ms"),
            idle_ms.alias("idle_ms"),
            try_divide(F.sum(speed * known_speed_ms), moving_ms + idle_ms).alias(
                "mean_speed"
            ),
        )
    )


def fleet_concurrency(history: DataFrame, hold_ms: int = HOLD_MS) -> DataFrame:
    """Compute the peak and mean number of vehicles with the ignition on at once, per UTC hour.

    Span starts and ends are pre-aggregated per millisecond, so the running sum over an hour
    processes at most 3.6 million rows regardless of fleet size.
    """
    boundary_events = array(
        struct(col("span_start").alias("ts"), lit(1).alias("change")),
        struct(col("ignition_until").alias("ts"), lit(-1).alias("change")),
    )
    net_changes = (
        _ignition_on_spans(history, [], hold_ms)
        .select("hour_start", inline(boundary_events))
        .groupBy("hour_start", "ts")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    active_vehicles = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("ts")
    )
    on_ms = F.sum(col("change") * (col("hour_start") - col("ts")))
    return (
        net_changes.withColumn("vehicles", active_vehicles)
        .groupBy("hour_start")
        .agg(
            F.max("vehicles").alias("peak_vehicles"),
            min_by("ts", struct(-col("vehicles"), "ts")).alias("peak_ts"),
            (on_ms / HOUR_MS).alias("mean_vehicles"),
        )
    )


def _with_previous_sample(
    history: DataFrame, signal: Signal, order: Order
) -> DataFrame:
    """Return a signal's samples with ``earlier_reading`` and ``elapsed_ms`` added.

    Each vehicle's first sample is dropped.
    """
    with_previous = with_running_aggregates(
        extract_samples(history, [signal]),
        ["did"],
        order,
        earlier_reading=previous("reading"),
        earlier_ts=previous("device_ts"),
    )
    elapsed_ms = col("device_ts") - col("earlier_ts")
    return with_previous.filter(col("earlier_ts").isNotNull()).withColumn(
        "elapsed_ms", elapsed_ms
    )


def _ignition_on_spans(
    history: DataFrame, extra_signals: Signals, hold_ms: int
) -> DataFrame:
    """Return ignition-on spans, split at each hour and each ignition or ``extra_signals`` sample.

    A span lasts from ``span_start`` to ``ignition_until``. Each signal's column holds its latest
    reading, forward-filled until ``<column>_until``. A sample is copied into every hour that its
    ``hold_ms`` period overlaps, so each vehicle-hour partition can be computed independently.
    """
    signals = [IGNITION, *extra_signals]
    sample_ts = col("device_ts")
    hour_start = col("hour_start")
    covered_hours = sequence(
        period_start(sample_ts, HOUR_MS),
        period_start(sample_ts + (hold_ms - 1), HOUR_MS),
        lit(HOUR_MS),
    )
    hour_window = Window.partitionBy("did", hour_start).orderBy(
        sample_ts, "sensor_name"
    )
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_end = least(lead(sample_ts).over(hour_window), hour_start + HOUR_MS)

    span_columns = {"span_start": greatest(sample_ts, hour_start)}
    for signal in signals:
        last_sample_ts = F.max(when_signal(signal, sample_ts)).over(running_window)
        span_columns[signal.column] = last(when_signal(signal), ignorenulls=True).over(
            running_window
        )
        span_columns[f"{signal.column}_until"] = least(
            span_end, last_sample_ts + hold_ms
        )

    spans = (
        extract_samples(history, signals)
        .withColumn("hour_start", explode(covered_hours))
        .withColumns(span_columns)
    )
    return spans.filter(
        (col("ignition") == 1) & (col("ignition_until") > col("span_start"))
    )
