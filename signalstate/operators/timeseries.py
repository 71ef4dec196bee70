"""Time series operators on the history: validity intervals, rollups, resampling and snapshots.

Resampling and daily snapshots pre-aggregate samples to one row per vehicle and period. Each
vehicle's window partition is therefore bounded by the number of periods, not by its event volume.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.readings import when_signal
from signalstate.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    period_start,
    utc_day,
)
from signalstate.operators.readings import extract_samples
from signalstate.operators.sequences import BY_DEVICE_TIME, Order, runs
from signalstate.schemas import SERIES_KEY
from signalstate.signals import ODOMETER, VEHICLE_SIGNALS, Signals


def value_intervals(
    history: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    order: Order = BY_DEVICE_TIME,
) -> DataFrame:
    """Return the validity interval of each signal value; ``valid_to`` is null if still current."""

    def is_same_reading(earlier: Column, later: Column) -> Column:
        return earlier["reading"] == later["reading"]

    return runs(
        extract_samples(history, signals), SERIES_KEY, order, is_same_reading
    ).select(
        *SERIES_KEY,
        col("first.device_ts").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("last.device_ts").alias("last_seen"),
        "first.reading",
        col("n_rows").alias("n_samples"),
    )


def compute_hourly_rollups(
    history: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Compute count, min, max, mean, first and last reading per vehicle, signal and UTC hour."""
    hour = period_start("device_ts", HOUR_MS).alias("period_start")
    return (
        extract_samples(history, signals)
        .groupBy(*SERIES_KEY, hour)
        .agg(
            count("*").alias("n_samples"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            avg("reading").alias("mean_reading"),
            min_by("reading", "device_ts").alias("first_reading"),
            max_by("reading", "device_ts").alias("last_reading"),
        )
    )


def downsample_rollups(rollups: DataFrame, period_ms: int = DAY_MS) -> DataFrame:
    """Re-aggregate rollups into longer periods without rereading the samples."""
    subperiods = rollups.withColumnRenamed("period_start", "part_start")
    n_samples = col("n_samples")
    period = period_start("part_start", period_ms).alias("period_start")
    return subperiods.groupBy(*SERIES_KEY, period).agg(
        F.sum(n_samples).alias("n_samples"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        (F.sum(col("mean_reading") * n_samples) / F.sum(n_samples)).alias(
            "mean_reading"
        ),
        min_by("first_reading", "part_start").alias("first_reading"),
        max_by("last_reading", "part_start").alias("last_reading"),
    )


def resample(
    history: DataFrame,
    step_ms: int = MINUTE_MS,
    max_fill_steps: int = 5,
    max_interpolation_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Resample vehicle state to a regular grid, up to ``max_fill_steps`` points after each sample.

    Signals are forward-filled. The odometer is linearly interpolated between samples that are
    at most ``max_interpolation_ms`` apart.
    """
    odometer_ts = when_signal(ODOMETER, "device_ts")
    next_point = period_start(col("device_ts") + (step_ms - 1), step_ms)
    step_readings = (
        extract_samples(history)
        .groupBy("did", next_point.alias("point"))
        .agg(
            *_last_reading_aggregates(VEHICLE_SIGNALS),
            F.max(odometer_ts).alias("odo_ts"),
            F.min(odometer_ts).alias("opening_ts"),
            min_by("reading", odometer_ts).alias("opening_odo"),
        )
    )

    window = Window.partitionBy("did").orderBy("point")
    leads = {
        f"next_{name}": expr(f"lead(opening_{name}) IGNORE NULLS").over(window)
        for name in ("ts", "odo")
    }
    columns = [signal.column for signal in VEHICLE_SIGNALS]
    last_point = least(
        col("point") + (max_fill_steps - 1) * step_ms,
        lead("point").over(window) - step_ms,
    )
    grid = step_readings.withColumns(
        {
            **_forward_fill_columns([*columns, "odo_ts"], window),
            **leads,
            "last_point": last_point,
        }
    ).withColumn("grid_ts", explode(sequence("point", "last_point", lit(step_ms))))

    odo = col("odo")
    gap_ms = col("next_ts") - col("odo_ts")
    interpolated = (
        odo + (col("next_odo") - odo) * (col("grid_ts") - col("odo_ts")) / gap_ms
    )
    can_interpolate = gap_ms <= max_interpolation_ms
    resampled = grid.withColumn(
        "odo", when(can_interpolate, interpolated).otherwise(odo)
    )
    return resampled.select("did", "grid_ts", *columns)


def compute_end_of_day_states(
    history: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compute every known vehicle's state at the end of each UTC day the fleet has samples for.

    Vehicles with no samples on a day keep their last state. Pass ``days`` to recompute only
    those days.
    """
    grouped = extract_samples(history, signals).groupBy(
        "did", utc_day("device_ts").alias("utc_day")
    )
    stats = [count("*").alias("n_samples"), F.max("device_ts").alias("last_ts")]
    daily = materialize(
        grouped.agg(*_last_reading_aggregates(signals), *stats), "daily-readings"
    )

    # Safe to broadcast: samples fall within one century, so the calendar has at most 36,525 rows.
    all_days = daily.select(sort_array(collect_set("utc_day")).alias("days"))
    calendar = broadcast(
        all_days.select(posexplode("days"), size("days")).toDF(
            "day_no", "utc_day", "end"
        )
    )

    window = Window.partitionBy("did").orderBy("day_no")
    columns = [signal.column for signal in signals]
    last_valid_day = coalesce(lead("day_no").over(window), col("end")) - 1
    states = daily.join(calendar, "utc_day").withColumns(
        {**_forward_fill_columns(columns, window), "holds_until": last_valid_day}
    )
    exploded_days = posexplode(sequence("day_no", "holds_until")).alias(
        "days_silent", "day_no"
    )
    n_samples = when(col("days_silent") == 0, col("n_samples")).otherwise(0)
    snapshots = (
        states.select("did", *columns, "n_samples", "last_ts", exploded_days)
        .join(calendar, "day_no")
        .select("did", "utc_day", *columns, n_samples.alias("n_samples"), "last_ts")
    )
    return (
        snapshots if days is None else snapshots.filter(col("utc_day").isin(list(days)))
    )


def _last_reading_aggregates(signals: Signals) -> list[Column]:
    """Build aggregates that return each signal's last reading as its typed state column."""
    return [
        max_by("reading", when_signal(signal, "device_ts"))
        .cast(signal.data_type)
        .alias(signal.column)
        for signal in signals
    ]


def _forward_fill_columns(columns: list[str], window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: last(name, ignorenulls=True).over(running_window) for name in columns}
