"""Estimate each vehicle's clock offset and drift rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regr_avgx,
    regr_avgy,
    regr_slope,
    try_divide,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from signalstate.operators.joins import join_per_key
from signalstate.operators.readings import (
    filter_valid_event_times,
    filter_plausible_device_times,
)
from signalstate.operators.sequences import BY_DEVICE_TIME, Order

# Larger differences indicate an incorrect date in either timestamp rather than clock drift.
MAX_CLOCK_ERROR_MS = 30 * MINUTE_MS
MIN_POINTS = 10
MIN_SPAN_MS = DAY_MS
ZERO_TOLERANCE = 0.001

_BY_INSTANT = Order("instant", HOUR_MS)


def fit_clocks(
    history: DataFrame, refits: int = 2, max_residual_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Fit a linear trend to each vehicle's clock error (device time minus event time).

    Each refit excludes outliers from the previous fit. ``offset_ms`` is the error at ``origin``, the
    vehicle's earliest point. A vehicle is dropped if any fit has too few points or too short a span.
    """
    event_ts = col("instant")
    device_ts = col("device_ts")
    is_plausible = device_ts.between(
        event_ts - MAX_CLOCK_ERROR_MS, event_ts + MAX_CLOCK_ERROR_MS
    )
    valid_df = filter_valid_event_times(history.filter(col("did").isNotNull())).filter(
        is_plausible
    )
    error = (device_ts - event_ts).alias("error")
    points_df = materialize(valid_df.select("did", event_ts, error), "clock-points")

    fits_df = _fit(points_df, lit(True))
    for _ in range(refits):
        joined_df = join_per_key(
            points_df, materialize(fits_df, "clock-lines"), ["did"], _BY_INSTANT
        )
        predicted_error = col("offset") + col("slope") * (event_ts - col("origin"))
        fits_df = _fit(
            joined_df, F.abs(col("error") - predicted_error) <= max_residual_ms
        )

    return fits_df.select(
        "did",
        "n_points",
        "n_kept",
        _zero_if_negligible(col("offset")).alias("offset_ms"),
        _zero_if_negligible(col("slope") * DAY_MS).alias("drift_ms_per_day"),
        "origin",
    )


def correct_times(history: DataFrame, clock_fits_df: DataFrame) -> DataFrame:
    """Add ``corrected_ts``: the device time minus the error estimated by :func:`fit_clocks`.

    Only rows with a plausible device time and a fitted clock model are returned.
    """
    joined_df = join_per_key(
        filter_plausible_device_times(history),
        materialize(clock_fits_df, "clocks"),
        ["did"],
        BY_DEVICE_TIME,
    )
    device_elapsed = col("device_ts") - col("origin") - col("offset_ms")
    true_elapsed = try_divide(device_elapsed, 1 + col("drift_ms_per_day") / DAY_MS)
    corrected_ts = col("origin") + F.round(true_elapsed).try_cast("bigint")
    return joined_df.select(*history.columns, corrected_ts.alias("corrected_ts"))


def _fit(points_df: DataFrame, is_inlier: Column) -> DataFrame:
    """Fit a least-squares line per vehicle, using partial aggregation before the shuffle."""
    inlier_ts = when(is_inlier, col("instant"))
    slope = regr_slope("error", inlier_ts)
    origin = F.min("instant")
    offset = regr_avgy("error", inlier_ts) - slope * (
        regr_avgx("error", inlier_ts) - origin
    )
    fits_df = points_df.groupBy("did").agg(
        count("*").alias("n_points"),
        count(inlier_ts).alias("n_kept"),
        (F.max(inlier_ts) - F.min(inlier_ts)).alias("span"),
        origin.alias("origin"),
        offset.alias("offset"),
        slope.alias("slope"),
    )
    return fits_df.filter((col("n_kept") >= MIN_POINTS) & (col("span") >= MIN_SPAN_MS))


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
