"""Estimate each vehicle's battery consumption per kilometre and its remaining range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from signalstate.functions.readings import when_signal
from signalstate.operators.timeseries import compute_hourly_rollups
from signalstate.signals import ODOMETER, SOC, SPEED


def fit_consumption(history: DataFrame) -> DataFrame:
    """Regress charge used on distance driven per vehicle, using least squares with no intercept.

    Each hour with a plausible driving distance and no net charge gain is one observation.
    """
    delta = col("last_reading") - col("first_reading")
    # Both aggregations reuse one shuffle by vehicle; each vehicle has at most two rows per hour.
    hourly_df = (
        compute_hourly_rollups(history, [ODOMETER, SOC])
        .filter(col("n_samples") >= 2)
        .repartition("did")
        .groupBy("did", "period_start")
        .agg(
            F.max(when_signal(ODOMETER, delta)).alias("km"),
            F.max(when_signal(SOC, -delta)).alias("used"),
        )
    )
    km, soc_used = col("km"), col("used")
    driving_df = hourly_df.filter((km > 0) & (km <= SPEED.high) & (soc_used >= 0))
    return driving_df.groupBy("did").agg(
        count("*").alias("n_hours"),
        try_divide(F.sum(km * soc_used), F.sum(km * km)).alias("points_per_km"),
    )


def estimate_range(consumption_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add ``range_km``; null if the state of charge is missing or invalid, or consumption is 0."""
    valid_soc_df = state_df.filter(col("soc").between(SOC.low, SOC.high)).select(
        "did", "soc"
    )
    range_km = try_divide("soc", "points_per_km").alias("range_km")
    return consumption_df.join(valid_soc_df, "did", "left").select(
        *consumption_df.columns, range_km
    )
