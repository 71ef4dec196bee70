"""State of charge (SOC) analytics: charging sessions and battery drain while parked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from signalstate.functions.readings import is_signal, when_signal
from signalstate.functions.times import DAY_MS, HOUR_MS
from signalstate.operators.readings import extract_samples
from signalstate.operators.sequences import (
    BY_DEVICE_TIME,
    Order,
    latest,
    with_running_aggregates,
    runs,
)
from signalstate.signals import IGNITION, SOC


def charging_sessions(
    history: DataFrame,
    min_gain: int = 5,
    max_gap_ms: int = 2 * HOUR_MS,
    order: Order = BY_DEVICE_TIME,
) -> DataFrame:
    """Return the sessions in which a vehicle's SOC never decreases and gains at least ``min_gain``.

    Leading and trailing plateaus are trimmed: a session runs from the last sample at its minimum
    SOC to the first sample at its maximum.
    """

    def is_same_session(prev: Column, curr: Column) -> Column:
        gap = curr["device_ts"] - prev["device_ts"]
        return (curr["reading"] >= prev["reading"]) & (gap <= max_gap_ms)

    # Negate the timestamp so that, on SOC ties, min picks the latest sample and max the earliest.
    sort_key = struct(
        col("reading").cast("int").alias("soc"), (-col("device_ts")).alias("ago")
    )
    soc_runs = runs(
        extract_samples(history, [SOC]).drop("sensor_name"),
        ["did"],
        order,
        is_same_session,
        low=(F.min, sort_key),
        high=(F.max, sort_key),
    )
    sessions = soc_runs.select(
        "did",
        (-col("low.ago")).alias("start_ts"),
        (-col("high.ago")).alias("end_ts"),
        col("low.soc").alias("start_soc"),
        col("high.soc").alias("end_soc"),
    )
    gain = col("end_soc") - col("start_soc")
    hours = (col("end_ts") - col("start_ts")) / HOUR_MS
    return sessions.filter(gain >= max(min_gain, 1)).withColumn(
        "points_per_hour", gain / hours
    )


def parked_drain(history: DataFrame, order: Order = BY_DEVICE_TIME) -> DataFrame:
    """Sum each vehicle's SOC loss between consecutive samples while the ignition stayed off."""
    ignition = when_signal(IGNITION)
    with_ignition = with_running_aggregates(
        extract_samples(history, [SOC, IGNITION]).withColumn("is_soc", is_signal(SOC)),
        ["did"],
        order.then("is_soc"),
        ignition=latest(ignition),
        last_on_ts=latest(when(ignition == 1, col("device_ts"))),
    )

    def is_parked_interval(prev: Column, curr: Column) -> Column:
        not_switched_on = prev["last_on_ts"].eqNullSafe(curr["last_on_ts"])
        stayed_off = (prev["ignition"] == 0) & not_switched_on
        return stayed_off & (curr["reading"] <= prev["reading"])

    soc_samples = with_ignition.filter("is_soc").drop("is_soc", "sensor_name")
    parked_ms = F.sum(col("last.device_ts") - col("first.device_ts"))
    points_lost = F.sum(col("first.reading") - col("last.reading"))
    return (
        runs(soc_samples, ["did"], order, is_parked_interval)
        .filter(col("n_rows") > 1)
        .groupBy("did")
        .agg(
            F.sum(col("n_rows") - 1).alias("n_pairs"),
            parked_ms.alias("parked_ms"),
            points_lost.cast("bigint").alias("points_lost"),
            (points_lost * DAY_MS / parked_ms).alias("points_per_day"),
        )
    )
