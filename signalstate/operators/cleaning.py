"""Clean and downsample time series by comparing each sample with the last accepted one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from signalstate.functions.times import HOUR_MS
from signalstate.operators.chain_rules import Deadband, PlausibleRise
from signalstate.operators.chains import follow_chains
from signalstate.operators.driving import ODOMETER_RISE
from signalstate.operators.readings import extract_samples
from signalstate.schemas import SERIES_KEY
from signalstate.signals import IGNITION, ODOMETER, SOC, SPEED, VEHICLE_SIGNALS, Signals

# The odometer deadband is between 0.99 and 1.00 so floating-point error cannot hide a 1 km change.
VEHICLE_DEADBAND = Deadband(
    bands={ODOMETER.sensor: 0.995, SOC.sensor: 1, SPEED.sensor: 5, IGNITION.sensor: 0},
    heartbeat_ms=HOUR_MS,
)


def clean_odometer(
    history: DataFrame, rule: PlausibleRise = ODOMETER_RISE
) -> DataFrame:
    """Validate each odometer sample against the last valid one.

    A plausible increase is ``accepted`` and anything else is ``rejected``. After three consecutive
    rejections the odometer is assumed to have been reset, and an implausible sample becomes a new
    baseline (``anchor``), like the first in the series. ``clean_odo`` is the last valid reading.
    """
    delta = col("reading") - col("prior_reading")
    verdict = (
        when(~col("chosen"), "rejected")
        .when(rule.allows(delta, col("device_ts") - col("prior_ts")), "accepted")
        .otherwise("anchor")
    )
    return follow_chains(extract_samples(history, [ODOMETER]), ["did"], rule).select(
        "did",
        "device_ts",
        col("reading").alias("odo"),
        verdict.alias("verdict"),
        _last_chosen("reading", "prior_reading").alias("clean_odo"),
    )


def downsample(
    history: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    rule: Deadband = VEHICLE_DEADBAND,
) -> DataFrame:
    """Apply a deadband filter and count the input samples that each retained sample represents."""
    unconfigured_sensors = [
        signal.sensor for signal in signals if signal.sensor not in rule.bands
    ]
    if unconfigured_sensors:
        raise ValueError(f"No deadband is given for {', '.join(unconfigured_sensors)}")
    return (
        follow_chains(extract_samples(history, signals), SERIES_KEY, rule)
        .groupBy(
            *SERIES_KEY,
            _last_chosen("device_ts", "prior_ts").alias("device_ts"),
            _last_chosen("reading", "prior_reading").alias("reading"),
        )
        .agg(count("*").alias("n_represented"))
    )


def _last_chosen(current_column: str, prior_column: str) -> Column:
    return when(col("chosen"), col(current_column)).otherwise(col(prior_column))
