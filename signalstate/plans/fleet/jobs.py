"""Driving and charging reports built from the stored history."""

from pyspark.sql import DataFrame, SparkSession

from signalstate.operators import battery, driving
from signalstate.sources.dataset import read_table


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip (ignition on to off) with distance, charge used and top speed."""
    return driving.trips(read_table(spark, data_dir, "history_store"))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres per vehicle and day, excluding odometer rollbacks and impossible jumps."""
    return driving.daily_distance(read_table(spark, data_dir, "history_store"))


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ignition-on, moving and idle time per vehicle and day."""
    return driving.daily_utilization(read_table(spark, data_dir, "history_store"))


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed changes over 5 km/h per second, indicating harsh driving or a faulty sensor."""
    return driving.harsh_speed_changes(read_table(spark, data_dir, "history_store"))


def fleet_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak and mean number of vehicles with the ignition on concurrently."""
    return driving.fleet_concurrency(read_table(spark, data_dir, "history_store"))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect charging sessions from rising state of charge and report their gain and rate."""
    return battery.charging_sessions(read_table(spark, data_dir, "history_store"))


def parked_battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's charge loss per day while parked with the ignition off."""
    return battery.parked_drain(read_table(spark, data_dir, "history_store"))
