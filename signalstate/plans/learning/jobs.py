"""Jobs that fit a model to the stored history and apply it."""

from pyspark.sql import DataFrame, SparkSession

from signalstate.models import anomalies, battery_range, clock_drift, ignition, usage
from signalstate.schemas import HISTORY_KEY
from signalstate.sources.dataset import read_table


def clock_drift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's clock offset and drift, for correcting device timestamps."""
    return clock_drift.fit_clocks(read_table(spark, data_dir, "history_store")).drop(
        "origin"
    )


def clock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the timestamp of every history row whose vehicle has a fitted clock model."""
    history = read_table(spark, data_dir, "history_store")
    return clock_drift.correct_times(
        history.select(*HISTORY_KEY), clock_drift.fit_clocks(history)
    )


def battery_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's charge use per kilometre and its range on the current charge."""
    consumption = battery_range.fit_consumption(
        read_table(spark, data_dir, "history_store")
    )
    return battery_range.estimate_range(
        consumption, read_table(spark, data_dir, "state_store")
    )


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving profiles based on their speeds."""
    return usage.cluster(
        usage.speed_profiles(read_table(spark, data_dir, "history_store"))
    )


def ignition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ignition from the other signals for the last three days, with the actual labels."""
    return ignition.predict_held_out(read_table(spark, data_dir, "history_store"))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle-day for stuck, noisy and failing sensors against the fleet baseline."""
    return anomalies.anomaly_scores(read_table(spark, data_dir, "history_store"))


def recent_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent vehicle-days for anomalies, using the older history as the baseline."""
    baseline = read_table(spark, data_dir, "history_store")
    return anomalies.anomaly_scores(
        read_table(spark, data_dir, "recent_history"), baseline=baseline
    )
