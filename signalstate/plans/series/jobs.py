"""Jobs that reshape, clean or downsample the time series in the history table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from signalstate.folders import Folder, materialize, work_folder
from signalstate.operators import cleaning, timeseries
from signalstate.operators.listings import union_with_label
from signalstate.sources.dataset import read_table
from signalstate.sources.tables import DailyTable


def signal_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity interval of each value per vehicle and signal."""
    return timeseries.value_intervals(read_table(spark, data_dir, "history_store"))


def signal_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily statistics per vehicle and signal for dashboards."""
    hourly_df = timeseries.compute_hourly_rollups(
        read_table(spark, data_dir, "history_store")
    )
    return union_with_label(
        "grain", {"hour": hourly_df, "day": timeseries.downsample_rollups(hourly_df)}
    )


def resample_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's signals at one-minute intervals while it is reporting."""
    return timeseries.resample(read_table(spark, data_dir, "history_store"))


def daily_state_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Write end-of-day vehicle states to daily partitions that can be rebuilt independently."""
    states_df = timeseries.compute_end_of_day_states(
        read_table(spark, data_dir, "history_store"), days=days
    )
    folder = Folder(spark, target) if target else work_folder(spark, "daily-states")
    table = DailyTable(folder, states_df.schema)
    table.write(states_df)
    return table.read()


def odometer_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each odometer sample against the last valid one, recovering after a reset."""
    return cleaning.clean_odometer(read_table(spark, data_dir, "history_store"))


def deadband_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history that omits readings within the deadband of the last retained reading."""
    downsampled_df = cleaning.downsample(read_table(spark, data_dir, "history_store"))
    return materialize(downsampled_df, "thinned-history")
