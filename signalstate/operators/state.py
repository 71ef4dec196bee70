"""Aggregate single-signal events into one state row per vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, try_divide, when

from signalstate.folders import materialize
from signalstate.functions.ranking import Recency, arrival, latest_non_null
from signalstate.functions.readings import signal_values
from signalstate.functions.times import ingestion_text
from signalstate.operators.decode import decode
from signalstate.operators.readings import filter_signal_readings
from signalstate.operators.sequences import (
    BY_ARRIVAL,
    Order,
    latest,
    with_running_aggregates,
)
from signalstate.schemas import POSITION_COLUMNS, REJECTED_RECORD, SERIES_KEY
from signalstate.signals import VEHICLE_SIGNALS, Signals


def latest_state(
    events: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    recency: Recency = Recency.ARRIVAL,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per vehicle with the latest reading of each signal. Supports streaming.

    An unparseable value does not overwrite the previous one. ``event_time`` is the latest event
    time string from any sensor, and ``ingestion_time`` is the time of the vehicle's last record.
    ``extra_aggs`` are additional aggregates computed per vehicle.
    """
    ranked = _with_values_and_rank(
        events.filter(col("did").isNotNull()), signals, recency
    )
    extra_columns = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return ranked.groupBy("did").agg(
        *_build_state_aggregates(signals, recency), *extra_columns
    )


def compute_state_and_rejects(
    raw_records: DataFrame,
    signals: Signals = VEHICLE_SIGNALS,
    recency: Recency = Recency.ARRIVAL,
) -> tuple[DataFrame, DataFrame]:
    """Compute the latest state and the rejected records in a single pass over a raw log.

    Parsing dominates the cost, and the parsed log is too large to cache. Each rejected record
    therefore forms its own group in the aggregation, and only the small result is materialized.
    """
    rejected_record = when(
        col("reason").isNotNull(), struct(*REJECTED_RECORD.fieldNames())
    )
    decoded = decode(raw_records).withColumn("rejected", rejected_record)
    grouped = _with_values_and_rank(decoded, signals, recency).groupBy(
        "did", "rejected"
    )
    aggregated = materialize(
        grouped.agg(*_build_state_aggregates(signals, recency)), "folded-log"
    )
    state = aggregated.filter(col("did").isNotNull()).drop("rejected")
    return state, aggregated.filter(col("rejected").isNotNull()).select("rejected.*")


def merge_state(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``updates`` with nulls filled from each vehicle's ``stored`` row."""
    joined = updates.alias("new").join(stored.alias("old"), "did", "left")
    columns = [name for name in updates.columns if name != "did"]
    return joined.select(
        "did", *(coalesce(f"new.{c}", f"old.{c}").alias(c) for c in columns)
    )


def state_changelog(
    events: DataFrame, signals: Signals = VEHICLE_SIGNALS, order: Order = BY_ARRIVAL
) -> DataFrame:
    """Return the vehicle's full state after each event, forward-filling unchanged signals."""
    values = {"event_time": col("event_time"), **signal_values(signals)}
    aggs = {name: latest(value) for name, value in values.items()}
    states = with_running_aggregates(
        events.filter(col("did").isNotNull()), ["did"], order, **aggs
    )
    ingestion_time = ingestion_text("row_time").alias("ingestion_time")
    return states.select(*POSITION_COLUMNS, "did", *values, ingestion_time)


def get_latest_sensor_values(events: DataFrame) -> DataFrame:
    """Return the latest non-null raw values per vehicle and sensor, including unknown sensors."""
    ranked = events.dropna(subset=SERIES_KEY).withColumn("_rank", arrival())
    columns = ("float_value", "int_value", "string_value", "event_time")
    return ranked.groupBy(*SERIES_KEY).agg(
        *(latest_non_null(name, "_rank").alias(name) for name in columns),
        count("*").alias("n_events"),
        max_by("row_time", "_rank").alias("last_row_time"),
    )


def newest_readings(events: DataFrame, signals: Signals = VEHICLE_SIGNALS) -> DataFrame:
    """Return the latest reading by event time per vehicle and signal. Supports streaming.

    Each row includes the time and log position of the source event.
    """
    ranked = filter_signal_readings(events, signals).select(
        *SERIES_KEY,
        struct(Recency.EVENT_TIME.rank().alias("rank"), "reading").alias("event"),
    )
    latest_events = ranked.groupBy(*SERIES_KEY).agg(F.max("event").alias("event"))
    return latest_events.select(
        *SERIES_KEY,
        "event.reading",
        col("event.rank.instant").alias("event_instant"),
        *(f"event.rank.{name}" for name in POSITION_COLUMNS),
    )


def fleet_status(state: DataFrame) -> DataFrame:
    """Return the vehicle count and mean charge per status: off, moving, idle or unknown."""
    return summarize_fleet_totals(fleet_totals(state))


def fleet_totals(state: DataFrame) -> DataFrame:
    """Compute the per-status counts and sums used by :func:`fleet_status`.

    The totals are integers, so they can be updated incrementally without rounding error.
    """
    ignition = col("ignition")
    speed = col("speed")
    soc = col("soc")
    status = (
        when(ignition == 0, "off")
        .when((ignition == 1) & (speed > 0), "moving")
        .when((ignition == 1) & (speed <= 0), "idle")
        .otherwise("unknown")
    )
    valid_soc = when(soc.between(0, 100), soc)
    return state.groupBy(status.alias("vehicle_status")).agg(
        count("*").alias("n_vehicles"),
        count(valid_soc).alias("n_charges"),
        F.sum(valid_soc).alias("total_soc"),
    )


def update_fleet_totals(
    totals: DataFrame, old_state: DataFrame, new_state: DataFrame
) -> DataFrame:
    """Subtract ``old_state`` from the totals, add ``new_state`` and drop empty statuses."""
    metrics = totals.drop("vehicle_status").columns
    retractions = fleet_totals(old_state).withColumns(
        {name: -col(name) for name in metrics}
    )
    combined = totals.unionByName(retractions).unionByName(fleet_totals(new_state))
    sums = combined.groupBy("vehicle_status").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return sums.filter(col("n_vehicles") > 0)


def summarize_fleet_totals(totals: DataFrame) -> DataFrame:
    """Derive the vehicle count and mean charge per status from :func:`fleet_totals`."""
    mean_soc = try_divide("total_soc", "n_charges").alias("mean_soc")
    return totals.select("vehicle_status", "n_vehicles", mean_soc)


def _with_values_and_rank(
    events: DataFrame, signals: Signals, recency: Recency
) -> DataFrame:
    return events.withColumns({**signal_values(signals), "_rank": recency.rank()})


def _build_state_aggregates(signals: Signals, recency: Recency) -> list[Column]:
    columns = ["event_time", *(signal.column for signal in signals)]
    record_rank = arrival() if recency is Recency.EVENT_TIME else col("_rank")
    return [
        *(latest_non_null(name, "_rank").alias(name) for name in columns),
        ingestion_text(max_by("row_time", record_rank)).alias("ingestion_time"),
    ]
