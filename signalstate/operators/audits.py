"""Data quality checks for the latest vehicle state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.columns import evaluate_once
from signalstate.functions.numbers import finite
from signalstate.functions.ranking import arrival
from signalstate.functions.readings import numeric_reading, when_signal
from signalstate.functions.times import DAY_MS, HOUR_MS, instant
from signalstate.operators.joins import join_per_key
from signalstate.operators.readings import filter_signal_readings, signal_rows
from signalstate.operators.sequences import (
    BY_ARRIVAL,
    Order,
    preceding_max,
    previous,
    with_running_aggregates,
)
from signalstate.schemas import ARRIVAL, POSITION_COLUMNS, SERIES_KEY
from signalstate.signals import IGNITION, ODOMETER, SPEED, VEHICLE_SIGNALS, Signals


def signal_freshness(
    events: DataFrame, signals: Signals = VEHICLE_SIGNALS, stale_after_ms: int = DAY_MS
) -> DataFrame:
    """Return the last update time and status (fresh, stale or missing) per vehicle and signal.

    Age is relative to the latest record in the log. ``unreadable_since`` counts the sensor's
    events since its last valid reading, which distinguishes a faulty sensor from an inactive one.
    """
    updates = materialize(_last_updates(events, signals), "last-updates")
    max_row_time = updates.select(F.max("newest_record")).scalar()
    latest = updates.filter(col("did").isNotNull())

    unreadable = signal_rows(events, signals).filter(col("reading").isNull())
    unreadable_counts = (
        join_per_key(
            unreadable, latest.select(*SERIES_KEY, "position"), SERIES_KEY, BY_ARRIVAL
        )
        .filter(col("position").isNull() | (arrival() > col("position")))
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("misses"))
    )

    age = max_row_time - col("updated_at")
    freshness = (
        when(col("updated_at").isNull(), "missing")
        .when(age > stale_after_ms, "stale")
        .otherwise("fresh")
    )
    return latest.join(unreadable_counts, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        "updated_at",
        age.alias("age_ms"),
        freshness.alias("freshness"),
        coalesce("misses", lit(0)).alias("unreadable_since"),
    )


def reconcile_stores(
    history: DataFrame, state: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Return the signals whose stored state differs from their latest reading in the history."""
    latest_readings = (
        filter_signal_readings(history.filter(col("device_ts").isNotNull()), signals)
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("reading", "device_ts").alias("history_value"),
            F.max("device_ts").alias("history_ts"),
        )
    )
    signal_structs = [
        struct(
            lit(signal.sensor).alias("sensor_name"),
            finite(col(signal.column).cast("double")).alias("state_value"),
        )
        for signal in signals
    ]
    unpivoted_state = state.select(
        "did", lit(True).alias("has_row"), inline(array(*signal_structs))
    )

    state_value = col("state_value")
    history_value = col("history_value")
    issue = (
        when(col("has_row").isNull(), "no_state_row")
        .when(state_value.isNull(), "missing_in_state")
        .when(history_value.isNull(), "missing_in_history")
        .otherwise("different")
    )
    return (
        unpivoted_state.join(latest_readings, list(SERIES_KEY), "full")
        .filter(~state_value.eqNullSafe(history_value))
        .select(
            *SERIES_KEY, state_value, history_value, "history_ts", issue.alias("issue")
        )
    )


def find_order_mismatches(
    events: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Return the signals whose latest reading by arrival differs from the latest by event time."""
    per_signal = (
        filter_signal_readings(events, signals)
        .withColumn("instant", instant("event_time"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(struct(*ARRIVAL, "instant", "reading")).alias("arrived"),
            F.max(struct("instant", *ARRIVAL, "reading")).alias("newest"),
        )
    )
    return per_signal.filter(col("arrived.reading") != col("newest.reading")).select(
        *SERIES_KEY,
        col("arrived.reading").alias("arrival_value"),
        col("newest.reading").alias("newest_value"),
        col("arrived.instant").alias("arrival_instant"),
        col("newest.instant").alias("newest_instant"),
    )


def late_events(events: DataFrame, order: Order = BY_ARRIVAL) -> DataFrame:
    """Count the out-of-order events per vehicle and report their maximum lateness.

    An event whose event time is more than an hour after its ``row_time`` counts as untimed.
    Otherwise one skewed timestamp would make all subsequent events appear late.
    """
    parsed = events.filter(col("did").isNotNull()).withColumn(
        "at", evaluate_once(instant("event_time"))
    )
    valid_event_time = when(col("at") - HOUR_MS <= col("row_time"), col("at"))
    event_times = parsed.select("did", *ARRIVAL, valid_event_time.alias("instant"))
    lateness = col("newest") - col("instant")
    return (
        with_running_aggregates(
            event_times, ["did"], order, newest=preceding_max("instant")
        )
        .groupBy("did")
        .agg(
            count("*").alias("n_events"),
            count_if(col("instant").isNull()).alias("untimed_events"),
            count_if(lateness > 0).alias("late_events"),
            count_if(lateness > HOUR_MS).alias("over_hour_events"),
            greatest(F.max(lateness), lit(0)).alias("max_lateness_ms"),
        )
    )


def contradictions(events: DataFrame, order: Order = BY_ARRIVAL) -> DataFrame:
    """Return the events that report an odometer decrease or movement while the ignition is off."""
    with_previous = with_running_aggregates(
        filter_signal_readings(events, [ODOMETER, SPEED, IGNITION]),
        ["did"],
        order,
        odometer=previous(when_signal(ODOMETER)),
        odometer_at=previous(when_signal(ODOMETER, "row_time")),
        ignition=previous(when_signal(IGNITION)),
        ignition_at=previous(when_signal(IGNITION, "row_time")),
    )

    def build_finding(issue: str, previous_column: str) -> Column:
        return struct(
            lit(issue).alias("issue"),
            "reading",
            col(previous_column).alias("earlier_reading"),
            col(f"{previous_column}_at").alias("earlier_row_time"),
        )

    odometer_decreased = when_signal(ODOMETER) < col("odometer")
    moving_while_off = (when_signal(SPEED) > 0) & (col("ignition") == 0)
    finding = when(
        odometer_decreased, build_finding("odometer_backwards", "odometer")
    ).otherwise(build_finding("moving_while_off", "ignition"))
    flagged = with_previous.filter(odometer_decreased | moving_while_off).withColumn(
        "finding", finding
    )
    return flagged.select(*POSITION_COLUMNS, "did", "finding.*")


def find_id_variants(events: DataFrame) -> DataFrame:
    """Return the vehicle ids that match a more frequent id after normalization.

    Normalization ignores case, surrounding spaces and leading zeros. Ids are otherwise compared
    exactly, so each variant splits a vehicle's state and history across separate keys.
    """
    normalized_id = regexp_replace(lower(trim("did")), "^0+", "")
    id_counts = (
        events.filter(col("did").isNotNull())
        .groupBy("did")
        .count()
        .withColumn("plain", normalized_id)
    )
    canonical_ids = id_counts.groupBy("plain").agg(
        min_by("did", struct(-col("count"), "did")).alias("likely_did"),
        F.max("count").alias("likely_did_events"),
    )
    variants = id_counts.join(canonical_ids, "plain").filter(
        col("did") != col("likely_did")
    )
    n_events = col("count").alias("n_events")
    return variants.select("did", n_events, "likely_did", "likely_did_events")


def _last_updates(events: DataFrame, signals: Signals) -> DataFrame:
    """Return the last reading's log position and time per ``did`` (including null) and signal."""
    record = struct(arrival().alias("position"), "row_time")
    update = when(numeric_reading(signals).isNotNull(), record)
    signal_structs = [
        struct(
            lit(signal.sensor).alias("sensor_name"),
            F.max(when_signal(signal, "update")).alias("update"),
        )
        for signal in signals
    ]
    return (
        events.withColumn("update", update)
        .groupBy("did")
        .agg(
            F.max("row_time").alias("newest_record"),
            array(*signal_structs).alias("cells"),
        )
        .select("did", "newest_record", inline("cells"))
        .select(
            *SERIES_KEY,
            "newest_record",
            "update.position",
            col("update.row_time").alias("updated_at"),
        )
    )
