"""Score each vehicle-day for stuck, noisy and failing sensors against a fleet baseline.

Each signal event is assigned a context (sensor, whether the vehicle is moving, time since the
previous sample) and an outcome (unusable, unchanged, or a delta of some magnitude). Fleet data
gives the expected rate of each outcome per context, so a constant odometer is normal when parked
but not when moving. A score is the number of standard deviations by which a symptom's count exceeds
the count expected for that vehicle's contexts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sqrt,
    struct,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.readings import in_range, when_signal
from signalstate.functions.times import MINUTE_MS, SECOND_MS, utc_day
from signalstate.operators.readings import signal_rows, filter_plausible_device_times
from signalstate.operators.sequences import (
    BY_DEVICE_TIME,
    Order,
    previous,
    with_running_aggregates,
)
from signalstate.signals import SPEED, VEHICLE_SIGNALS

# A delta is an outlier if at most this fraction of fleet deltas in its context is as large.
OUTLIER_FRACTION = 0.05
# Scores above this threshold are very unlikely to occur by chance.
ANOMALY_THRESHOLD = 4.0
# A vehicle is considered moving for this long after a positive speed reading.
MOVING_FOR_MS = 2 * MINUTE_MS

SYMPTOMS = ("stuck", "noisy", "failing")
_CONTEXT_COLUMNS = ("sensor_name", "moving", "gap_band")
# Special outcome codes. Non-zero deltas are encoded as log2 bands starting at 1.
_UNUSABLE, _FIRST, _UNCHANGED = -2, -1, 0
_MIN_STEP = 0.01
_MAX_BAND = 32
# Weight the baseline heavily so the scored days matter only for cases it does not cover.
_BASELINE_WEIGHT = 100.0


def anomaly_scores(
    history: DataFrame, order: Order = BY_DEVICE_TIME, baseline: DataFrame | None = None
) -> DataFrame:
    """Score each symptom per vehicle and UTC day, and identify the most anomalous sensor.

    ``baseline`` is an earlier period of history used to estimate expected rates; it is not scored.
    It prevents a fault that affects many vehicles from being treated as normal.
    """
    outcomes_df = materialize(_count_outcomes(history, order), "sensor-outcomes")
    reference_df = _weight_outcomes(outcomes_df, 1.0)
    if baseline is not None:
        reference_df = reference_df.union(
            _weight_outcomes(_count_outcomes(baseline, order), _BASELINE_WEIGHT)
        )
    # Small enough to broadcast: at most 4 sensors x 2 x 34 gap bands x 35 outcomes.
    joined_df = outcomes_df.join(
        broadcast(_fleet_baselines(reference_df)), [*_CONTEXT_COLUMNS, "outcome"]
    )
    count = col("events")
    sensor_scores_df = joined_df.groupBy("did", "utc_day", "sensor_name").agg(
        F.sum(count).alias("n_events"),
        *(
            _positive_deviance_residual(
                count * col(name).cast("int"), count * col(f"{name}_rate")
            ).alias(name)
            for name in SYMPTOMS
        ),
    )

    symptom_scores = [
        struct(col(name).alias("score"), "sensor_name", lit(name).alias("symptom"))
        for name in SYMPTOMS
    ]
    top_symptom = F.max(greatest(*symptom_scores))
    is_anomalous = top_symptom["score"] > ANOMALY_THRESHOLD
    return sensor_scores_df.groupBy("did", "utc_day").agg(
        F.sum("n_events").alias("n_events"),
        *(F.max(name).alias(f"{name}_score") for name in SYMPTOMS),
        top_symptom["score"].alias("anomaly_score"),
        is_anomalous.alias("is_anomalous"),
        when(is_anomalous, top_symptom["sensor_name"]).alias("suspect_sensor"),
        when(is_anomalous, top_symptom["symptom"]).alias("symptom"),
    )


def _count_outcomes(history: DataFrame, order: Order) -> DataFrame:
    """Count events by vehicle, day, context and outcome."""
    events_df = signal_rows(filter_plausible_device_times(history)).withColumn(
        "reading", when(in_range(), col("reading"))
    )
    sampled_at = when(col("reading").isNotNull(), col("device_ts"))
    signal_index = coalesce(
        *(when_signal(signal, lit(n)) for n, signal in enumerate(VEHICLE_SIGNALS))
    )
    context_df = with_running_aggregates(
        events_df.withColumn("turn", signal_index),
        ["did"],
        order.then("turn"),
        **{signal.column: previous(when_signal(signal)) for signal in VEHICLE_SIGNALS},
        **{
            f"{s.column}_ts": previous(when_signal(s, sampled_at))
            for s in VEHICLE_SIGNALS
        },
    )

    prev_reading = coalesce(
        *(when_signal(signal, signal.column) for signal in VEHICLE_SIGNALS)
    )
    prev_ts = coalesce(*(when_signal(s, f"{s.column}_ts") for s in VEHICLE_SIGNALS))
    delta = F.abs(col("reading") - prev_reading)
    outcome = (
        when(col("reading").isNull(), _UNUSABLE)
        .when(delta.isNull(), _FIRST)
        .when(delta == 0, _UNCHANGED)
        .otherwise(_log2_band(delta / _MIN_STEP))
    )
    has_recent_speed = col("device_ts") - col(f"{SPEED.column}_ts") <= MOVING_FOR_MS
    is_moving = coalesce((col(SPEED.column) > 0) & has_recent_speed, lit(False))
    gap_band = _log2_band((col("device_ts") - prev_ts) / SECOND_MS)
    return context_df.groupBy(
        "did",
        utc_day("device_ts").alias("utc_day"),
        "sensor_name",
        is_moving.alias("moving"),
        when(prev_ts.isNull(), 0).otherwise(gap_band).alias("gap_band"),
        outcome.alias("outcome"),
    ).agg(F.count("*").alias("events"))


def _weight_outcomes(outcomes_df: DataFrame, day_weight: float) -> DataFrame:
    """Weight vehicle-days equally so that a high-volume vehicle cannot dominate the baseline."""
    daily_total = F.sum("events").over(
        Window.partitionBy("did", "utc_day", "sensor_name")
    )
    return outcomes_df.withColumn("weight", day_weight * col("events") / daily_total)


def _fleet_baselines(weighted_df: DataFrame) -> DataFrame:
    """Flag symptoms per context and outcome, and add their expected rates in that context."""
    fleet_df = weighted_df.groupBy(*_CONTEXT_COLUMNS, "outcome").agg(
        F.sum("weight").alias("weight")
    )
    context_window = Window.partitionBy(*_CONTEXT_COLUMNS)
    outcome = col("outcome")
    weight = col("weight")
    total_weight = F.sum(weight).over(context_window)
    tail_probability = (
        F.sum(weight).over(context_window.orderBy(outcome.desc())) / total_weight
    )
    flagged_df = fleet_df.withColumns(
        {
            "stuck": outcome == _UNCHANGED,
            "noisy": (outcome > _UNCHANGED) & (tail_probability <= OUTLIER_FRACTION),
            "failing": outcome == _UNUSABLE,
        }
    )
    rates = {
        f"{name}_rate": F.sum(weight * col(name).cast("int")).over(context_window)
        / total_weight
        for name in SYMPTOMS
    }
    return flagged_df.withColumns(rates).drop("weight")


def _log2_band(value: Column) -> Column:
    """Bin values on a log2 scale: 1 for values below 2, plus 1 for each doubling."""
    exponent = floor(log2(greatest(value, lit(1))))
    return least(exponent, lit(_MAX_BAND - 1)).cast("int") + 1


def _positive_deviance_residual(
    observed_counts: Column, expected_counts: Column
) -> Column:
    """Aggregate counts into a Poisson deviance residual, or 0 unless observed exceeds expected."""
    observed = F.sum(observed_counts)
    expected = F.sum(expected_counts)
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return when(observed > expected, F.round(sqrt(F.abs(deviance)), 4)).otherwise(0.0)
