"""Infer ignition state from other signals to impute missing events.

Movement and frequent reporting indicate a running vehicle, and ignition changes coincide with
samples from other signals. The features therefore measure the time since each type of sample.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, greatest, lit, when

from signalstate.folders import materialize
from signalstate.functions.readings import is_signal, when_signal
from signalstate.functions.times import SECOND_MS, utc_day
from signalstate.operators.readings import extract_samples
from signalstate.operators.sequences import (
    BY_DEVICE_TIME,
    Order,
    latest,
    with_running_aggregates,
)
from signalstate.signals import IGNITION, ODOMETER, SOC, SPEED

# The age band is the number of these thresholds reached; band 0 means the same timestamp.
AGE_LIMITS_MS = (1, *(SECOND_MS * 4**power for power in range(1, 8)))
AGES = ("odometer_age", "soc_age", "moving_age", "standing_age", "any_age")
FEATURES = (*AGES, "is_moving")
REGULARIZATION = 0.01
MAX_ITERATIONS = 25


def build_labelled_samples(
    history: DataFrame, order: Order = BY_DEVICE_TIME
) -> DataFrame:
    """Return each ignition sample with point-in-time features from the other signals."""
    conditions = {
        "odometer": is_signal(ODOMETER),
        "soc": is_signal(SOC),
        "moving": when_signal(SPEED) > 0,
        "standing": when_signal(SPEED) == 0,
    }
    last_seen = {
        name: latest(when(cond, col("device_ts"))) for name, cond in conditions.items()
    }
    samples_df = extract_samples(history).withColumn("is_label", is_signal(IGNITION))
    context_df = with_running_aggregates(
        samples_df, ["did"], order.then("is_label"), **last_seen
    ).filter("is_label")
    is_moving = coalesce(col("moving") == greatest("moving", "standing"), lit(False))
    return context_df.withColumn("any", greatest(*conditions)).select(
        "did",
        "device_ts",
        col("reading").cast("int").alias("ignition"),
        *(_age_band(name).alias(f"{name}_age") for name in (*conditions, "any")),
        is_moving.alias("is_moving"),
    )


def predict(train_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Train on ``train_df`` and add ``p_on``, the ignition-on probability, to ``samples_df``.

    Training samples with identical features are pre-aggregated, so the regression iterates over at
    most two weighted rows per feature combination, regardless of the size of the history.
    """
    counts_df = train_df.groupBy(*FEATURES, "ignition").agg(count("*").alias("weight"))
    # A single sorted file fixes the summation order, which makes the fit deterministic.
    weighted_df = materialize(
        counts_df.repartition(1).sortWithinPartitions(counts_df.columns), "cells"
    )
    positives, total = weighted_df.select(
        F.sum(col("weight") * col("ignition")), F.sum("weight")
    ).first()
    if not positives or positives == total:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return samples_df.withColumn(
            "p_on", lit(((positives or 0) + 1) / ((total or 0) + 2))
        )

    regression = LogisticRegression(
        labelCol="ignition",
        weightCol="weight",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(weighted_df.withColumn("features", _feature_vector()))
    scored_df = model.transform(samples_df.withColumn("features", _feature_vector()))
    return scored_df.select(
        *samples_df.columns, vector_to_array("probability")[1].alias("p_on")
    )


def predict_held_out(history: DataFrame, held_out_days: int = 3) -> DataFrame:
    """Score the last ``held_out_days`` days that have ignition samples, training on earlier days."""
    samples_df = materialize(build_labelled_samples(history), "ignition-moments")
    day = utc_day("device_ts")
    days_df = samples_df.select(day.alias("day")).distinct()
    last_days = days_df.orderBy(desc("day")).take(held_out_days)
    is_held_out = day.isin([row.day for row in last_days])
    scored_df = predict(samples_df.filter(~is_held_out), samples_df.filter(is_held_out))
    return scored_df.drop(*FEATURES)


def _age_band(last_seen_col: str) -> Column:
    """Bin the time since ``last_seen_col``. Null (never seen) falls into the last band."""
    indicators = (
        f"if(device_ts - `{last_seen_col}` < {limit}, 0, 1)" for limit in AGE_LIMITS_MS
    )
    return expr(" + ".join(indicators))


def _feature_vector() -> Column:
    """Build features with thermometer-encoded ages; unlike one-hot, adjacent bands stay similar."""
    age_conditions = [
        f"{age} <= {band}" for age in AGES for band in range(len(AGE_LIMITS_MS))
    ]
    indicators = expr(f"array({', '.join(age_conditions)}, is_moving)")
    return array_to_vector(indicators.cast("array<double>"))
