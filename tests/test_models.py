"""Check that the models recover injected patterns and outperform naive baselines."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from signalstate.functions.times import DAY_MS, HOUR_MS, SECOND_MS, instant
from signalstate.models import anomalies, clock_drift, ignition, usage
from signalstate.operators.readings import extract_samples
from signalstate.plans.learning import jobs
from signalstate.schemas import HISTORY
from signalstate.signals import IGNITION, SPEED
from signalstate.sources.dataset import read_table
from tests.builders import (
    START_MS,
    make_df,
    make_history,
    format_timestamp,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows


def test_clock_drift_is_recovered_despite_outliers(spark):
    def make_row(did: str, hour: int) -> dict:
        clock_error_ms = 4_000 + 10 * hour + (200_000 if hour % 20 == 7 else 0)
        event_ms = START_MS + hour * HOUR_MS
        return {
            "did": did,
            "event_time": format_timestamp(event_ms),
            "device_ts": event_ms + clock_error_ms,
        }

    rows = [make_row("a", hour) for hour in range(100)] + [
        make_row("brief", hour) for hour in range(24)
    ]
    history_df = make_df(spark, HISTORY, rows)
    drift_df = clock_drift.fit_clocks(history_df)
    assert collect_sorted_tuples(drift_df) == [
        ("a", 100, 95, pytest.approx(4_000), pytest.approx(240), START_MS)
    ]
    corrected_df = clock_drift.correct_times(history_df, drift_df)
    assert (
        corrected_df.where(col("corrected_ts") == instant("event_time")).count() == 95
    )


def test_clusters_converge_and_beat_equal_size_baseline(spark, data_dir):
    clusters_pdf = (
        jobs.usage_clusters(spark, data_dir).toPandas().set_index("did").sort_index()
    )
    speeds_pdf = extract_samples(
        read_table(spark, data_dir, "history_store"), [SPEED]
    ).toPandas()
    by_vehicle = (
        speeds_pdf.groupby("did")
        .filter(lambda group: len(group) >= 10)
        .groupby("did")
        .reading
    )
    assert clusters_pdf.index.tolist() == sorted(by_vehicle.groups)
    assert np.allclose(clusters_pdf.mean_speed, by_vehicle.mean())
    assert np.allclose(
        clusters_pdf.stopped_percent,
        by_vehicle.agg(lambda speeds: 100 * (speeds == 0).mean()),
    )

    clusters_pdf = clusters_pdf.sort_values("mean_speed", kind="stable")
    features = clusters_pdf[list(usage.FEATURES)].to_numpy()
    centroids = clusters_pdf.groupby("cluster_no").mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids.mean_speed.is_monotonic_increasing
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).all()
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in np.array_split(features, 4)
    )
    assert squared_distances.min(axis=1).sum() <= baseline_inertia + 1e-9


@pytest.mark.parametrize("vehicles", [0, 1, 6])
def test_identical_vehicles_share_one_cluster(spark, vehicles):
    speeds = [(f"v{n}", "speed", ms, 30) for n in range(vehicles) for ms in range(10)]
    history_df = make_history(spark, speeds)
    assert (
        collect_sorted_tuples(
            usage.cluster(usage.speed_profiles(history_df)), "cluster_no"
        )
        == [(0,)] * vehicles
    )


def test_ignition_classifier_beats_base_rate_without_label_leakage(spark, fleet_dir):
    history_df = read_table(spark, fleet_dir, "history_store")
    labels_pdf = extract_samples(history_df, [IGNITION]).toPandas()
    cutoff_ms = int(np.unique(labels_pdf.device_ts // DAY_MS)[-3] * DAY_MS)
    predictions_df = jobs.ignition_classifier(spark, fleet_dir)

    scored_pdf = predictions_df.toPandas()
    assert len(scored_pdf) == (labels_pdf.device_ts >= cutoff_ms).sum()
    assert scored_pdf.p_on.between(0, 1).all()
    base_rate = labels_pdf.reading[labels_pdf.device_ts < cutoff_ms].mean()
    model_brier, baseline_brier = (
        ((p - scored_pdf.ignition) ** 2).mean() for p in (scored_pdf.p_on, base_rate)
    )
    assert model_brier <= 0.7 * baseline_brier

    is_held_out = (col("sensor_name") == IGNITION.sensor) & (
        col("device_ts") >= cutoff_ms
    )
    flipped_label = when(col("int_value") == "0", "1").when(
        col("int_value") == "1", "0"
    )
    label = coalesce(when(is_held_out, flipped_label), "int_value")
    flipped_label_predictions_df = ignition.predict_held_out(
        history_df.withColumn("int_value", label)
    )
    assert_same_rows(
        flipped_label_predictions_df.drop("ignition"), predictions_df.drop("ignition")
    )


def test_ignition_features_ignore_later_samples(spark):
    past_samples = [
        ("a", "speed", 0, 0),
        ("a", "soc", 60_000, 80),
        ("a", "ignition_status", 60_000, 1),
    ]
    features_df = ignition.build_labelled_samples(
        make_history(spark, [*past_samples, ("a", "speed", 60_001, 90)])
    )
    never_seen_bucket = len(ignition.AGE_LIMITS_MS)
    assert collect_sorted_tuples(features_df, *ignition.FEATURES) == [
        (never_seen_bucket, 0, never_seen_bucket, 3, 0, False)
    ]


def test_ignition_probability_defaults_to_half_without_training_data(spark):
    history_df = make_history(spark, [("a", "ignition_status", 0, 1)])
    assert collect_sorted_tuples(ignition.predict_held_out(history_df)) == [
        ("a", START_MS, 1, 0.5)
    ]


def test_only_injected_sensor_faults_are_flagged_as_anomalies(spark):
    rng, rows = random.Random(4), []
    for did in [
        "stuck",
        "noisy",
        "failing",
        "parked",
        *(f"healthy-{n}" for n in range(60)),
    ]:
        odo, speed = 1_000.0, 0 if did == "parked" else 60
        for ms in range(0, 800 * SECOND_MS, 10 * SECOND_MS):
            speed += rng.choice([-2, -1, 0, 1, 2]) if speed else 0
            odo += 0 if did == "stuck" else speed / 360
            rows.append(
                (did, "speed", ms, rng.randrange(1, 180) if did == "noisy" else speed)
            )
            rows.append((did, "odometer", ms + 1, odo))
            is_faulty = did == "failing" and rng.random() < 0.5
            rows.append((did, "soc", ms + 2, 255 if is_faulty else 80))

    scores_df = anomalies.anomaly_scores(make_history(spark, rows))
    assert scores_df.count() == 64
    assert collect_sorted_tuples(
        scores_df.where("is_anomalous"), "did", "symptom", "suspect_sensor"
    ) == [
        ("failing", "failing", "soc"),
        ("noisy", "noisy", "speed"),
        ("stuck", "stuck", "odometer"),
    ]


def test_every_vehicle_day_gets_a_finite_score(spark, data_dir):
    scores_pdf = jobs.sensor_anomaly_scores(spark, data_dir).toPandas()
    assert not scores_pdf.duplicated(["did", "utc_day"]).any()
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert scores_pdf.is_anomalous.mean() < 0.1


def test_faulty_recent_days_have_higher_anomaly_rate_than_baseline(spark, fleet_dir):
    baseline_pdf = jobs.sensor_anomaly_scores(spark, fleet_dir).toPandas()
    recent_pdf = jobs.recent_sensor_anomalies(spark, fleet_dir).toPandas()
    assert 3 * baseline_pdf.is_anomalous.mean() < recent_pdf.is_anomalous.mean() < 0.2
