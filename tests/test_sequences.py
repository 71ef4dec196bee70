"""Sliced computations match a single pass over each full series, for any slice width."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, last

from signalstate.functions.times import HOUR_MS, MINUTE_MS
from signalstate.operators import sequences
from signalstate.operators.chain_rules import Deadband, PlausibleRise
from signalstate.operators.chains import follow_chains
from signalstate.operators.joins import join_per_key
from signalstate.operators.sequences import Order
from signalstate.schemas import BIGINT, DOUBLE, SERIES_KEY, STRING, schema
from tests.builders import START_MS, make_df, collect_sorted_tuples
from tests.compare import assert_same_rows

POINT = schema(key=STRING, time=BIGINT, value=BIGINT)
SAMPLE = schema(did=STRING, sensor_name=STRING, device_ts=BIGINT, reading=DOUBLE)
parametrize_slice_width = pytest.mark.parametrize(
    "order", [Order("time", w) for w in (1, 7, 10**6)]
)


@pytest.fixture(scope="module")
def points() -> list[dict]:
    rng = random.Random(3)
    return [
        {"key": key, "time": time, "value": rng.choice([None, 1, 1, 1, 2, 3])}
        for key, size in (("dense", 150), ("sparse", 12), ("single", 1))
        for time in sorted(rng.sample(range(-100, 100), size))
    ]


@parametrize_slice_width
def test_running_aggregates_match_unsliced_window(spark, points, order):
    points_df = make_df(spark, POINT, points)
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = points_df.withColumns(
        {
            "latest": last("value", ignorenulls=True).over(window),
            "previous": last("value", ignorenulls=True).over(preceding_window),
            "upcoming": first("value", ignorenulls=True).over(following_window),
            "greatest": F.max("value").over(preceding_window),
            "place": count("*").over(window),
        }
    )
    actual_df = sequences.with_running_aggregates(
        points_df,
        ["key"],
        order,
        latest=sequences.latest("value"),
        previous=sequences.previous("value"),
        upcoming=sequences.upcoming("value"),
        greatest=sequences.preceding_max("value"),
        place=sequences.running_count(),
    )
    assert_same_rows(actual_df, expected_df)


@parametrize_slice_width
def test_as_of_join_matches_brute_force_lookup(spark, points, order):
    probes = [
        (key, t)
        for key in ("dense", "sparse", "other", None)
        for t in range(-110, 110, 3)
    ]
    probes += probes[:20]

    def get_expected_row(key, time):
        non_null_points = [
            p for p in points if p["key"] == key and p["value"] is not None
        ]
        earlier = [p["value"] for p in non_null_points if p["time"] <= time]
        later = [p["value"] for p in non_null_points if p["time"] > time]
        return key, time, earlier[-1] if earlier else None, later[0] if later else None

    probes_df = spark.createDataFrame(probes, "key string, time bigint")
    joined_df = sequences.as_of_join(
        probes_df,
        make_df(spark, POINT, points),
        ["key"],
        order,
        latest=sequences.latest("value"),
        upcoming=sequences.upcoming("value"),
    )
    assert_same_rows(
        joined_df,
        spark.createDataFrame([get_expected_row(*p) for p in probes], joined_df.schema),
    )


@parametrize_slice_width
def test_runs_group_consecutive_equal_values(spark, points, order):
    expected = []
    for (key, _), run_points in groupby(points, lambda p: (p["key"], p["value"])):
        times = [p["time"] for p in run_points]
        later_times = [
            p["time"] for p in points if p["key"] == key and p["time"] > times[-1]
        ]
        next_start = min(later_times, default=None)
        expected.append((key, times[0], times[-1], len(times), next_start, sum(times)))

    runs_df = sequences.runs(
        make_df(spark, POINT, points),
        ["key"],
        order,
        lambda previous, current: previous["value"].eqNullSafe(current["value"]),
        total=(F.sum, col("time")),
    )
    columns = ("key", "first.time", "last.time", "n_rows", "next_start", "total")
    assert collect_sorted_tuples(runs_df, *columns) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_per_key_matches_plain_join_with_and_without_broadcast(spark, points, how):
    points_df = make_df(spark, POINT, points)
    summary_df = spark.createDataFrame(
        [("dense", 1), ("single", 2), ("other", 3)], ["key", "n"]
    )
    for broadcast_limit in (0, 10**6):
        joined_df = join_per_key(
            points_df, summary_df, ["key"], Order("time", 7), how, broadcast_limit
        )
        assert_same_rows(joined_df, points_df.join(summary_df, "key", how))


def brute_force_select_samples(samples: list[tuple[int, float]], rule) -> list[tuple]:
    """Return each sample's timestamp, whether it is selected, and the previous selected sample."""
    results = []
    last_selected = (None, None)
    skipped_count = 0
    for time, value in samples:
        if not results:
            is_selected = True
        elif isinstance(rule, Deadband):
            is_selected = (
                time - last_selected[0] >= rule.heartbeat_ms
                or abs(value - last_selected[1]) > rule.bands["s"]
            )
        else:
            max_increase = (
                rule.slack + rule.per_hour * (time - last_selected[0]) / HOUR_MS
            )
            is_selected = (
                0 <= value - last_selected[1] <= max_increase
                or skipped_count == rule.max_skipped
            )
        results.append((time, is_selected, *last_selected))
        last_selected, skipped_count = (
            ((time, value), 0) if is_selected else (last_selected, skipped_count + 1)
        )
    return results


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, float]]]:
    """Generate test series, including some where the first selection affects all later ones."""
    rng = random.Random(5)
    series_specs = {
        "flat": ([7], [0], 300),
        "creeping": ([1], [0.25], 400),
        "falling": ([3], [-0.5], 300),
        "jumpy": ([1, 1, 5, 60, 61, 500], [0, 0.5, 1, -1, 900], 400),
        "sparse": ([200, 2_000], [-1, -1, 1], 60),
        "short": ([30], [-1, 1], 9),
    }
    samples_by_did = {}
    for did, (gap_minutes, value_deltas, size) in series_specs.items():
        times = START_MS + np.cumsum(rng.choices(gap_minutes, k=size)) * MINUTE_MS
        values = 500.0 + np.cumsum(rng.choices(value_deltas, k=size))
        samples_by_did[did] = list(zip(times.tolist(), values.tolist()))
    return samples_by_did


@pytest.mark.parametrize(
    "rule", [PlausibleRise(1, 180), Deadband({"s": 1}, HOUR_MS)], ids=type
)
@pytest.mark.parametrize(
    ("width", "long_series"),
    [(HOUR_MS, 10**6), (4 * HOUR_MS, 10), (HOUR_MS, 10), (25 * MINUTE_MS, 0)],
)
def test_follow_chains_matches_sequential_scan(spark, series, rule, width, long_series):
    rows = (
        {"did": did, "sensor_name": "s", "device_ts": time, "reading": value}
        for did, samples in series.items()
        for time, value in samples
    )
    order = Order("device_ts", width)
    actual_df = follow_chains(
        make_df(spark, SAMPLE, rows), SERIES_KEY, rule, order, long_series
    )
    expected = [
        (did, *result)
        for did in sorted(series)
        for result in brute_force_select_samples(series[did], rule)
    ]
    assert (
        collect_sorted_tuples(
            actual_df, "did", "device_ts", "chosen", "prior_ts", "prior_reading"
        )
        == expected
    )


steps = st.tuples(
    st.sampled_from([1, 1, 1, 2, 40]), st.sampled_from([0, 0, 0, 0, 1, -1])
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(steps, min_size=1, max_size=90), min_size=1, max_size=3))
def test_deadband_block_search_matches_linear_search(groups):
    times, values = np.concatenate([np.cumsum(group, axis=0) for group in groups]).T
    group_sizes = [len(group) for group in groups]
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    batch = pa.record_batch(
        {"sensor_name": ["s"] * len(group_ends), "device_ts": times, "reading": values}
    )

    def find_successor(i: int) -> int:
        later_indices = range(i + 1, group_ends[i])
        candidates = (
            j
            for j in later_indices
            if times[j] - times[i] >= 60 or abs(values[j] - values[i]) > 2
        )
        return next(candidates, group_ends[i])

    successors = Deadband({"s": 2}, heartbeat_ms=60).successors(batch, group_ends)
    assert successors.tolist() == [find_successor(i) for i in range(len(group_ends))]
