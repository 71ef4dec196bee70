"""Tests for the error bounds and invariants of jobs whose exact output is unspecified."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil

import pytest
from pyspark.sql.functions import col, when

from signalstate.functions.times import DAY_MS, HOUR_MS
from signalstate.operators import logs, sketches
from signalstate.operators.decode import accepted, decode
from signalstate.plans.logs import jobs
from signalstate.schemas import ARRIVAL
from signalstate.sources.dataset import read_table
from tests import brute_force
from tests.builders import make_event_log, collect_sorted_tuples


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for event in read_table(spark, data_dir, "signal_events").collect():
        key = (event.did, event.sensor_name, event.device_ts)
        keys_by_period["hour", event.row_time // HOUR_MS * HOUR_MS].append(key)
        keys_by_period["day", event.row_time // DAY_MS * DAY_MS].append(key)
        keys_by_period["all", 0].append(key)

    for row in jobs.approx_active_devices(spark, data_dir).collect():
        keys = keys_by_period.pop((row.grain, row.period_start))
        vehicles = {did for did, _, _ in keys} - {None}
        assert row.n_events == len(keys)
        assert row.approx_vehicles == pytest.approx(len(vehicles), rel=0.05)
        assert row.approx_history_keys == pytest.approx(len(set(keys)), rel=0.05)
    assert not keys_by_period


def test_sketches_distinguish_nulls_from_empty_strings(spark):
    keys = [(None, "x"), ("x", None), ("", None), (None, ""), (None, None)]
    events_df = make_event_log(
        spark, [{"did": did, "sensor_name": sensor} for did, sensor in keys]
    )
    estimates_df = sketches.estimate_activity(
        sketches.build_hourly_activity_sketches(events_df)
    )
    assert collect_sorted_tuples(estimates_df.filter("grain = 'all'")) == [
        ("all", 0, 5, 2, 5)
    ]


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    for event in read_table(spark, data_dir, "signal_events").collect():
        day = date(1970, 1, 1) + timedelta(days=event.row_time // DAY_MS)
        event_ms, received_ms = map(
            brute_force.instant, (event.event_time, event.received_time)
        )
        if received_ms is not None:
            delays[day, "ingest"].append(event.row_time - received_ms)
            if event_ms is not None:
                delays[day, "uplink"].append(received_ms - event_ms)

    for row in jobs.approx_latency_percentiles(spark, data_dir).collect():
        sorted_delays = sorted(delays.pop((row.utc_day, row.leg)))
        assert (row.n_delays, row.max_ms) == (len(sorted_delays), sorted_delays[-1])
        tolerance = 0.005 * len(sorted_delays) + 1
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_delays)
                <= max_rank + tolerance
            )
    assert not delays


def assert_top_keys(records_df, top_keys_df):
    true_counts = Counter(records_df.toArrow()["record_key"].drop_null().to_pylist())
    tolerance = ceil(true_counts.total() / 1_000)
    rows = sorted(top_keys_df.collect())
    assert [row.rank_no for row in rows] == list(
        range(1, min(10, len(true_counts)) + 1)
    )
    assert {row.total_records for row in rows} == {true_counts.total()}
    assert [row.approx_records for row in rows] == sorted(
        (r.approx_records for r in rows)
    )[::-1]
    top_counts = [true_counts.pop(row.record_key) for row in rows]
    assert all(
        abs(row.approx_records - count) <= tolerance
        for row, count in zip(rows, top_counts)
    )
    assert max(true_counts.values(), default=0) <= min(top_counts) + 2 * tolerance


def test_top_keys_are_within_error_bounds(spark, data_dir):
    records_df = read_table(spark, data_dir, "raw_log")
    assert_top_keys(records_df, jobs.approx_chatty_devices(spark, data_dir))


def test_top_keys_returns_ten_rows_when_sketches_overflow(spark):
    key = when(col("id") % 3 == 0, "flood").otherwise(col("id").cast("string"))
    records_df = spark.range(1_500_000).select(key.alias("record_key"))
    assert_top_keys(records_df, sketches.estimate_top_keys(records_df))


def test_rekeying_keeps_each_vehicle_ordered_in_one_partition(spark, data_dir):
    valid_rows = collect_sorted_tuples(
        accepted(decode(read_table(spark, data_dir, "raw_log"))), *ARRIVAL, "did"
    )
    rekeyed_rows = jobs.rekey_by_device(spark, data_dir).orderBy(*ARRIVAL).collect()
    assert [
        (row.log_offset, row.log_partition, row.did) for row in rekeyed_rows
    ] == valid_rows
    assert len({(row.new_partition, row.new_offset) for row in rekeyed_rows}) == len(
        rekeyed_rows
    )
    assert {row.new_partition for row in rekeyed_rows} <= set(range(16))

    rows_by_vehicle = defaultdict(list)
    for row in rekeyed_rows:
        rows_by_vehicle[row.did].append(row)
    assert {row.device_seq for row in rows_by_vehicle.pop(None)} == {None}
    for vehicle_rows in rows_by_vehicle.values():
        assert [row.device_seq for row in vehicle_rows] == list(
            range(1, len(vehicle_rows) + 1)
        )
        assert len({row.new_partition for row in vehicle_rows}) == 1
        assert vehicle_rows == sorted(vehicle_rows, key=lambda row: row.new_offset)


def test_rekeying_preserves_payload_and_row_time(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "raw_log")
    rekeyed_df = logs.rekey_by_device(records_df)
    actual_df = rekeyed_df.select(
        "source_partition", "source_offset", "row_time", "payload"
    )
    assert actual_df.exceptAll(records_df.drop("record_key")).isEmpty()
