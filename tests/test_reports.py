"""Tests for reports, covering hand-computed cases and side outputs. All records are synthetic."""

from unittest.mock import patch

from pyspark.sql import functions as F

from signalstate.operators import audits, catalog, lookups
from signalstate.plans.quality.jobs import signal_quality_report
from signalstate.schemas import CATALOG_ENTRY, HISTORY
from tests.builders import (
    START_MS,
    make_event_log,
    make_df,
    make_history,
    reading,
    collect_sorted_tuples,
)


def test_freeze_frames_use_readings_as_of_fault_time(spark):
    samples = [
        ("a", "soc", 0, 80),
        ("a", "soc", 10, 79),
        ("a", "speed", 11, 5),
        ("b", "soc", 0, 1),
    ]
    faults = [
        {
            "did": "a",
            "sensor_name": "fault_code",
            "device_ts": START_MS + ms,
            "string_value": code,
        }
        for ms, code in ((-1, "early"), (10, "tied"), (20, ""))
    ]
    history_df = make_history(spark, samples).union(make_df(spark, HISTORY, faults))
    actual = collect_sorted_tuples(
        lookups.freeze_frames(history_df), "fault", "soc", "speed", "newest_ts"
    )
    assert actual == [("early", None, None, None), ("tied", 79, None, START_MS + 10)]


def test_id_variants_map_to_most_frequent_spelling(spark):
    ids = ["981", "981", "981", "0981", " 981", " 981", "van", "VAN", "982", None]
    variants_df = audits.find_id_variants(
        make_event_log(spark, [{"did": did} for did in ids])
    )
    assert collect_sorted_tuples(variants_df) == [
        (" 981", 2, "981", 3),
        ("0981", 1, "981", 3),
        ("van", 1, "VAN", 1),
    ]


def test_quality_report_counts_match_quarantined_events(spark, folder, odd_dir):
    with patch("signalstate.plans.quality.jobs.work_folder", return_value=folder):
        report_df = signal_quality_report(spark, odd_dir)
    invalid_counts_df = (
        report_df.filter("verdict != 'ok'").groupBy("verdict").agg(F.sum("n_events"))
    )
    quarantine_df = spark.read.parquet((folder / "quarantine").path)
    assert (
        collect_sorted_tuples(quarantine_df.groupBy("verdict").count())
        == collect_sorted_tuples(invalid_counts_df)
        != []
    )


def test_catalog_supports_thousands_of_signals(spark, folder):
    catalog_rows = (
        {"sensor_name": f"s{n}", "state_column": f"c{n}"} for n in range(2_500)
    )
    catalog_df = make_df(
        spark,
        CATALOG_ENTRY,
        ({**row, "value_slot": "int_value"} for row in catalog_rows),
    )
    events_df = make_event_log(spark, [reading("a", "s0", 1), reading("a", "s2499", 2)])
    latest_df = catalog.latest_catalog_values(events_df, catalog_df)
    wide_df = (folder / "state").store(
        catalog.pivot_signals(latest_df, catalog.catalog_signals(catalog_df))
    )
    assert len(wide_df.columns) == 2_501
    assert collect_sorted_tuples(wide_df, "c0", "c1", "c2499") == [(1, None, 2)]
