"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from signalstate.functions.times import HOUR_MS
from signalstate.operators import (
    audits,
    battery,
    chains,
    driving,
    history,
    logs,
    lookups,
    state,
    timeseries,
)
from signalstate.operators.cleaning import VEHICLE_DEADBAND
from signalstate.operators.decode import accepted, decode
from signalstate.operators.joins import join_per_key
from signalstate.operators.sequences import (
    BY_ARRIVAL,
    BY_DEVICE_TIME,
    previous,
    with_running_aggregates,
)
from signalstate.plans.history.jobs import history_clustered_lookup, state_as_of
from signalstate.schemas import HISTORY, LOOKUP_REQUEST, SERIES_KEY
from signalstate.sources.dataset import read_table
from signalstate.sources.stores import with_null_log_position, open_history_table
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import assert_same_rows

ORDERED_OPERATORS = [
    (state.state_changelog, ["signal_events"]),
    (audits.late_events, ["signal_events"]),
    (audits.contradictions, ["signal_events"]),
    (logs.offset_gaps, ["raw_log"]),
    (timeseries.value_intervals, ["history_store"]),
    (driving.trips, ["history_store"]),
    (driving.daily_distance, ["history_store"]),
    (driving.harsh_speed_changes, ["history_store"]),
    (driving.daily_utilization, ["history_store"]),
    (driving.fleet_concurrency, ["history_store"]),
    (battery.charging_sessions, ["history_store"]),
    (battery.parked_drain, ["history_store"]),
    (lookups.states_as_of, ["lookup_requests", "history_store"]),
    (lookups.range_summaries, ["lookup_requests", "history_store"]),
]


@pytest.fixture(autouse=True)
def as_if_large(spark) -> Iterator[None]:
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_latest_state_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, odd_dir
):
    plan = get_query_plan(
        state.latest_state(accepted(decode(read_table(spark, odd_dir, "raw_log"))))
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "partial_max_by" in plan.split("Exchange")[1]
    assert not re.search(r"Filter .*from_json|Python", plan)


def test_deduplication_and_range_partitioning_share_one_shuffle(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "signal_events")
    with patch.object(
        history, "_repeated_keys", wraps=history._repeated_keys
    ) as repeated_keys_spy:
        plan = get_query_plan(history.deduplicate(events_df))
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
    assert repeated_keys_spy.call_args.args[0].count() < events_df.count() / 100


@pytest.mark.parametrize(("operator", "tables"), ORDERED_OPERATORS)
def test_windows_are_partitioned_by_slice_or_hour(spark, odd_dir, operator, tables):
    plan = get_query_plan(
        operator(*(read_table(spark, odd_dir, name) for name in tables))
    )
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs
    assert all(re.search("_slice|hour_start", spec) for spec in window_specs)
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


def test_skewed_key_is_distributed_evenly_across_partitions(spark):
    row_id = col("id")
    did = when(row_id % 3 == 0, -1).otherwise(row_id % 500)
    skewed_df = spark.range(120_000).select(
        did.alias("did"), (row_id * 5_000).alias("device_ts")
    )
    result_df = with_running_aggregates(
        skewed_df, ["did"], BY_DEVICE_TIME, before=previous("device_ts")
    )
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count("before").alias("rows")
    )
    assert partition_counts_df.select(F.max("rows")).first()[0] < 1.25 * 120_000 / 8


def test_reports_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(
        driving.daily_distance(read_table(spark, odd_dir, "history_store"))
    )
    assert "EqualTo(sensor_name,odometer)" in plan
    assert not re.search("string_value|int_value|event_time", plan)


def test_summary_is_broadcast_only_within_size_limit(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "signal_events")
    summary_df = read_table(spark, odd_dir, "state_store")
    assert "Broadcast" in get_query_plan(
        join_per_key(events_df, summary_df, ["did"], BY_ARRIVAL)
    )
    shuffle_plan = get_query_plan(
        join_per_key(
            events_df, summary_df, ["did"], BY_ARRIVAL, max_broadcast_bytes=100
        )
    )
    assert "Broadcast" not in shuffle_plan


def test_lookup_filters_are_pushed_down_and_compacted_reads_avoid_shuffle(
    spark, folder, odd_dir
):
    table = open_history_table(folder)
    table.upsert(with_null_log_position(read_table(spark, odd_dir, "history_store")))
    assert "EqualTo(did,busy)" in get_query_plan(table.read().filter("did = 'busy'"))
    table.compact()
    assert "Exchange" not in get_query_plan(table.read())


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute the query and sum the given metric across its history file scans."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            is_history = "device_ts" in node.requiredSchema().toString()
            return node.metrics().apply(metric).value() * is_history
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def mixed_history(spark) -> DataFrame:
    """Return a time-ordered history of 1,000 vehicles with 200 rows each."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in HISTORY}
    key_columns = {"did": (col("id") % 1_000).cast("string"), "device_ts": col("id")}
    df = spark.range(200_000, numPartitions=2)
    return df.withColumns(
        {**null_columns, **key_columns, "sensor_name": lit("soc")}
    ).drop("id")


def test_single_vehicle_lookup_prunes_most_files(spark, tmp_path, mixed_history):
    request = {"request_id": 1, "did": "417", "sensor_name": "soc"}
    mixed_history.write.parquet(str(tmp_path / "history_store.parquet"))
    make_df(spark, LOOKUP_REQUEST, [request]).write.parquet(
        str(tmp_path / "lookup_requests.parquet")
    )
    result_df = history_clustered_lookup(spark, str(tmp_path))
    history_files = [
        path for path in result_df.inputFiles() if "lookup_requests" not in path
    ]
    assert 0 < sum_scan_metric(result_df, "numFiles") < len(history_files) / 6
    assert sum_scan_metric(result_df, "numOutputRows") < 200_000 / 20
    assert result_df.first().n_rows == 200

    plan = get_query_plan(state_as_of(spark, str(tmp_path)))
    pushed_filters = re.findall(r"PushedFilters: (.*device_ts.*)", plan)
    assert pushed_filters and all(
        "EqualTo(did,417)" in scan_filters for scan_filters in pushed_filters
    )


def test_uncompacted_table_is_scanned_once_and_supports_data_skipping_by_key(
    folder, mixed_history
):
    table = open_history_table(folder)
    table.replace(with_null_log_position(mixed_history.filter("device_ts < 100000")))
    table.upsert(with_null_log_position(mixed_history.filter("device_ts >= 100000")))
    plan = get_query_plan(table.read())
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert (
        200
        <= sum_scan_metric(table.read().filter("did = '417'"), "numOutputRows")
        < 200_000 / 10
    )


def test_lookup_results_match_with_and_without_key_pushdown(
    spark, odd_dir, monkeypatch
):
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("lookup_requests", "history_store")
    ]
    pushdown_df = lookups.range_summaries(*tables)
    monkeypatch.setattr("signalstate.operators.keyed.MAX_PUSHED_VALUES", 1)
    no_pushdown_df = lookups.range_summaries(*tables)
    assert "In(did" in get_query_plan(pushdown_df) and "In(did" not in get_query_plan(
        no_pushdown_df
    )
    assert_same_rows(no_pushdown_df, pushdown_df)


def test_long_constant_series_is_grouped_only_by_slice(spark):
    constant_df = spark.range(800_000).select(
        lit("a").alias("did"),
        lit("soc").alias("sensor_name"),
        (col("id") * 125).alias("device_ts"),
        lit(50.0).alias("reading"),
    )
    with patch.object(chains, "_arranged", wraps=chains._arranged) as arranged_spy:
        flagged_df = chains.follow_chains(constant_df, SERIES_KEY, VEHICLE_DEADBAND)
    assert collect_sorted_tuples(flagged_df.filter("chosen"), "device_ts") == [
        (ts,) for ts in range(0, 10**8, HOUR_MS)
    ]
    for (df, group_columns), _ in arranged_spy.call_args_list:
        max_group_size = (
            df.groupBy(group_columns).count().select(F.max("count")).first()[0]
        )
        assert max_group_size <= (chains.CHAIN_ORDER.width + HOUR_MS) / 125
