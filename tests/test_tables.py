"""Tests for tables backed by plain Parquet files."""

import os
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from signalstate.folders import Folder, work_folder
from signalstate.operators.timeseries import compute_end_of_day_states
from signalstate.schemas import BIGINT, STRING, schema
from signalstate.sources.dataset import read_table
from signalstate.sources.tables import AppendTable, DailyTable, KeyedTable
from signalstate.streaming.job import BatchContext
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import assert_same_rows

ROW = schema(key=STRING, rank=BIGINT, value=STRING)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return make_df(
            spark, ROW, (dict(zip(ROW.fieldNames(), row)) for row in values)
        ).coalesce(1)

    return build_df


def get_parquet_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*.parquet")
    }


def test_unwritten_tables_are_empty(folder):
    missing_folder = folder / "missing"
    keyed_table = KeyedTable(missing_folder, ROW, ["key"])
    for table in (
        AppendTable(missing_folder, ROW),
        keyed_table,
        DailyTable(missing_folder, ROW),
    ):
        assert table.read().schema == ROW
        assert table.read().isEmpty()


def test_append_is_idempotent_per_tag(folder, rows):
    table = AppendTable(folder, ROW)
    for tag, value in (("one", "x"), ("one", "y"), ("two", "z")):
        table.append(rows(("a", 1, value)), tag)
    assert collect_sorted_tuples(table.read(), "value") == [("x",), ("z",)]


def test_versions_track_batch_ids_when_earlier_batches_are_missing(folder, rows):
    table = AppendTable(folder, ROW)
    for batch_id in (7, 9):
        table.append(
            rows(("a", batch_id, "x")), BatchContext("stream", "run", batch_id).tag
        )
    assert table.version() == 10
    assert collect_sorted_tuples(table.written(after=8, upto=10), "rank") == [(9,)]


def test_order_columns_take_precedence_over_write_order(folder, rows):
    table = KeyedTable(folder, ROW, ["key"], ["rank"])
    ranks = {"a": 5, None: None, "c": 1, "d": 1}
    table.replace(rows(*((key, rank, "stored") for key, rank in ranks.items())))
    table.upsert(
        rows(("a", 4, "older"), (None, 0, None), ("b", 1, "new"), ("c", 1, "tie"))
    )
    assert collect_sorted_tuples(
        table.outcomes(since=1), "key", "value", "outcome"
    ) == [
        (None, None, "replaced"),
        ("a", "stored", "replaced"),
        ("b", "new", "inserted"),
        ("c", "tie", "replaced"),
        ("d", "stored", "kept"),
    ]
    assert collect_sorted_tuples(
        table.lookup(rows((None,), ("b",), ("b",), ("x",)).select("key")), "key"
    ) == [
        (None,),
        ("b",),
    ]


def test_upserts_deletes_and_compaction_match_dict_model(folder, rows):
    rng, expected_by_key = random.Random(2), {}
    table = KeyedTable(folder, ROW, ["key"], merge_after=3)
    table.replace(rows(("gone", 0, "seed")))
    table.revise(table.read(), rows())
    for step in range(10):
        if step % 3 == 2:
            deleted_row = expected_by_key.pop(rng.choice(sorted(expected_by_key)))
            table.revise(rows(deleted_row), rows(), f"step{step}")
        else:
            batch = {key: (key, step, "v") for key in rng.sample("abcdef", 3)}
            expected_by_key.update(batch)
            table.upsert(rows(*batch.values()), f"step{step}")
        table.upsert(rows(("repeat", step, "v")), f"step{step}")
        assert collect_sorted_tuples(table.read()) == sorted(expected_by_key.values())

    assert len(folder.names()) - len(table.superseded()) == 4
    mtimes_before = get_parquet_mtimes(folder)
    table.compact()
    table.compact()
    assert collect_sorted_tuples(table.read()) == sorted(expected_by_key.values())
    assert len(folder.names()) - len(table.superseded()) == 1
    assert mtimes_before.items() <= get_parquet_mtimes(folder).items()


def test_failed_write_leaves_table_unchanged(spark, folder, rows):
    table = KeyedTable(folder, ROW, ["key"])
    table.replace(rows(("0", 0, "stored")))
    failing_expr = when(col("id") == 3, raise_error("made up for the test")).otherwise(
        "new"
    )
    failing_df = (
        spark.range(0, 4, 1, 4)
        .select("id", lit(1), failing_expr)
        .toDF(*ROW.fieldNames())
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="made up for the test"):
            write(failing_df)
        assert collect_sorted_tuples(table.read()) == [("0", 0, "stored")]
    table.upsert(rows(("0", 1, "new")))
    assert collect_sorted_tuples(table.read()) == [("0", 1, "new")]


def test_listing_returns_visible_names_for_any_path_format(folder):
    parent = folder / "fleet a,b {1}" / "Prüf 100%"
    assert parent.names() == []
    for name in ("b", "a,c", "day=2026-03-07", "_draft", ".hidden"):
        (parent / name).create()
    for path in (parent.path, f"file://{parent.path}/", os.path.relpath(parent.path)):
        assert Folder(folder.spark, path).names() == ["a,c", "b", "day=2026-03-07"]
    assert (parent / "b").names() == []


def test_published_folder_is_never_overwritten(folder, rows):
    folder.publish("part", rows(("a", 1, "first")))
    with pytest.raises(FileExistsError):
        folder.publish("part", rows(("a", 1, "second")))
    assert collect_sorted_tuples(AppendTable(folder, ROW).read(), "value") == [
        ("first",)
    ]


def test_rerunning_day_overwrites_only_its_partition(spark, folder, odd_dir):
    history_df = read_table(spark, odd_dir, "history_store")
    day = date(2026, 3, 9)
    original_df = compute_end_of_day_states(history_df)
    table = DailyTable(folder, original_df.schema)
    table.write(original_df)

    corrected_df = history_df.filter(col("did") != "busy")
    table.write(compute_end_of_day_states(corrected_df, days=[day]))
    is_rerun = col("utc_day") == day
    expected_df = original_df.filter(~is_rerun).union(
        compute_end_of_day_states(corrected_df).filter(is_rerun)
    )
    assert_same_rows(table.read(), expected_df)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (work_folder(spark, "job").path for _ in range(2))
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first_path != second_path


def test_work_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(mock_spark, "job")
