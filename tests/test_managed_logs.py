"""Tests for log compaction and retention. All records are synthetic."""

import os
import time
from pathlib import Path
from unittest.mock import patch

import pytest

from signalstate.folders import Folder, scratch
from signalstate.schemas import LOG_RECORD
from signalstate.sources.managed_logs import Changelog, RetainedLog
from signalstate.sources.stores import open_changelog_state_table
from signalstate.sources.tables import AppendTable
from signalstate.streaming.writers import StateSink
from tests.builders import make_df, with_log_positions, collect_sorted_tuples


def make_state_records(spark, first_offset: int, **soc_by_did: int):
    rows = (
        {"record_key": did, "payload": f'{{"did":"{did}","soc":{soc}}}'}
        for did, soc in soc_by_did.items()
    )
    return make_df(spark, LOG_RECORD, with_log_positions(rows, first_offset)).coalesce(
        1
    )


def records(spark, *rows: tuple[int, int, int]):
    return make_df(
        spark, LOG_RECORD, (dict(zip(LOG_RECORD.fieldNames(), row)) for row in rows)
    )


def test_reader_resumes_after_compaction_and_file_cleanup(spark, folder):
    log = Changelog(folder / "log")
    state = open_changelog_state_table(folder / "state")
    reader = StateSink(folder / "reader", state)
    log.append(make_state_records(spark, 0, a=1, b=1))
    reader.catch_up(log.stream())
    log.append(make_state_records(spark, 2, a=2, c=2))
    with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(OSError):
        log.compact()
    assert log.read().count() == 4

    log.compact()
    log.release(grace_seconds=3_600)
    assert len(log.superseded()) == 2
    log.release()
    assert len(log.folder.names()) == 1 and log.read().count() == 3
    log.append(make_state_records(spark, 4, b=3))
    reader.catch_up(log.stream())
    assert collect_sorted_tuples(state.read(), "did", "soc") == [
        ("a", 2),
        ("b", 3),
        ("c", 2),
    ]
    assert collect_sorted_tuples(log.written(after=1), "log_offset") == [
        (2,),
        (3,),
        (4,),
    ]


def test_changelog_auto_compacts_and_preserves_concurrent_writes(spark, folder):
    log = Changelog(folder, merge_after=3)
    for offset in range(3):
        log.append(make_state_records(spark, offset, a=offset))
    assert collect_sorted_tuples(log.read(), "log_offset") == [(2,)]

    original_rewrite = Changelog._rewrite

    def rewrite_with_concurrent_append(*args) -> None:
        log.append(make_state_records(spark, 3, b=3))
        original_rewrite(*args)

    with patch.object(Changelog, "_rewrite", rewrite_with_concurrent_append):
        log.compact()
    assert collect_sorted_tuples(log.newest(), "record_key") == [("a",), ("b",)]


def test_expire_removes_only_partition_prefixes_without_duplicate_reads(spark, folder):
    log = RetainedLog(folder, LOG_RECORD)
    log.append(records(spark, (0, 1, 10), (0, 2, 50), (0, 3, 20), (1, 8, 10)))
    log.append(records(spark, (0, 5, 70)))
    with patch.object(RetainedLog, "_rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        log.expire(50)
    assert log.read().count() == 5

    assert collect_sorted_tuples(log.expire(50)) == [
        (0, 1, 3, 1, 2, 20),
        (1, 1, 0, 0, 9, None),
    ]
    assert collect_sorted_tuples(log.expire(50), "removed_records") == [(0,)]
    assert collect_sorted_tuples(log.written(after=1), "log_offset") == [(5,)]
    log.expire(60)
    log.release()
    assert collect_sorted_tuples(log.start_offsets()) == [(0, 5), (1, 9)]
    assert collect_sorted_tuples(
        AppendTable(folder, LOG_RECORD).read(), "log_offset"
    ) == [(5,)]


def test_cleanup_removes_only_folders_written_by_current_process(spark, folder):
    (folder / "theirs").create()
    (folder / "theirs").discard()
    assert folder.names() == ["theirs"]
    with scratch(spark, "test") as materialize:
        (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Folder(spark, file_path).exists()
    assert not Folder(spark, file_path).exists()


@pytest.mark.parametrize(
    "log_type", [Changelog, lambda folder: AppendTable(folder, LOG_RECORD)]
)
def test_restored_file_is_read_regardless_of_modification_time(spark, folder, log_type):
    log = log_type(folder / "log")
    state = open_changelog_state_table(folder / "state")
    reader = StateSink(folder / "reader", state)
    log.append(make_state_records(spark, 0, a=1))
    reader.catch_up(log.stream())
    log.append(make_state_records(spark, 1, b=2), "restored")
    for file_path in Path(log.folder.path).glob("*restored/*.parquet"):
        os.utime(file_path, (time.time() - 8 * 86_400,) * 2)
    reader.catch_up(log.stream())
    assert collect_sorted_tuples(state.read(), "did") == [("a",), ("b",)]
