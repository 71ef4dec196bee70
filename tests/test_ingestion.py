"""Tests for the ingestion pipeline through the Python API and the CLI. All records are synthetic."""

import json
import logging
import time
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from signalstate.cli import main
from signalstate.folders import Folder
from signalstate.operators.decode import decode
from signalstate.payloads import NORMALIZED_PAYLOAD
from signalstate.plans.ingestion.jobs import inspect_application
from signalstate.plans.registry import get_all_jobs, get_reference_sql
from signalstate.schemas import HISTORY, LOG_RECORD
from signalstate.signals import Signal, state_schema
from signalstate.sources.documents import HISTORY_DOCUMENT, DocumentFiles
from signalstate.sources.logs import FileLog
from signalstate.sources.stores import open_history_table, open_changelog_state_table
from signalstate.sources.tables import AppendTable
from signalstate.streaming.ingestion import Ingestion, StateRules
from signalstate.streaming.job import await_all
from signalstate.streaming.mirrors import mirroring
from signalstate.streaming.writers import HistoryWriter, StateSink
from tests.builders import (
    START_MS,
    make_df,
    make_history,
    make_json_log,
    with_log_positions,
    format_timestamp,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tests.streams import CRASH_MESSAGE, crash_after


def event(did: str, sensor: str, value: int, timestamp: int = 1) -> str:
    fields = {"did": did, "name": sensor, "int_value": value, "timestamp": timestamp}
    return json.dumps({**fields, "eventTime": format_timestamp(START_MS + timestamp)})


@pytest.fixture
def source(spark, folder) -> AppendTable:
    log = AppendTable(folder / "raw", LOG_RECORD)
    log.append(
        make_json_log(spark, [event("a", "speed", 10), "ready", event("b", "soc", 80)])
    )
    return log


@pytest.fixture
def ingestion(folder) -> Ingestion:
    return Ingestion(folder / "stores")


def collect_states(ingestion: Ingestion) -> list[tuple]:
    return collect_sorted_tuples(ingestion.state(), "did", "soc", "speed")


def test_missing_source_raises_error(folder, ingestion):
    with pytest.raises(FileNotFoundError):
        ingestion.run(FileLog(folder / "nowhere"))
    assert not ingestion.folder.exists()


def test_history_write_failure_does_not_block_state_or_lose_events(
    spark, source, ingestion
):
    with patch.object(HistoryWriter, "write", side_effect=RuntimeError(CRASH_MESSAGE)):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            ingestion.run(source)
    assert collect_states(ingestion) == [("a", None, 10), ("b", 80, None)]
    assert ingestion.history().isEmpty()

    source.append(
        make_json_log(
            spark, [event("a", "soc", 50), event("a", "speed", 20)], first_offset=3
        )
    )
    ingestion.run(source)
    assert collect_states(ingestion) == [("a", 50, 20), ("b", 80, None)]
    history_rows = collect_sorted_tuples(ingestion.history(), "did", "int_value")
    assert history_rows == [("a", "20"), ("a", "50"), ("b", "80")]
    assert collect_sorted_tuples(ingestion.rejects(), "log_offset", "reason") == [
        (1, "not_object")
    ]


def test_replace_swaps_both_stores_only_on_success(spark, source, ingestion):
    old_state_df = make_df(spark, state_schema(), [{"did": "old", "soc": 1}])
    ingestion.adopt(make_history(spark, [("old", "soc", 0, 1)]), old_state_df)
    with crash_after(StateSink, "write"):
        ingestion.run(source, replace=True)
    assert collect_states(ingestion) == [("old", 1, None)]
    assert collect_sorted_tuples(ingestion.history(), "did") == [("old",)]

    ingestion.run(source, replace=True)
    assert collect_states(ingestion) == [("a", None, 10), ("b", 80, None)]
    assert collect_sorted_tuples(ingestion.history(), "did") == [("a",), ("b",)]
    with pytest.raises(FileExistsError):
        ingestion.adopt(ingestion.history(), old_state_df)


def test_state_rules_persist_across_restarts(spark, source, ingestion):
    ingestion.run(source, StateRules([Signal("tyre_pressure", "kpa", "int_value")]))
    with pytest.raises(ValueError, match="other rules"):
        ingestion.run(source, StateRules())

    source.append(
        make_json_log(spark, [event("a", "tyre_pressure", 230)], first_offset=3)
    )
    restarted = Ingestion(ingestion.folder)
    restarted.run(source)
    restarted.current().state.compact()
    assert collect_sorted_tuples(restarted.state(), "did", "kpa") == [
        ("a", 230),
        ("b", None),
    ]


def test_streaming_run_ingests_new_records_until_a_stage_fails(
    spark, source, ingestion
):
    queries = ingestion.run(source, interval="500 milliseconds")
    source.append(make_json_log(spark, [event("a", "speed", 30)], first_offset=3))
    deadline = time.monotonic() + 120
    while ("a", None, 30) not in collect_states(
        ingestion
    ) and time.monotonic() < deadline:
        time.sleep(1)
    states_before_crash = collect_states(ingestion)

    with crash_after(HistoryWriter, "write"):
        source.append(make_json_log(spark, [event("c", "speed", 1)], first_offset=4))
        await_all(queries)
    assert states_before_crash == [("a", None, 30), ("b", 80, None)]
    assert spark.streams.active == []


def test_mirrors_replicate_every_output(folder, source, ingestion):
    ingestion.run(source)
    event_log, state_log = (
        AppendTable(folder / name, LOG_RECORD) for name in ("events", "changes")
    )
    history = open_history_table(folder / "history")
    state = open_changelog_state_table(folder / "state")
    targets = {
        "normalized_log": event_log,
        "state_log": state_log,
        "history": history,
        "state": state,
    }
    for mirror in ingestion.mirrors(**targets) * 2:
        mirror.catch_up()

    published_df = decode(event_log.read(), NORMALIZED_PAYLOAD)
    for log in (event_log, state_log):
        assert collect_sorted_tuples(log.read(), "record_key") == [("a",), ("b",)]
    for replica_df in (published_df, history.read()):
        assert_same_rows(replica_df.select(HISTORY.fieldNames()), ingestion.history())
    assert_same_rows(
        state.read().select(state_schema().fieldNames()), ingestion.state()
    )


def test_mirrors_are_independent_of_batch_boundaries(spark, folder, ingestion):
    raw_log = AppendTable(folder / "raw", LOG_RECORD)
    for offset, speed in ((7, 99), (3, 10), (5, 50)):
        raw_log.append(
            make_json_log(spark, [event("a", "speed", speed)], offset).coalesce(1)
        )
    documents = DocumentFiles(HISTORY_DOCUMENT, folder / "documents")
    sent_batches = []
    topic = Mock(
        append=lambda df, tag: sent_batches.append(
            collect_sorted_tuples(df, "log_offset")
        )
    )
    with (
        patch("signalstate.sources.tables.BACKLOG_BATCH_BYTES", 1),
        patch("signalstate.streaming.mirrors.FORWARDED_RECORDS", 1),
    ):
        for _ in range(2):
            ingestion.run(raw_log)
            for mirror in ingestion.mirrors(normalized_log=topic, history=documents):
                mirror.catch_up()
            assert collect_sorted_tuples(documents.read(), "int_value") == [("99",)]
            raw_log.append(
                make_json_log(spark, [event("a", "speed", 1)], first_offset=1).coalesce(
                    1
                )
            )
    assert sent_batches == [[(3,)], [(5,)], [(7,)], [(1,)]]


def test_mirror_propagates_target_failure(spark, ingestion):
    ingestion.adopt(None, make_df(spark, state_schema(), [{"did": "old"}]))
    failing_target = Mock(upsert=Mock(side_effect=OSError(CRASH_MESSAGE)))
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        with mirroring(
            ingestion.mirrors(state=failing_target), "100 milliseconds"
        ) as drain:
            drain()


def test_signal_update_preserves_other_bootstrapped_signals(spark, source, ingestion):
    initial_state = {"did": "a", "odo": 100.0, "soc": 80, "speed": 0, "ignition": 1}
    ingestion.adopt(None, make_df(spark, state_schema(), [initial_state]))
    for offset, speed in ((3, 10), (4, 20)):
        restarted = Ingestion(ingestion.folder)
        restarted.run(source)
        assert collect_sorted_tuples(restarted.state(), *initial_state)[0] == (
            "a",
            100.0,
            80,
            speed,
            1,
        )
        source.append(make_json_log(spark, [event("a", "speed", 20)], offset))

    current = ingestion.current()
    partitions = collect_sorted_tuples(
        current.changelog.read().filter("record_key = 'a'"), "log_partition"
    )
    assert len(partitions) == 3 and len(set(partitions)) == 1
    assert current.normalizer.quarantine.version() == 1
    assert current.state_sink.quarantine.version() == 0


def test_inspect_application_matches_reference_sql(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "signalstate"):
        summary_df = inspect_application(spark, odd_dir)
    expected = run_sql(get_reference_sql(inspect_application, "entries"), odd_dir)
    assert_same_rows(summary_df.drop("stored_records"), expected)
    assert summary_df.filter("stored_records < n_entries").isEmpty()
    assert [
        message.count("Row(") for message in caplog.messages if "records of" in message
    ][:2] == [10, 10]


def test_cli_reruns_snapshot_for_single_day(spark, odd_dir, tmp_path):
    main(["snapshot", odd_dir, str(tmp_path)])
    main(["snapshot", odd_dir, str(tmp_path), "--day", "2026-03-09"])
    assert [path.parent.name for path in tmp_path.glob("*/revision=*2")] == [
        "utc_day=2026-03-09"
    ]
    assert len(list(tmp_path.glob("*/revision=*1"))) > 1


def test_cli_passes_options_to_kafka_source(spark, tmp_path):
    with patch.object(Ingestion, "run", return_value=[]) as mock_run:
        source_args = ["--kafka", "broker:9092", "--source", "raw"]
        main(
            [
                "ingest",
                str(tmp_path),
                *source_args,
                "--kafka-option",
                "maxOffsetsPerTrigger",
                "5",
            ]
        )
    assert mock_run.call_args.args[0].options == {"maxOffsetsPerTrigger": "5"}


def test_cli_ingests_json_lines_and_runs_lookups(spark, tmp_path, capsys):
    payloads = [
        event("a", "speed", 25, 9),
        event("a", "speed", 65, 2),
        event("b", "soc", 77),
    ]
    payloads.append("ready")
    lines = map(
        json.dumps, with_log_positions({"payload": payload} for payload in payloads)
    )
    log_path = tmp_path / "log.json"
    stores_dir = str(tmp_path / "stores")
    log_path.write_text("\n".join(lines))

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    run_cli(
        "ingest",
        stores_dir,
        "--source",
        str(log_path),
        "--format",
        "json",
        "--latest-by",
        "event-time",
    )
    assert all(
        Path(line).is_dir() for line in run_cli("compact", stores_dir).splitlines()
    )
    assert "state,fedbychangelog" in run_cli("describe", stores_dir)
    assert (
        run_cli("log", stores_dir, "normalized", "head", "--rows", "2").count('{"did"')
        == 2
    )
    assert "top_key_records" in run_cli("log", stores_dir, "changelog", "profile")
    assert '"soc":77' in run_cli("log", stores_dir, "changelog", "peek")
    state_table = Ingestion(Folder(spark, stores_dir)).current().state
    state_table.replace(state_table.read().limit(0))
    run_cli("restore", stores_dir)
    state_output = run_cli("state", stores_dir, "--did", "a")
    assert "|25|" in state_output and "|77|" not in state_output
    history_output = run_cli(
        "history", stores_dir, "--did", "a", "--sensor", "speed", "--between", "0", "5"
    )
    assert "|65|" in history_output and "|25|" not in history_output
    assert "|ready|not_object|" in run_cli("rejects", stores_dir)
    with pytest.raises(SystemExit, match="no stores"):
        main(["state", str(tmp_path / "nowhere")])


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_all_jobs()
    )
    main(["run", "state_lookup", odd_dir, "--save", str(tmp_path / "answers")])
    assert spark.read.parquet(str(tmp_path / "answers")).count() == 150


def test_cli_run_with_save_cleans_up_intermediate_tables(spark, odd_dir, tmp_path):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    names_before = checkpoint_dir.names()
    main(["run", "history_overwrite_audit", odd_dir, "--save", str(tmp_path / "audit")])
    assert (
        checkpoint_dir.names() == names_before
        and not spark.read.parquet(str(tmp_path / "audit")).isEmpty()
    )
