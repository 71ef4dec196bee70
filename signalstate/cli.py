"""Ingest vehicle signals, look into the stores, and run reports."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalstate.folders import Folder, temporary_tables
from signalstate.functions.ranking import Recency
from signalstate.operators.catalog import catalog_signals
from signalstate.payloads import build_state_payload_format
from signalstate.plans.registry import get_all_jobs
from signalstate.plans.series.jobs import daily_state_snapshots
from signalstate.schemas import CATALOG_ENTRY, HISTORY_KEY, POSITION_COLUMNS
from signalstate.session import build_session
from signalstate.sources.documents import (
    HISTORY_DOCUMENT,
    DocumentCollection,
    DocumentShape,
)
from signalstate.sources.logs import FileLog, KafkaLog
from signalstate.streaming.ingestion import Ingestion
from signalstate.streaming.inspection import LOG_NAMES, GenerationInspector
from signalstate.streaming.job import await_all


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("signalstate").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"signalstate: {error}") from error


def ingest(options: Namespace) -> None:
    """Turn a raw log into an event history and a latest state."""
    if options.kafka:
        source = KafkaLog(
            _get_spark(), options.kafka, options.source, dict(options.kafka_option)
        )
    else:
        source = FileLog(
            Folder(_get_spark(), options.source), file_format=options.format
        )
    ingestion = _create_ingestion(options)
    rules = ingestion.rules()
    if options.catalog:
        catalog = _get_spark().read.schema(CATALOG_ENTRY).parquet(options.catalog)
        rules = replace(rules, signals=catalog_signals(catalog))
    if options.latest_by:
        rules = replace(rules, recency=Recency(options.latest_by))
    await_all(
        ingestion.run(source, rules, replace=options.replace, interval=options.follow)
    )


def mirror(options: Namespace) -> None:
    """Copy the outputs of ingestion to Kafka topics and MongoDB collections."""
    ingestion = _create_ingestion(options)
    targets = {}
    if options.topics:
        servers, normalized_topic, state_topic = options.topics
        settings = dict(options.kafka_option)
        targets["normalized_log"] = KafkaLog(
            _get_spark(), servers, normalized_topic, settings
        )
        targets["state_log"] = KafkaLog(_get_spark(), servers, state_topic, settings)
    if options.collections:
        uri, database, *collections = options.collections
        shapes = {
            "history": HISTORY_DOCUMENT,
            "state": DocumentShape(
                build_state_payload_format(ingestion.rules().signals), ["did"]
            ),
        }
        for (store, shape), collection in zip(shapes.items(), collections, strict=True):
            place = {
                "connection.uri": uri,
                "database": database,
                "collection": collection,
            }
            targets[store] = DocumentCollection(shape, place)
    if not targets:
        raise ValueError("mirror needs --topics, --collections or both")
    mirrors = ingestion.mirrors(**targets)
    if options.follow:
        await_all(copy.start(options.follow) for copy in mirrors)
    else:
        for copy in mirrors:
            copy.catch_up()


def state(options: Namespace) -> None:
    """Show the latest state."""
    _show(
        _filter_by_values(_create_ingestion(options).state(), did=options.did).orderBy(
            "did"
        ),
        options,
    )


def history(options: Namespace) -> None:
    """Show the event history."""
    rows = _filter_by_values(
        _create_ingestion(options).history(),
        did=options.did,
        sensor_name=options.sensor,
    )
    if options.between:
        rows = rows.filter(col("device_ts").between(*options.between))
    _show(rows.orderBy(*HISTORY_KEY), options)


def rejects(options: Namespace) -> None:
    """Show the raw records that could not be decoded."""
    _show(_create_ingestion(options).rejects().orderBy(*POSITION_COLUMNS), options)


def describe(options: Namespace) -> None:
    """Show what feeds each output of ingestion, its columns and how much it holds."""
    inspector = GenerationInspector(_create_ingestion(options).current())
    for name, (source, columns) in inspector.describe().items():
        print(f"{name}, fed by {source}: {columns.simpleString()}")
    inspector.census().show(truncate=False)


def log(options: Namespace) -> None:
    """Show the first records, the partitions or live records of one of ingestion's own logs."""
    inspector = GenerationInspector(_create_ingestion(options).current())
    views = {
        "head": lambda: inspector.head(options.name, options.rows),
        "profile": lambda: inspector.profile(options.name),
        "peek": lambda: inspector.peek(options.name, options.rows, options.follow),
    }
    _show(views[options.view](), options)


def compact(options: Namespace) -> None:
    """Compact both stores and the changelog, and list the folders that are no longer needed."""
    for path in _create_ingestion(options).compact():
        print(path)


def restore(options: Namespace) -> None:
    """Rebuild a lost or damaged state from the changelog. Stop ingestion first."""
    current = _create_ingestion(options).current()
    current.state_publisher.restore(current.state)


def snapshot(options: Namespace) -> None:
    """Write the end-of-day states of a dataset's history to daily folders, all days or some."""
    daily_state_snapshots(_get_spark(), options.dataset, options.target, options.day)


def jobs(_: Namespace) -> None:
    """List the jobs that can be run on a dataset."""
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name:30}{job.__doc__}")


def run(options: Namespace) -> None:
    """Run a job on a dataset."""
    job = get_all_jobs()[options.job]
    if options.save:
        with temporary_tables():
            job(_get_spark(), options.dataset).write.parquet(options.save)
    else:
        _show(job(_get_spark(), options.dataset), options)


def _build_parser() -> ArgumentParser:
    stores = ArgumentParser(add_help=False)
    stores.add_argument("stores", help="the folder that holds the outputs of ingestion")
    follows = ArgumentParser(add_help=False)
    follows.add_argument(
        "--follow", metavar="INTERVAL", help="keep running, as in '10 seconds'"
    )
    shows = ArgumentParser(add_help=False)
    shows.add_argument("--rows", type=int, default=20, help="how many rows to show")
    kafka = ArgumentParser(add_help=False)
    kafka.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a setting of the Kafka connector, such as maxOffsetsPerTrigger",
    )

    parser = ArgumentParser(prog="signalstate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        text = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=parents, help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    option = add(ingest, stores, follows, kafka).add_argument
    option("--source", required=True, help="the raw log: a file, a folder or a topic")
    option(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="of the source's files",
    )
    option(
        "--kafka", metavar="SERVERS", help="read the source as a topic on these brokers"
    )
    option("--latest-by", choices=[recency.value for recency in Recency])
    option(
        "--catalog", help="a Parquet signal catalog, in place of the four usual signals"
    )
    option(
        "--replace",
        action="store_true",
        help="rebuild both stores from the first record",
    )

    option = add(mirror, stores, follows, kafka).add_argument
    option("--topics", nargs=3, metavar=("SERVERS", "NORMALIZED", "STATE"))
    option("--collections", nargs=4, metavar=("URI", "DATABASE", "HISTORY", "STATE"))

    add(state, stores, shows).add_argument("--did", help="only this vehicle")

    option = add(history, stores, shows).add_argument
    option("--did", help="only this vehicle")
    option("--sensor", help="only this sensor")
    option(
        "--between",
        nargs=2,
        type=int,
        metavar=("FROM", "TO"),
        help="device time in epoch ms",
    )

    add(rejects, stores, shows)
    add(describe, stores)

    option = add(log, stores, shows, follows).add_argument
    option("name", choices=LOG_NAMES)
    option("view", choices=["head", "profile", "peek"])

    add(compact, stores)
    add(restore, stores)

    option = add(snapshot).add_argument
    option("dataset", help="the folder that holds the input tables")
    option("target", help="the folder of the daily table")
    option(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="replace only this UTC day",
    )

    add(jobs)

    option = add(run, shows).add_argument
    option("job", choices=sorted(get_all_jobs()), metavar="job")
    option("dataset", help="the folder that holds the input tables")
    option(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_ingestion(options: Namespace) -> Ingestion:
    return Ingestion(Folder(_get_spark(), options.stores))


def _filter_by_values(rows: DataFrame, **values: str | None) -> DataFrame:
    for name, value in values.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.rows, truncate=False)
