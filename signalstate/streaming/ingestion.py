"""The end-to-end pipeline from a raw JSON log to the event history and latest-state stores.

::

    raw log -> Normalizer -> normalized log -+-> HistoryWriter -> history
                   |                         |
               quarantine                    +-> StatePublisher -> changelog -> StateSink -> state

The four stages are separate streams with their own checkpoints, so either store can lag or fail
without blocking the other.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalstate.folders import Folder
from signalstate.functions.ranking import Recency
from signalstate.operators.keyed import cluster_by_keys
from signalstate.schemas import HISTORY_KEY, POSITION_COLUMNS
from signalstate.signals import VEHICLE_SIGNALS, Signal, Signals, validate_signals
from signalstate.sources.logs import Log, LogSink
from signalstate.sources.stores import (
    with_null_log_position,
    open_history_table,
    open_changelog_state_table,
)
from signalstate.sources.tables import Upsertable
from signalstate.streaming.job import await_all
from signalstate.streaming.mirrors import LogMirror, Mirror, TableMirror
from signalstate.streaming.state import StatePublisher
from signalstate.streaming.writers import HistoryWriter, Normalizer, StateSink


@dataclass(frozen=True)
class StateRules:
    """Defines which signals the state tracks and how each signal's latest reading is chosen."""

    signals: Signals = VEHICLE_SIGNALS
    recency: Recency = Recency.ARRIVAL

    def __post_init__(self) -> None:
        validate_signals(self.signals)

    def to_json(self) -> dict:
        """Serialize the settings that affect the persisted state to a JSON-compatible dict."""
        signals = [
            [signal.sensor, signal.column, signal.slot] for signal in self.signals
        ]
        return {"signals": signals, "recency": self.recency.value}

    @classmethod
    def from_json(cls, data: dict) -> "StateRules":
        """Deserialize the output of :meth:`to_json`."""
        return cls(
            [Signal(*signal) for signal in data["signals"]], Recency(data["recency"])
        )


class Generation:
    """One set of pipeline outputs, together with their checkpoints and rules."""

    def __init__(self, parent: Folder, name: str, rules: StateRules):
        self.name = name
        self.rules = rules
        self.folder = folder = parent / "generations" / name
        self.history = open_history_table(folder / "history")
        self.state = open_changelog_state_table(folder / "state", rules.signals)
        self.normalizer = Normalizer(folder / "normalizer")
        self.history_writer = HistoryWriter(folder / "history_writer", self.history)
        self.state_publisher = StatePublisher(
            folder / "publisher", rules.signals, rules.recency
        )
        self.state_sink = StateSink(folder / "state_sink", self.state, rules.signals)
        self.normalized_log = self.normalizer.log
        self.changelog = self.state_publisher.changelog

    def catch_up(self, records_df: DataFrame) -> None:
        """Run each stage until it has processed all output of its upstream stage."""
        self.normalizer.catch_up(records_df)
        history_query = self.history_writer.start(self.normalized_log.stream())
        try:
            self.state_publisher.catch_up(self.normalized_log.stream())
            self.state_sink.catch_up(self.changelog.stream())
        finally:
            await_all([history_query])

    def follow(self, records_df: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start all stages concurrently."""
        return [
            self.normalizer.start(records_df, interval),
            self.history_writer.start(self.normalized_log.stream(), interval),
            self.state_publisher.start(self.normalized_log.stream(), interval),
            self.state_sink.start(self.changelog.stream(), interval),
        ]


@dataclass(frozen=True)
class Ingestion:
    """The entry point for running ingestion and reading its stores, all kept under ``folder``.

    The highest-numbered file in ``folder/current`` points to the active generation.
    """

    folder: Folder

    def run(
        self,
        source: Log,
        rules: StateRules | None = None,
        *,
        replace: bool = False,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Ingest a raw log, creating missing outputs and resuming existing ones.

        Without an ``interval`` this returns once both stores have caught up. With one it returns
        the running queries. An unreachable source raises an error.

        ``replace`` ignores all checkpoints and rebuilds both stores from the log's first
        record. Readers see the old stores until the new ones are complete, then both switch.
        Existing stores keep their ``rules``; only ``replace`` can change them.
        """
        records_df = source.stream()
        rules = rules or self.rules()
        if replace:
            new_generation = Generation(self.folder, uuid4().hex, rules)
            new_generation.catch_up(records_df)
            self._switch_to(new_generation)
        elif not self.exists():
            self._switch_to(Generation(self.folder, uuid4().hex, rules))
        elif rules.to_json() != self.rules().to_json():
            raise ValueError(
                "The stores were built by other rules and have to be replaced"
            )

        if interval:
            return self.current().follow(records_df, interval)
        if not replace:
            self.current().catch_up(records_df)
        return []

    def mirrors(
        self,
        *,
        normalized_log: LogSink | None = None,
        state_log: LogSink | None = None,
        history: Upsertable | None = None,
        state: Upsertable | None = None,
    ) -> list[Mirror]:
        """Create a mirror that replicates the matching output to each given external sink.

        Each mirror tracks its own progress and switches to the rebuilt output after a replace.
        """

        def make_output_getter(output_name: str) -> Callable:
            return lambda: attrgetter("name", output_name)(self.current())

        mirror_specs = (
            (LogMirror, "normalized_log", normalized_log),
            (LogMirror, "changelog", state_log),
            (TableMirror, "history", history),
            (TableMirror, "state", state),
        )
        folder = self.folder / "mirrors"
        return [
            mirror_cls(folder / name, make_output_getter(name), sink)
            for mirror_cls, name, sink in mirror_specs
            if sink
        ]

    def adopt(self, history: DataFrame | None, state: DataFrame) -> None:
        """Bootstrap the stores from external history and state data.

        An ingested event overwrites the history row with its key, and its own signal in the state.
        """
        if self.exists():
            raise FileExistsError(f"There already are stores at {self.folder.path}")
        generation = Generation(self.folder, uuid4().hex, StateRules())
        if history is not None:
            generation.history.replace(
                cluster_by_keys(with_null_log_position(history), HISTORY_KEY)
            )
        generation.state.replace(with_null_log_position(state))
        generation.state_publisher.seed(state)
        self._switch_to(generation)

    def compact(self) -> list[str]:
        """Compact both stores and the changelog, and return the paths of superseded segments.

        Safe to run concurrently with ingestion.
        """
        generation = self.current()
        outputs = generation.history, generation.state, generation.changelog
        for output in outputs:
            output.compact()
        return [path for output in outputs for path in output.superseded()]

    def exists(self) -> bool:
        """Return whether the stores have been initialized."""
        return self._last_switch() > 0

    def rules(self) -> StateRules:
        """Return the rules of the existing stores, or the defaults if there are none."""
        return self.current().rules if self.exists() else StateRules()

    def current(self) -> Generation:
        """Return the active generation."""
        pointer_version = self._last_switch()
        if not pointer_version:
            raise FileNotFoundError(f"There are no stores at {self.folder.path}")
        metadata = json.loads(
            (self.folder / "current" / f"{pointer_version}.json").read_text()
        )
        return Generation(
            self.folder, metadata["generation"], StateRules.from_json(metadata)
        )

    def history(self) -> DataFrame:
        """Read the event history, with one row per vehicle, sensor and device time."""
        return self.current().history.read().drop(*POSITION_COLUMNS)

    def state(self) -> DataFrame:
        """Read the latest state, with one row per vehicle."""
        return self.current().state.read().drop(*POSITION_COLUMNS)

    def rejects(self) -> DataFrame:
        """Read the quarantined raw records that could not be decoded."""
        return self.current().normalizer.quarantine.read()

    def _last_switch(self) -> int:
        names = (self.folder / "current").names()
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def _switch_to(self, generation: Generation) -> None:
        metadata_json = json.dumps(
            {"generation": generation.name, **generation.rules.to_json()}
        )
        (self.folder / "current").publish_text(
            f"{self._last_switch() + 1}.json", metadata_json
        )
