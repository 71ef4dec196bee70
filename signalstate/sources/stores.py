"""Tables maintained by ingestion: event history, latest state and quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from signalstate.folders import Folder
from signalstate.schemas import (
    ARRIVAL,
    HISTORY_KEY,
    LOG_POSITION,
    POSITIONED_HISTORY,
    REJECTED_RECORD,
    schema,
)
from signalstate.signals import VEHICLE_SIGNALS, Signals, state_schema
from signalstate.sources.tables import AppendTable, KeyedTable


def open_history_table(folder: Folder) -> KeyedTable:
    """Open the history table, keyed by vehicle, sensor and device time.

    The last record to arrive wins, regardless of write order.
    """
    return KeyedTable(folder, POSITIONED_HISTORY, HISTORY_KEY, ARRIVAL)


def open_state_table(folder: Folder, signals: Signals = VEHICLE_SIGNALS) -> KeyedTable:
    """Open the state table, keyed by vehicle with last-write-wins semantics."""
    return KeyedTable(folder, state_schema(signals), ["did"])


def open_changelog_state_table(
    folder: Folder, signals: Signals = VEHICLE_SIGNALS
) -> KeyedTable:
    """Open a state table populated from a changelog, keyed by vehicle.

    The last record to arrive wins, regardless of write order.
    """
    return KeyedTable(
        folder, schema(state_schema(signals), LOG_POSITION), ["did"], ARRIVAL
    )


def open_quarantine_table(folder: Folder) -> AppendTable:
    """Open the table of rejected log records, stored unchanged with their rejection reasons."""
    return AppendTable(folder, REJECTED_RECORD)


def with_null_log_position(df: DataFrame) -> DataFrame:
    """Add a null log position to rows from other sources, so any log record supersedes them."""
    return df.withColumns({f.name: lit(None).cast(f.dataType) for f in LOG_POSITION})
