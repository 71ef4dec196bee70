"""Explicit sort keys for finding the latest event, since Spark does not preserve row order."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import max_by, struct, when

from signalstate.functions.columns import ColumnOrName, as_column
from signalstate.functions.times import instant
from signalstate.schemas import ARRIVAL, POSITION_COLUMNS


class Recency(Enum):
    """Strategies for ordering events by recency."""

    ARRIVAL = "arrival"
    """Order by log position: a late or resent reading overwrites a newer one."""

    EVENT_TIME = "event-time"
    """Order by event time, then arrival. Events without a valid timestamp rank lowest."""

    RECORD_TIME = "record-time"
    """Order by record timestamp, for logs where one vehicle spans multiple partitions."""

    def rank(self) -> Column:
        """Return a sort key that is greater for later events."""
        if self is Recency.EVENT_TIME:
            return struct(instant("event_time").alias("instant"), *ARRIVAL)
        if self is Recency.RECORD_TIME:
            return struct("row_time", *POSITION_COLUMNS)
        return arrival()


def arrival() -> Column:
    """Return a sort key that is greater for records that arrived later."""
    return struct(*ARRIVAL)


def latest_non_null(value: ColumnOrName, rank: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest rank, or null if there is none."""
    value = as_column(value)
    return max_by(value, when(value.isNotNull(), as_column(rank)))
