"""Conversions between epoch milliseconds and strings, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    struct,
    timestamp_millis,
    to_csv,
    unix_millis,
    when,
)

from signalstate.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Wire formats for ingestion timestamps and for producer timestamps, which are written with or
# without fractional seconds.
_INGESTION_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_SENDER_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_EMPTY_FRACTION = ".000000"

_ZONED_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"

# Spark stores timestamps as 64-bit microseconds.
_TIMESTAMP_LIMIT_MS = (2**63 - 1) // 1_000


def instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with a zone offset to epoch milliseconds; null for other input."""
    text = as_column(text)
    return when(text.rlike(_ZONED_TIME), unix_millis(text.try_cast("timestamp")))


def ingestion_text(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds like ``2026-03-01T08:05:09.040Z``."""
    return _format_utc(as_column(millis), _INGESTION_PATTERN)


def sender_text(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds like ``2026-03-01T08:05:09.040000+00:00``; omit a zero fraction."""
    return replace(
        _format_utc(as_column(millis), _SENDER_PATTERN), lit(_EMPTY_FRACTION)
    )


def period_start(millis: ColumnOrName, period_ms: int) -> Column:
    """Round epoch milliseconds down to the start of their epoch-aligned period."""
    millis = as_column(millis)
    return millis - pmod(millis, lit(period_ms))


def utc_day(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(as_column(millis) / DAY_MS).try_cast("int"))


def _format_utc(millis: Column, pattern: str) -> Column:
    # Unlike date_format, to_csv takes its time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": pattern}
    formatted = to_csv(struct(timestamp_millis(millis)), options)
    return when(millis.between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS), formatted)
