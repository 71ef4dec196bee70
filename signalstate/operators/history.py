"""Build the event history: one row per vehicle, sensor and device time (last write wins)."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from signalstate.folders import materialize
from signalstate.operators.encode import normalize
from signalstate.operators.joins import join_per_key
from signalstate.operators.keyed import latest_by_arrival
from signalstate.operators.sequences import BY_ARRIVAL
from signalstate.schemas import (
    ARRIVAL,
    EVENT_CONTENT_COLUMNS,
    HISTORY_KEY,
    LOGGED_EVENT,
    POSITIONED_HISTORY,
    VALUE_SLOTS,
)

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLED_COPIES = 20


def history_rows(events: DataFrame) -> DataFrame:
    """Convert events to the history table schema."""
    return normalize(events).select(POSITIONED_HISTORY.fieldNames())


def deduplicate(events: DataFrame, flood_copies: int = 10_000) -> DataFrame:
    """Return the latest event per history key, sorted by key, with its ``versions`` count.

    Rows keep their log position, so the result can be merged with later batches.

    Duplicates are rare, so pre-aggregating all events would cost more than it saves. The range
    partitioning shuffle already co-locates duplicates, so only hot keys (over ``flood_copies``
    rows) are pre-aggregated. They are detected by sampling; missing one only affects performance.
    """
    df = events.select(*LOGGED_EVENT.fieldNames(), lit(1).alias("versions"))
    fraction = min(_SAMPLED_COPIES / flood_copies, 1.0)
    hot_keys = _repeated_keys(
        df.sample(fraction, seed=0), more_than=round(flood_copies * fraction)
    )
    if not hot_keys.isEmpty():
        joined = _join_on_key(df, hot_keys, "left")
        is_hot_key = col("count").isNotNull()
        regular_rows = joined.filter(~is_hot_key).select(df.columns)
        hot_key_rows = joined.filter(is_hot_key).select(df.columns)
        df = regular_rows.unionByName(latest_by_arrival(hot_key_rows, HISTORY_KEY))
    deduplicated = latest_by_arrival(df.repartitionByRange(*HISTORY_KEY), HISTORY_KEY)
    sorted_df = normalize(deduplicated.sortWithinPartitions(*HISTORY_KEY))
    return sorted_df.select(*POSITIONED_HISTORY.fieldNames(), "versions")


def audit_overwrites(events: DataFrame) -> DataFrame:
    """Compare the first and last write of each history key that was written more than once.

    ``verdict`` is ``erased`` if a value became null, else ``value_changed`` if a value differs,
    else ``metadata_changed`` if only the type tag or a timestamp differs, else ``same``.

    Duplicates are rare, so events are pre-filtered by key hash before they are compared.
    """
    candidates = _join_on_key(events, _repeated_keys(events, more_than=1), "inner")
    arrival_metadata = struct(*ARRIVAL, "row_time")
    content = struct(*EVENT_CONTENT_COLUMNS)
    per_content = candidates.groupBy(*HISTORY_KEY, *EVENT_CONTENT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(arrival_metadata).alias("first"),
        F.max(arrival_metadata).alias("last"),
    )
    per_key = per_content.groupBy(*HISTORY_KEY).agg(
        F.sum("copies").alias("versions"),
        count("*").alias("distinct_contents"),
        F.min("first")["row_time"].alias("first_row_time"),
        F.max("last")["row_time"].alias("last_row_time"),
        min_by(content, "first").alias("old"),
        max_by(content, "last").alias("new"),
    )

    old, new = col("old"), col("new")
    is_erased = reduce(
        or_, (old[slot].isNotNull() & new[slot].isNull() for slot in VALUE_SLOTS)
    )
    is_changed = reduce(or_, (~old[slot].eqNullSafe(new[slot]) for slot in VALUE_SLOTS))
    change_type = (
        when(is_erased, "erased")
        .when(is_changed, "value_changed")
        .when(old != new, "metadata_changed")
        .otherwise("same")
    )
    return (
        per_key.filter(col("versions") > 1)
        .withColumn("verdict", change_type)
        .drop("old", "new")
    )


def _repeated_keys(events: DataFrame, more_than: int) -> DataFrame:
    """Materialize the key hashes whose ``count`` exceeds ``more_than``, with that count."""
    counts = events.groupBy(xxhash64(*HISTORY_KEY).alias("key_hash")).count()
    return materialize(counts.filter(col("count") > more_than), "repeated-keys")


def _join_on_key(events: DataFrame, key_counts: DataFrame, how: str) -> DataFrame:
    hashed = events.withColumn("key_hash", xxhash64(*HISTORY_KEY))
    return join_per_key(hashed, key_counts, ["key_hash"], BY_ARRIVAL, how)
