"""Streaming deduplication that keeps the first event per key, however late duplicates arrive.

``dropDuplicates`` keeps an arbitrary row of a batch rather than the first to arrive, and sends all
duplicates of a key to one task. Here the state store only counts each key's events, and a key is
new if its batch count equals its total count. Both steps partially aggregate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from signalstate.functions.ranking import arrival
from signalstate.operators.keyed import hash_prefixed_keys


def with_key_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union each batch's events with cumulative counts per key. Requires output mode ``update``."""
    value_struct = struct(*(name for name in stream.columns if name not in keys))
    events_df = stream.select(
        *keys, arrival().alias("position"), value_struct.alias("event")
    )
    counts_df = stream.groupBy(*keys).agg(count("*").alias("ever_seen"))
    return events_df.unionByName(counts_df, allowMissingColumns=True)


def deduplicate_batch(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first event of each new key in a batch produced by :func:`with_key_counts`."""
    per_key_df = batch_df.groupBy(*hash_prefixed_keys(keys)).agg(
        min_by("event", "position").alias("first"),
        (count("position") == F.max("ever_seen")).alias("is_new"),
    )
    return per_key_df.filter("is_new").select(*keys, "first.*")
