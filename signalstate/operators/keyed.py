"""Key-based DataFrame operations. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from signalstate.functions.ranking import arrival

SALT = "_salt"
_SALT_VALUES = 1_024
MAX_PUSHED_VALUES = 1_000


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column]:
    """Return the key columns prefixed with their hash, for sorts that only serve to group rows.

    Spark sorts faster when the first sort column rarely ties, and vehicle IDs tie often.
    """
    return [xxhash64(*keys), *map(col, keys)]


def with_salt(df: DataFrame) -> DataFrame:
    """Add a ``SALT`` column that spreads rows with the same join key across many buckets."""
    return df.withColumn(SALT, pmod(xxhash64(*df.columns), lit(_SALT_VALUES)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def latest_by_arrival(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key by arrival order, with ``versions`` summed per key."""
    value_struct = struct(
        *(name for name in records.columns if name not in (*keys, "versions"))
    )
    per_key = records.groupBy(*keys).agg(
        max_by(value_struct, arrival()).alias("last"),
        F.sum("versions").alias("versions"),
    )
    return per_key.select(*keys, "last.*", "versions")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all ``keys_df`` columns."""
    return _filter_by_keys(df, keys_df.distinct(), "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, joining on all ``keys_df`` columns."""
    return _filter_by_keys(df, keys_df, "left_anti")


def prune_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Apply a best-effort filter for the ``column`` values in ``values_df``, including null.

    Up to ``MAX_PUSHED_VALUES`` values are pushed down to the scan to skip files and pages. With
    more values, predicate pushdown would skip little, so ``df`` is returned unfiltered.
    """
    distinct_df = values_df.select(column).distinct().limit(MAX_PUSHED_VALUES + 1)
    values = [row[0] for row in distinct_df.collect()]
    if len(values) > MAX_PUSHED_VALUES:
        return df
    predicate = col(column).isin([value for value in values if value is not None])
    return df.filter(predicate | isnull(column) if None in values else predicate)


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, so key filters skip most files and row groups.

    Partitioning on the full key spreads a high-volume vehicle across many files.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in keys_df.columns}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(keys_df.withColumnsRenamed(aliases), join_conditions, how)
