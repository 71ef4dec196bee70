"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.types import ArrayType

from signalstate.functions.columns import ColumnOrName, as_column, evaluate_once

MAX_BROADCAST_BYTES = 32 * 2**20
# Conservative size estimate for a number, a fingerprint, or an array element with a few numbers.
_VALUE_BYTES = 48


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of the text, used as a join key instead of possibly unreliable ids."""
    return unhex(substring(sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    name = temp_column_name()
    return _flatten_struct(df.withColumn(name, evaluate_once(struct_col)), name)


def per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per integer ``key``, suitable for joining back to skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Returning the key as an aggregate hides the output partitioning, which forces that shuffle.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group")


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized table of numbers, fingerprints and arrays fits in a broadcast."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    n_values = sum((array_size(name) for name in array_columns), lit(len(df.columns)))
    return (
        df.select(F.sum(n_values)).first()[0] or 0
    ) * _VALUE_BYTES <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a small table to avoid shuffling the corpus. Larger tables use a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def join_findings(df: DataFrame, key: Column, findings_df: DataFrame) -> DataFrame:
    """Left join the materialized ``findings_df`` on ``key``. Unmatched rows get nulls."""
    join_key = temp_column_name()
    struct_name = temp_column_name()
    struct_col = struct(*findings_df.drop("key").columns)
    nested_df = broadcast_if_small(findings_df).select(
        col("key").alias(join_key), struct_col.alias(struct_name)
    )
    return _flatten_struct(
        df.withColumn(join_key, key).join(nested_df, join_key, "left").drop(join_key),
        struct_name,
    )


def lookup_texts(
    texts_df: DataFrame, lookup_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one ``text`` per ``key`` in the materialized ``lookup_df``.

    Duplicates are combined map-side, before the shuffle.
    """
    keys_df = lookup_df.select("key")
    exprs = (first("text").alias("text"), *aggregates)
    if is_broadcastable(keys_df):
        return (
            texts_df.join(broadcast(keys_df), "key", "left_semi")
            .groupBy("key")
            .agg(*exprs)
        )
    return texts_df.groupBy("key").agg(*exprs).join(keys_df, "key", "left_semi")


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)
