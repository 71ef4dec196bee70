"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import BooleanType, NumericType

from signalstate.operators.sequences import SLICE_COLUMN, Order

MAX_BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 24


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, avoiding skew on hot keys.

    ``lookup_df`` is scanned first to estimate its size, so it should be materialized. If small, it
    is broadcast. Otherwise each lookup row is replicated to the slices that contain its key, and
    the slice is added to the join key. ``how`` must be ``inner`` or ``left``.
    """
    if _estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    sliced = df.withColumn(SLICE_COLUMN, order.slice())
    replicated = (
        sliced.select(*keys, SLICE_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return sliced.join(replicated, [*keys, SLICE_COLUMN], how).drop(SLICE_COLUMN)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` on the high side, independent of file compression."""
    row_bytes = lit(_FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.select(F.sum(row_bytes)).first()[0] or 0
