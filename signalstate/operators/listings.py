"""Helpers for listing the first rows of a table and unioning labeled tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)


def head(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in key order, nulls last, with a 1-based ``row_no``."""
    top_rows = df.orderBy(*map(asc_nulls_last, keys)).limit(limit)
    sort_key = struct(*(part for key in keys for part in (col(key).isNull(), col(key))))
    sorted_rows = sort_array(collect_list(struct(sort_key, struct("*").alias("row"))))
    numbered = top_rows.agg(sorted_rows.alias("rows")).select(posexplode("rows.row"))
    return numbered.select((col("pos") + 1).alias("row_no"), "col.*")


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, storing each row's source table name in ``label_column``."""
    labeled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
