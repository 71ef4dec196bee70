"""Distributed connected components for graphs too large for one machine.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It takes O(log^2 n) iterations at worst and never increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from signalstate.folders import Store
from signalstate.llm.frames import per_key


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges_df`` has the long columns ``node`` and ``other``; self-loops and duplicate edges are
    allowed. The smallest node of each component is omitted from the result. Each iteration is
    materialized with ``store``.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "parent"
    )
    links_df = store(edges_df.select(*endpoints).filter("node != parent").distinct())
    while not _is_star_forest(links_df):
        links_df = store(_small_star(_large_star(links_df)))
    return links_df.withColumnRenamed("parent", "component")


def _min_parents(links_df: DataFrame) -> DataFrame:
    return per_key(links_df, "node", F.min("parent").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents_df = _min_parents(links_df).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return links_df.join(grandparents_df, "parent", "left").select("node", new_parent)


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = links_df.join(_min_parents(links_df), "node")
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = array(
        struct(col("node"), lit(1).alias("parents")),
        struct(col("parent").alias("node"), lit(0).alias("parents")),
    )
    non_star = (F.sum("parents") > 0) & (count("*") > 1)
    nodes_df = (
        links_df.select(inline(endpoints))
        .groupBy("node")
        .agg(non_star.alias("tangled"))
    )
    return nodes_df.filter("tangled").count() == 0
