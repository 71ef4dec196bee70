"""Exact pairwise comparison within hash buckets of any size.

No step materializes a row per pair. First, each node is compared with one central *leader*. Matches
form its cluster (the ``circle`` column) and need no comparison with each other, which resolves
large groups of near duplicates in linear time. Each bucket that still has multiple clusters is then
split into blocks. Each unresolved block pair becomes a *tile*, which one task compares as a matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalstate.llm.frames import per_key
from signalstate.llm.tasks import Columns, groups, map_stream

_TILE = "bucket", "low", "high"


@dataclass(frozen=True)
class BlockSize:
    """Target average size of a block within a bucket. Each task holds two blocks in memory."""

    rows: int = 768
    bytes: int = 2**20


@dataclass(frozen=True)
class Tile:
    """The ``rows`` of two blocks, or of one block that is compared with itself."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def open_pairs(self) -> np.ndarray:
        """Return a mask of the left/right row pairs in different clusters, marking each once."""
        cluster_ids = self.rows["circle"].to_numpy()
        mask = cluster_ids[self.left, None] != cluster_ids[None, self.right]
        return np.triu(mask, 1) if self.left == self.right else mask

    def spanning_links(
        self,
        pairs: np.ndarray,
        is_match: Callable[[int, int], bool] = lambda left, right: True,
    ) -> np.ndarray:
        """Return the smallest node in each row's connected component of matching ``pairs``.

        ``is_match`` is called only for pairs that are not already connected.
        """
        labels = np.arange(self.rows.num_rows)
        for left in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[left]) + self.right.start
            while len(candidates := candidates[labels[candidates] != labels[left]]):
                if is_match(left, candidates[0]):
                    labels[labels == labels[candidates[0]]] = labels[left]
                candidates = candidates[1:]
        nodes = self.rows["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, labels, nodes)
        return min_nodes[labels]


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep (``bucket``, ``node``) entries in multi-node buckets and add a ``members`` count."""
    bucket_sizes = per_key(entries, "bucket", count("*").alias("members"))
    return entries.join(bucket_sizes.filter("members > 1"), "bucket")


def find_leaders(members: DataFrame) -> DataFrame:
    """Map each ``node`` to the most frequent ``leader`` of its buckets, dropping self-pairs.

    A bucket's leader is the member whose buckets have the largest total size. Among edited
    copies, this tends to be the original.
    """
    degree = F.sum("members").over(Window.partitionBy("node"))
    leader = F.max(struct("reach", "node"))["node"].alias("leader")
    bucket_leaders = per_key(members.withColumn("reach", degree), "bucket", leader)
    by_node = members.join(bucket_leaders, "bucket").groupBy("node")
    return by_node.agg(mode("leader", deterministic=True).alias("leader")).filter(
        "node != leader"
    )


def assign_tiles(members: DataFrame, size: BlockSize) -> DataFrame:
    """Replicate (``bucket``, ``node``, ``circle``, ``n_bytes``) rows to the tiles that need them.

    A bucket's largest cluster (its core) gets dedicated blocks that are not paired with each other.
    Buckets with identical members are deduplicated, keeping the lowest bucket id.
    """
    # Clamp each row's weight between the per-row share of a block and the full block size.
    weight = least(greatest("n_bytes", lit(size.bytes // size.rows)), lit(size.bytes))
    weighted_members = members.withColumn("load", weight)
    cluster_stats = weighted_members.groupBy("bucket", "circle").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("roster")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("load").alias("total"),
        F.max(struct("load", "circle")).alias("core"),
        bit_xor("roster").alias("roster"),
    )
    unresolved_groups = bucket_stats.filter("total > core.load").groupBy(
        "total", "core", "roster"
    )
    unique_buckets = unresolved_groups.agg(F.min("bucket").alias("bucket"))

    core_weight = when(col("total") > size.bytes, col("core.load")).otherwise(0)
    n_core_blocks = ceil(core_weight / size.bytes)
    n_other_blocks = ceil((col("total") - core_weight) / size.bytes)
    in_core = (n_core_blocks > 0) & (col("circle") == col("core.circle"))
    node_hash = xxhash64("node")
    block_id = when(in_core, n_other_blocks + pmod(node_hash, n_core_blocks))
    n_partner_blocks = when(in_core, n_other_blocks).otherwise(
        n_other_blocks + n_core_blocks
    )
    assignments = members.join(unique_buckets, "bucket").select(
        "bucket",
        "node",
        "circle",
        block_id.otherwise(pmod(node_hash, n_other_blocks)).alias("block"),
        explode(sequence(lit(0), n_partner_blocks - 1)).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return assignments.withColumns(tile_keys).drop("partner")


def map_tiles(
    entries: DataFrame, compare: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Repartition the entries by tile and apply ``compare`` to each tile."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in groups(batches, _TILE):
            block_ids = batch["block"].to_numpy()
            split = int(np.searchsorted(block_ids, block_ids[0], "right"))
            if batch["low"][0] == batch["high"][0]:
                yield compare(Tile(batch, slice(0, split), slice(0, split)))
            elif split < len(block_ids):
                yield compare(
                    Tile(batch, slice(0, split), slice(split, len(block_ids)))
                )

    sorted_entries = entries.repartition(*_TILE).sortWithinPartitions(
        *_TILE, "block", "node"
    )
    return map_stream(sorted_entries, compare_partition, schema)
