"""Group near-duplicate embeddings by cosine similarity.

Random-hyperplane locality-sensitive hashing (LSH) assigns each vector a bucket in several hash
tables. Vectors that share a bucket are compared by exact cosine similarity in double precision, and
the resulting links are grouped into connected components.

Only a 256-bit sign sketch is shuffled for every table. Sketches filter out nearly all chance
collisions, so full vectors are sent only to the buckets where they may have a match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from signalstate.folders import Store, materialize, scratch
from signalstate.llm import buckets
from signalstate.llm.buckets import BlockSize, Tile
from signalstate.llm.components import connected_components
from signalstate.llm.frames import join_findings, broadcast_if_small, per_key
from signalstate.llm.kernels.arrays import binary_array, flatten_bytes
from signalstate.llm.tasks import Columns, groups, map_stream

# Bucket id layout, from high to low bits: vector dimension, table index, sign bits.
_TABLE_BITS, _MAX_SIGN_BITS = 12, 32
_MIN_SIGN_BITS = 6
_HASH_BATCH_ROWS = 1024
_SKETCH_BITS = 256
# Fraction of the miss probability allocated to sketch filtering.
_SKETCH_SHARE = 0.01
_ROUNDING_ERROR = 1e-12


@dataclass(frozen=True)
class Hyperplanes:
    """A set of LSH tables, each with ``bits`` random hyperplanes."""

    tables: int
    bits: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Ids increase with the table index."""
        dim = vectors.shape[1]
        signs = vectors @ _random_normals(dim, self.tables * self.bits, self.seed) > 0
        codes = signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))
        return (dim << _TABLE_BITS | np.arange(self.tables)) << _MAX_SIGN_BITS | codes

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's packed sign bits for hyperplanes independent of the tables."""
        normals = _random_normals(vectors.shape[1], _SKETCH_BITS, self.seed + 1)
        return np.packbits(vectors @ normals > 0, axis=1)


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Finds near duplicates among rows with ``vec_id`` and ``embedding``.

    Each table has enough hyperplanes to leave about ``bucket_rows`` unrelated vectors per bucket.
    The number of tables is chosen so that a pair exactly at the threshold is missed with at most
    ``miss_probability``. More similar pairs are missed far less often.
    """

    threshold: float = 0.95
    miss_probability: float = 1e-4
    bucket_rows: int = 256
    seed: int = 0
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    def hyperplanes(self, n_vectors: int) -> Hyperplanes:
        """Return LSH tables sized for ``n_vectors`` distinct vectors."""
        log_miss_prob = math.log(self.miss_probability * (1 - _SKETCH_SHARE))
        target_bits = max((n_vectors // self.bucket_rows).bit_length(), _MIN_SIGN_BITS)
        for bits in range(min(target_bits, _MAX_SIGN_BITS), 0, -1):
            n_tables = math.ceil(
                log_miss_prob / math.log1p(-((1 - self._parting) ** bits))
            )
            if n_tables <= 2**_TABLE_BITS:
                break
        return Hyperplanes(n_tables, bits, self.seed)

    def sketch_distance(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        tail_prob = 0.0
        for distance in range(_SKETCH_BITS, 0, -1):
            prob = self._parting**distance * (1 - self._parting) ** (
                _SKETCH_BITS - distance
            )
            tail_prob += math.comb(_SKETCH_BITS, distance) * prob
            if tail_prob > self.miss_probability * _SKETCH_SHARE:
                break
        return distance

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` and ``kept`` to every row.

        ``n_links`` counts the other rows that are directly linked, including duplicate rows.
        ``component_id`` is the smallest non-null ``vec_id`` in the connected component, and
        ``kept`` is true if it equals the row's own id. Vectors that are null, empty or zero, or
        have a null or non-finite element, are never linked. Nor are pairs of different dimensions.
        """
        vector = col("embedding")
        # xxhash64 skips null elements, so only valid vectors get a key.
        key = when(
            _is_valid_vector(vector), struct(xxhash64(vector), xxhash64(lit(1), vector))
        )
        key = key.cast("struct<high: long, low: long>")
        with scratch(df.sparkSession, "embedding-links") as store:
            nodes_df = store(
                df.select(key.alias("key"), "vec_id", "embedding")
                .dropna(subset="key")
                .groupBy("key")
                .agg(
                    first("embedding").alias("embedding"),
                    F.min("vec_id").alias("vec_id"),
                    F.count("*").alias("copies"),
                )
                .withColumn("node", monotonically_increasing_id())
            )
            components_df = materialize(
                self._components(nodes_df, store), "embedding-components"
            )
        component_id = coalesce("component_id", "vec_id")
        return join_findings(df, key, components_df).withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": component_id,
                "kept": col("vec_id").eqNullSafe(component_id),
            }
        )

    @property
    def _parting(self) -> float:
        """The probability that a random hyperplane separates two vectors at the threshold."""
        return math.acos(self.threshold) / math.pi

    def _components(self, nodes_df: DataFrame, store: Store) -> DataFrame:
        planes = self.hyperplanes(nodes_df.count())
        candidates_df = store(
            self._candidates(nodes_df.select("node", "embedding"), planes, store)
        )
        # Three joins need the vectors, so filter out those without a candidate match first.
        node_ids_df = broadcast_if_small(store(candidates_df.select("node").distinct()))
        vectors_df = store(
            nodes_df.drop("key", "vec_id").join(node_ids_df, "node", "left_semi")
        )

        leaders_df = vectors_df.select("node", "embedding").toDF(
            "leader", "leader_embedding"
        )
        pairs_df = (
            buckets.find_leaders(candidates_df)
            .join(vectors_df, "node")
            .join(leaders_df, "leader")
        )
        followers_df = map_stream(pairs_df, self._follow, "node long, leader long")
        cliques_df = store(
            nodes_df.withColumn("n_bytes", 8 * size("embedding"))
            .drop("embedding")
            .join(followers_df, "node", "left")
            .withColumn("circle", coalesce("leader", "node"))
            .drop("leader")
        )

        entries_df = candidates_df.join(
            cliques_df.select("node", "circle", "n_bytes"), "node"
        )
        tiles_df = buckets.assign_tiles(entries_df, self.block).join(vectors_df, "node")
        compare = partial(self._compare, planes)
        links_df = store(
            buckets.map_tiles(tiles_df, compare, "node long, other long, outside long")
        )

        edges_df = links_df.select("node", "other").union(
            cliques_df.select("node", "circle")
        )
        labelled_df = cliques_df.join(
            connected_components(edges_df, store), "node", "left"
        )
        labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
        n_links = col("inside") - 1 + coalesce("outside", lit(0))
        component_ids_df = per_key(
            labelled_df, "component", F.min("vec_id").alias("component_id")
        )
        return (
            labelled_df.join(
                per_key(links_df, "node", F.sum("outside").alias("outside")),
                "node",
                "left",
            )
            .join(
                per_key(cliques_df, "circle", F.sum("copies").alias("inside")), "circle"
            )
            .join(component_ids_df, "component")
            .select("key", n_links.alias("n_links"), "component_id")
        )

    def _candidates(
        self, vectors_df: DataFrame, planes: Hyperplanes, store: Store
    ) -> DataFrame:
        """Return the bucket entries that may have a match.

        Bucket sizes are computed first. Oversized buckets bypass the sketch filter, so they are
        never gathered in one task. The remaining sketches are shuffled directly by bucket.
        """
        entries_df = map_stream(
            vectors_df,
            partial(_hash_embeddings, planes, False),
            "bucket long, node long",
        )
        sizes_df = entries_df.groupBy("bucket").agg(F.count("*").alias("members"))
        oversized_df = broadcast_if_small(
            store(sizes_df.filter(col("members") > 2 * self.block.rows))
        )

        schema = "bucket long, node long, sketch binary"
        sketches_df = map_stream(
            vectors_df, partial(_hash_embeddings, planes, True), schema
        )
        small_buckets_df = sketches_df.join(oversized_df, "bucket", "left_anti")
        sorted_df = small_buckets_df.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        filtered_df = map_stream(
            sorted_df, self._screen, "bucket long, node long, members long"
        )
        return filtered_df.unionByName(entries_df.join(oversized_df, "bucket"))

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        min_dot_product = _SKETCH_BITS - 2 * self.sketch_distance()
        for rows in groups(batches, ["bucket"]):
            bits = np.unpackbits(flatten_bytes(rows["sketch"])[0]).reshape(
                len(rows), -1
            )
            signs = 2 * bits.astype(np.float32) - 1
            candidates = rows.filter(
                (signs @ signs.T >= min_dot_product).sum(axis=1) > 1
            )
            sizes = np.full(len(candidates), len(candidates))
            yield {
                "bucket": candidates["bucket"],
                "node": candidates["node"],
                "members": sizes,
            }

    def _follow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield nodes within half the threshold angle of their leader. Each group is a clique."""
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _ROUNDING_ERROR
        for pairs in _batch_by_dimension(batches):
            cosines = (
                _normalize_vectors(pairs["embedding"])
                * _normalize_vectors(pairs["leader_embedding"])
            ).sum(axis=1)
            followers = pairs.select(["node", "leader"]).filter(cosines >= min_cosine)
            yield {"node": followers["node"], "leader": followers["leader"]}

    def _compare(self, planes: Hyperplanes, tile: Tile) -> Columns:
        """Count each row's links to other cliques. A pair counts only in its first shared bucket."""
        vectors = _normalize_vectors(tile.rows["embedding"])
        linked = (
            vectors[tile.left] @ vectors[tile.right].T >= self.threshold
        ) & tile.open_pairs()
        left = np.flatnonzero(linked.any(axis=1))
        right = np.flatnonzero(linked.any(axis=0))
        table_index = tile.rows["bucket"][0].as_py() >> _MAX_SIGN_BITS & (
            2**_TABLE_BITS - 1
        )
        new_links = linked[np.ix_(left, right)]
        left_buckets = planes.buckets(vectors[left])
        right_buckets = planes.buckets(vectors[tile.right][right])
        for prev_table in range(table_index):
            if not new_links.any():
                break
            new_links &= (
                left_buckets[:, prev_table, None] != right_buckets[None, :, prev_table]
            )
        linked[np.ix_(left, right)] = new_links

        copies = tile.rows["copies"].to_numpy()
        link_counts = np.zeros(len(vectors), np.int64)
        right = right + tile.right.start
        link_counts[left] += new_links @ copies[right]
        link_counts[right] += copies[left] @ new_links
        has_links = link_counts > 0
        return {
            "node": tile.rows["node"].to_numpy()[has_links],
            "other": tile.spanning_links(linked)[has_links],
            "outside": link_counts[has_links],
        }


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & exists(vector, lambda x: x != 0)


def _hash_embeddings(
    planes: Hyperplanes, with_sketches: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _batch_by_dimension(batches):
        vectors = _normalize_vectors(batch["embedding"])
        entries = {
            "bucket": planes.buckets(vectors).ravel(),
            "node": np.repeat(batch["node"].to_numpy(), planes.tables),
        }
        if with_sketches:
            sketches = np.repeat(
                planes.sketches(vectors), planes.tables, axis=0
            ).ravel()
            bounds = np.arange(0, len(sketches) + 1, _SKETCH_BITS // 8)
            entries["sketch"] = binary_array(sketches, bounds)
        yield entries


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches in which all vectors have the same dimension."""
    for batch in batches:
        for start in range(0, batch.num_rows, _HASH_BATCH_ROWS):
            sub_batch = batch.slice(start, _HASH_BATCH_ROWS)
            dims = pc.list_value_length(sub_batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                yield sub_batch.filter(dims == dim)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _random_normals(dim: int, count: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((dim, count))
