"""Detect exact and near-duplicate documents.

Two texts match if the probability Jaccard similarity of their weighted word shingles meets the
threshold. Locality-sensitive hashing (LSH) on banded ProbMinHash signatures finds candidate pairs,
which are verified against the full texts. Each connected component of matches is a duplicate class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from signalstate.folders import Store, materialize, scratch
from signalstate.llm import buckets
from signalstate.llm.buckets import BlockSize, Tile
from signalstate.llm.components import connected_components
from signalstate.llm.frames import (
    join_findings,
    sanitize_text,
    broadcast_if_small,
    fingerprint,
    per_key,
    temp_column_name,
    lookup_texts,
)
from signalstate.llm.kernels.arrays import lengths_to_bounds, list_array, mix64
from signalstate.llm.kernels.probminhash import WeightedSets
from signalstate.llm.tasks import Columns, map_texts

# Rounding tolerances for double- and single-precision sums.
_DOUBLE_ERROR = 1e-9
_FLOAT_ERROR = 1e-4


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector for rows with ``doc_id`` and ``text``.

    Case and punctuation are ignored. A text shorter than a shingle is treated as one shingle. A
    text without words, such as a null or empty one, is grouped only with its exact duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def miss_probability(self) -> float:
        """Return the LSH false-negative rate for a pair at the threshold (3e-6 by default)."""
        return (1 - self.threshold**self.band_rows) ** self.bands

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the smallest ``doc_id`` in the duplicate class) and ``class_size``.

        Every input row is counted and returned. ``class_id`` is null if all IDs in the class are.
        """
        classes_df = self._classes(docs).select("key", "class_id", "class_size")
        return join_findings(docs, fingerprint(sanitize_text()), classes_df)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the smallest ID in each class, preserving the input columns.

        Null IDs sort last. Ties on ID are broken by text fingerprint; among rows with the same
        ID and text, an arbitrary one is kept.
        """
        key_col = temp_column_name()
        class_col = temp_column_name()
        fields = "key", "represents", "class_id", "copies"
        duplicates_df = self._classes(docs).filter("class_size > 1").select(*fields)
        lookup_df = (
            broadcast_if_small(duplicates_df)
            .select("key", struct(*fields))
            .toDF(key_col, class_col)
        )
        joined_df = docs.withColumn(key_col, fingerprint(sanitize_text())).join(
            lookup_df, key_col, "left"
        )
        class_info = col(class_col)
        is_canonical = class_info.represents & class_info.class_id.eqNullSafe(
            col("doc_id")
        )
        canonical_df = joined_df.filter(class_info.isNull() | is_canonical)
        # Only exact duplicates can tie, so all other rows skip this shuffle. Deduplicating on
        # the join key would prevent Spark from splitting skewed partitions in the join.
        may_tie = (class_info.copies > 1).eqNullSafe(True)
        deduped_df = canonical_df.filter(~may_tie).union(
            canonical_df.filter(may_tie).dropDuplicates([class_col])
        )
        return deduped_df.drop(key_col, class_col)

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Compute and materialize the class assignment of each distinct text."""
        texts_df = docs.select(
            fingerprint(sanitize_text()).alias("key"),
            "doc_id",
            sanitize_text().alias("text"),
        )
        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        schema_ddl = f"key binary, doc_id {id_type}, n_bytes long, bands array<long>"
        with scratch(docs.sparkSession, "text-links") as store:
            nodes_df = store(
                map_texts(texts_df, self._sign, schema_ddl)
                .groupBy("key", "n_bytes", "bands")
                .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
                .withColumn("node", monotonically_increasing_id())
            )
            components_df = connected_components(
                self._links(nodes_df, texts_df, store), store
            )
            labelled_df = nodes_df.drop("bands").join(components_df, "node", "left")
            labelled_df = labelled_df.withColumn(
                "component", coalesce("component", "node")
            )
            canonical = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
            classes_df = per_key(
                labelled_df, "component", canonical, F.sum("copies").alias("class_size")
            )
            assignments_df = labelled_df.join(classes_df, "component").select(
                "key",
                "copies",
                col("first.doc_id").alias("class_id"),
                "class_size",
                (col("first.key") == col("key")).alias("represents"),
            )
            return materialize(assignments_df, "text-classes")

    def _links(
        self, nodes_df: DataFrame, texts_df: DataFrame, store: Store
    ) -> DataFrame:
        """Return enough verified edges to preserve the match graph's connected components."""
        entries_df = nodes_df.select(explode("bands").alias("bucket"), "node")
        members_df = store(buckets.filter_shared_buckets(entries_df))
        candidates_df = store(
            nodes_df.select("node", "key", "n_bytes").join(
                members_df, "node", "left_semi"
            )
        )
        node_texts_df = store(
            lookup_texts(texts_df, candidates_df)
            .join(candidates_df, "key")
            .select("node", "text")
        )

        leader_texts_df = node_texts_df.toDF("leader", "leader_text")
        pairs_df = (
            buckets.find_leaders(members_df)
            .join(node_texts_df, "node")
            .join(leader_texts_df, "leader")
        )
        leader_edges_df = store(
            map_texts(pairs_df, self._follow, "node long, other long")
        )

        preclusters_df = candidates_df.join(leader_edges_df, "node", "left").select(
            "node", "n_bytes", coalesce("other", "node").alias("circle")
        )
        tiles_df = buckets.assign_tiles(
            members_df.join(preclusters_df, "node"), self.block
        ).join(node_texts_df, "node")
        return leader_edges_df.union(
            buckets.map_tiles(tiles_df, self._compare, "node long, other long")
        )

    def _sign(self, batch: pa.RecordBatch) -> Columns:
        shingle_sets = WeightedSets.of(batch["text"], self.shingle_words)
        has_words = np.diff(shingle_sets.bounds) > 0
        signatures = shingle_sets.signatures(self.bands * self.band_rows)[has_words]
        band_hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for registers in np.split(signatures, self.band_rows, axis=1):
            band_hashes = mix64(band_hashes + registers)
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "bands": list_array(
                band_hashes.view(np.int64).ravel(),
                lengths_to_bounds(has_words * self.bands),
            ),
        }

    def _follow(self, pairs: pa.RecordBatch) -> Columns:
        node_sets = WeightedSets.of(pairs["text"], self.shingle_words)
        leader_sets = WeightedSets.of(pairs["leader_text"], self.shingle_words)
        similarities = np.array(
            [node_sets.similarity(i, leader_sets, i) for i in range(len(node_sets))]
        )
        matches = pairs.select(["node", "leader"]).filter(self._reached(similarities))
        return {"node": matches["node"], "other": matches["leader"]}

    def _compare(self, tile: Tile) -> Columns:
        shingle_sets = WeightedSets.of(tile.rows["text"], self.shingle_words)
        is_candidate = (
            shingle_sets.similarity_ceilings(tile.left, tile.right)
            >= self.threshold - _FLOAT_ERROR
        )
        targets = tile.spanning_links(
            is_candidate & tile.open_pairs(),
            lambda left, right: self._reached(
                shingle_sets.similarity(left, shingle_sets, right)
            ),
        )
        nodes = tile.rows["node"].to_numpy()
        return {"node": nodes[nodes != targets], "other": targets[nodes != targets]}

    def _reached(self, similarity: float | np.ndarray) -> bool | np.ndarray:
        return similarity >= self.threshold - _DOUBLE_ERROR
