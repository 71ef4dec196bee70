"""Packing of tokenized documents into fixed-length training sequences with little padding.

Documents are tokenized once and split into chunks of at most one sequence length. A single shuffle
hash-partitions the chunks into groups of a few thousand, and Karmarkar-Karp differencing packs
each group's partial chunks into bins of near-equal size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from signalstate.llm.frames import sanitize_text
from signalstate.llm.kernels import differencing
from signalstate.llm.kernels.arrays import (
    binary_array,
    lengths_to_bounds,
    row_indices,
    concat_ranges,
)
from signalstate.llm.kernels.differencing import Part
from signalstate.llm.tasks import (
    MAX_BATCH_BYTES,
    Columns,
    groups,
    map_stream,
    split_batch,
)
from signalstate.llm.tokenizer import Vocabulary

ID_BYTES = 4

# Rough estimate, used only to choose the number of groups.
_TEXT_BYTES_PER_TOKEN = 4
_SEQUENCES_PER_GROUP = 2**24


@dataclass(frozen=True)
class Packer:
    """Packs (``doc_id``, ``text``) rows into sequences, ending each document in ``separator_id``.

    Each of the ``trim_rounds`` splits small fragments off more documents to reduce padding. With
    zero rounds, a document is split only if it is longer than a sequence.
    """

    vocabulary: Vocabulary
    capacity: int = 1024
    separator_id: int = 0
    trim_rounds: int = 3
    group_pieces: int = 2048

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError("A sequence must hold at least one token")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Tokenize and pack the documents, returning one row per chunk.

        Every token of every input row, including duplicate rows, belongs to exactly one chunk.

        A chunk contains ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
        ``start``, as little-endian uint32 ``ids``. It is placed at ``offset`` in ``sequence_id``.
        Offsets have no gaps; sequence ids are unique but not consecutive. A null or empty text
        yields only the separator. Other input columns are dropped.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        bytes_per_chunk = self.capacity * _TEXT_BYTES_PER_TOKEN
        est_chunks = texts.select(
            F.sum(1 + octet_length("text") / bytes_per_chunk)
        ).first()[0]
        n_groups = int(est_chunks or 0) // self.group_pieces + 1

        id_type = texts.schema["doc_id"].dataType.simpleString()
        chunk_schema = (
            f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
        )
        hashed = texts.withColumn("draw", xxhash64("doc_id", "text"))
        chunks = (
            map_stream(hashed, self._cut, f"{chunk_schema}, draw long, repeat long")
            .withColumn("group", pmod(xxhash64("draw", "repeat", "start"), n_groups))
            .repartition("group")
            .sortWithinPartitions("group", "draw", "start")
        )
        return map_stream(
            chunks, self._place, f"{chunk_schema}, sequence_id long, offset long"
        )

    def sequences(self, chunks: DataFrame, padding_id: int = 0) -> DataFrame:
        """Return one row per sequence: its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

        ``ids`` is padded to ``capacity``, unless ``n_tokens`` is a power of two and is therefore
        already a valid batch shape.
        """
        sorted_chunks = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        n_tokens = col("n_tokens")
        n_bytes = (
            when(bit_count(n_tokens) == 1, n_tokens).otherwise(self.capacity) * ID_BYTES
        )
        token_ids = aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        padding = lit(padding_id.to_bytes(ID_BYTES, "little"))
        return (
            chunks.groupBy("sequence_id")
            .agg(sorted_chunks.alias("held"), F.sum("length").alias("n_tokens"))
            .select(
                "sequence_id",
                "n_tokens",
                col("held.doc_id").alias("doc_ids"),
                col("held.length").alias("lengths"),
                rpad(token_ids, n_bytes.cast("int"), padding).alias("ids"),
            )
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Salt duplicate rows with their occurrence number so that they do not skew one group.
        hash_counts: Counter[int] = Counter()
        for docs in (
            part for batch in batches for part in split_batch(batch, MAX_BATCH_BYTES)
        ):
            salts = []
            for doc_hash in docs["draw"].to_numpy().tolist():
                salts.append(hash_counts[doc_hash])
                hash_counts[doc_hash] += 1
            ids, bounds = self.vocabulary.encoder().encode(docs["text"])
            tokens = np.insert(ids, bounds[1:], self.separator_id)
            doc_lengths = np.diff(bounds) + 1
            n_chunks = -(-doc_lengths // self.capacity)
            rows = row_indices(lengths_to_bounds(n_chunks))
            starts = concat_ranges(0 * n_chunks, n_chunks) * self.capacity
            lengths = np.minimum(doc_lengths[rows] - starts, self.capacity)
            yield {
                "doc_id": docs["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "ids": binary_array(tokens, lengths_to_bounds(lengths)),
                "draw": docs["draw"].take(rows),
                "repeat": np.take(salts, rows),
            }

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        self.vocabulary.release()
        for chunks in groups(batches, ["group"]):
            is_full = chunks["length"].to_numpy() == self.capacity
            order, n_partial = np.argsort(is_full, kind="stable"), np.count_nonzero(
                ~is_full
            )
            partial_lengths = chunks["length"].to_numpy()[order[:n_partial]].tolist()
            bins = differencing.pack(partial_lengths, self.capacity, self.trim_rounds)
            bins += [
                [Part(item, 0, self.capacity)] for item in range(n_partial, len(order))
            ]

            items, part_starts, lengths = np.array(
                [p for parts in bins for p in sorted(parts)]
            ).T
            rows = order[items]
            bounds = lengths_to_bounds([len(parts) for parts in bins])
            bin_indices = row_indices(bounds)
            token_offsets = lengths_to_bounds(lengths)
            ids = chunks["ids"].to_numpy(zero_copy_only=False)[rows]
            byte_slices = map(
                slice, part_starts * ID_BYTES, (part_starts + lengths) * ID_BYTES
            )
            yield {
                "doc_id": chunks["doc_id"].take(rows),
                "start": chunks["start"].to_numpy()[rows] + part_starts,
                "length": lengths,
                "doc_tokens": chunks["doc_tokens"].take(rows),
                "ids": [
                    id_bytes[byte_slice]
                    for id_bytes, byte_slice in zip(ids, byte_slices)
                ],
                "sequence_id": chunks["group"][0].as_py() * _SEQUENCES_PER_GROUP
                + bin_indices,
                "offset": token_offsets[:-1] - token_offsets[bounds[bin_indices]],
            }
