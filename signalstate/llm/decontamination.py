"""Detect training documents that contain exact or edited copies of benchmark items.

Short word n-grams of the items serve as *seeds*. A single scan finds them in the corpus, the hits
are joined to items, and the passage around each seed is aligned with its item using Smith-Waterman.
The benchmark may be of any size: only a bounded Bloom filter and small tables are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from signalstate.folders import materialize, scratch
from signalstate.llm.frames import (
    join_findings,
    sanitize_text,
    broadcast_if_small,
    fingerprint,
    per_key,
    lookup_texts,
)
from signalstate.llm.kernels.alignment import (
    MATCH,
    Alignment,
    align,
    max_span,
    score_upper_bound,
)
from signalstate.llm.kernels.arrays import list_array, run_bounds
from signalstate.llm.kernels.words import split_words
from signalstate.llm.tasks import Columns, map_texts

# The Bloom filter has a few 64-bit cells per seed, up to 16 MB. A seed sets three bits in one cell.
_MAX_FILTER_CELLS = 2**21
_PROBE_SHIFTS = 40, 46, 52
# Seed positions are bucketed into bands of this many words; seeds in a band share one passage.
_BAND_WORDS = 16
# Candidate items are grouped into blocks of about this many words, so that row size does not grow
# with the benchmark.
_BLOCK_WORDS = 2**14
_LEAK_FIELDS = "item_id", "similarity", "score", "first_word", "end_word"


@dataclass(frozen=True)
class Decontaminator:
    """Compares the ``text`` of documents with benchmark rows of ``item_id`` and ``text``.

    Word comparison ignores case and punctuation. An alignment scores +2 per matching word and -1
    per substitution, insertion or deletion. It counts as a leak if it reaches ``min_similarity``
    of the item's maximum score, or the score of ``sufficient_words`` matching words.

    A document is compared with every item with which it shares an n-gram of ``seed_words`` words,
    regardless of how common that n-gram is. Leaks are therefore independent of other rows, and the
    cost grows with the number of candidate pairs.

    Items with fewer than ``min_item_words`` words, including null ones, are too generic and are
    ignored. Items with identical text are deduplicated and reported under their smallest id.
    """

    min_similarity: float = 0.6
    sufficient_words: int = 13
    seed_words: int = 4
    min_item_words: int = 8

    def scan(self, df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and a ``leaks`` array with the best passage per matched item.

        Each leak has ``item_id``, ``similarity``, ``score``, ``first_word`` and ``end_word``
        (exclusive). Leaks are sorted by ``item_id``.
        """
        joined_df = join_findings(
            df, fingerprint(sanitize_text()), self._leaks(df, benchmark_df)
        )
        columns = {
            "contaminated": isnotnull("leaks"),
            "leaks": coalesce("leaks", array()),
        }
        return joined_df.withColumns(columns)

    def filter(self, df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        scanned_df = self.scan(
            df.select(struct("*").alias("row"), "text"), benchmark_df
        )
        return scanned_df.filter(~col("contaminated")).select("row.*")

    def _leaks(self, df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        texts_df = df.select(
            fingerprint(sanitize_text()).alias("key"), sanitize_text().alias("text")
        )
        id_ddl = f"item_id {benchmark_df.schema['item_id'].dataType.simpleString()}"
        deduped_df = benchmark_df.groupBy(sanitize_text().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        with scratch(spark, "benchmark-seeds") as store:
            items_df = store(
                map_texts(
                    deduped_df,
                    self._split,
                    f"{id_ddl}, words array<long>, seeds array<long>",
                )
                .filter(size("words") >= self.min_item_words)
                .withColumn("item", monotonically_increasing_id())
            )
            bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(items_df))
            schema = "key binary, seed long, place int"
            hits_df = store(
                map_texts(texts_df, partial(self._sift, bloom_filter), schema)
            )

            # Seeds that occur in the same set of items form a family. Aggregate hits per family
            # before joining to items. A hash collision between families only adds extra candidates.
            seeds_df = items_df.select(
                "item", explode(array_distinct("seeds")).alias("seed")
            )
            families_df = per_key(
                seeds_df, "seed", bit_xor(xxhash64("item")).alias("family")
            )
            members = store(
                seeds_df.join(families_df, "seed").select("family", "item").distinct()
            )
            family_hits_df = store(
                hits_df.join(families_df, "seed")
                .groupBy("key", "family")
                .agg(collect_set(floor(col("place") / _BAND_WORDS)).alias("bands"))
            )
            candidates_df = lookup_texts(texts_df, family_hits_df).join(
                _find_candidates(family_hits_df, members, items_df), "key"
            )
            schema = f"key binary, {id_ddl}, similarity double, score int, first_word int, end_word int"
            leaks = sort_array(collect_list(struct(*_LEAK_FIELDS))).alias("leaks")
            aligned_df = map_texts(candidates_df, self._align, schema)
            return materialize(aligned_df.groupBy("key").agg(leaks), "leaks")

    def _split(self, items: pa.RecordBatch) -> Columns:
        words = split_words(items["text"])
        seeds, bounds = words.shingles(self.seed_words)
        return {
            "item_id": items["item_id"],
            "words": list_array(words.hashes().view(np.int64), words.bounds),
            "seeds": list_array(seeds.view(np.int64), bounds),
        }

    def _sift(self, bloom_filter: Broadcast, batch: pa.RecordBatch) -> Columns:
        """Return the n-grams that pass the Bloom filter. The next join drops false positives."""
        hashes, bounds = split_words(batch["text"]).shingles(self.seed_words)
        hashes = hashes.view(np.int64)
        cells = bloom_filter.value[hashes & (len(bloom_filter.value) - 1)]
        is_hit = 1
        for shift in _PROBE_SHIFTS:
            is_hit = is_hit & cells >> (hashes >> shift & 63)
        positions = np.flatnonzero(is_hit)
        row_indices = np.searchsorted(bounds, positions, "right") - 1
        keys = batch["key"].take(row_indices)
        return {
            "key": keys,
            "seed": hashes[positions],
            "place": positions - bounds[row_indices],
        }

    def _align(self, batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        texts = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        leaks = []
        for key, text, candidates in zip(
            batch["key"].to_pylist(), texts, batch["leads"]
        ):
            for candidate in candidates:
                item = candidate["words"].values.to_numpy()
                bands = candidate["bands"].values.to_numpy()
                best = self._best_alignment(item, text, bands)
                if self._is_leak(best.score, item):
                    similarity = best.score / (MATCH * len(item))
                    leaks.append((key, candidate["item_id"].as_py(), similarity, *best))
        return {
            name: [leak[i] for leak in leaks]
            for i, name in enumerate(["key", *_LEAK_FIELDS])
        }

    def _best_alignment(
        self, item: np.ndarray, text: np.ndarray, bands: np.ndarray
    ) -> Alignment:
        """Return the best alignment over the seeded passages, skipping any that cannot be leaks."""
        best = Alignment(0, 0, 0)
        for start, end in _passage_bounds(len(item), bands):
            if self._is_leak(score_upper_bound(item, text[start:end]), item):
                result = align(item, text[start:end])
                if result.score > best.score:
                    best = Alignment(
                        result.score, start + result.start, start + result.end
                    )
        return best

    def _is_leak(self, score: int, item: np.ndarray) -> bool:
        similarity = score / (MATCH * len(item))
        return (
            similarity >= self.min_similarity or score >= MATCH * self.sufficient_words
        )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds. Reaching the size cap only increases false positives."""
    seeds_df = items_df.select(explode("seeds").alias("seed"))
    cells = np.zeros(
        min(2 ** (seeds_df.count().bit_length() + 2), _MAX_FILTER_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {s}) & 63))" for s in _PROBE_SHIFTS
    )
    cell_index = col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_bits = (
        seeds_df.groupBy(cell_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells


def _find_candidates(
    hits_df: DataFrame, members: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return blocks of candidate items per text, with the bands in which their seeds start.

    Hits are repartitioned by text key before the joins, so that the text-item pairs need no shuffle
    when the benchmark is small enough to broadcast.
    """
    n_partitions = int(hits_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bands = sort_array(array_distinct(flatten(collect_list("bands"))))
    cumulative_words = F.sum(size("words")).over(
        Window.partitionBy("key").orderBy("item")
    )
    return (
        hits_df.repartition(n_partitions, "key")
        .join(broadcast_if_small(members), "family")
        .groupBy("key", "item")
        .agg(bands.alias("bands"))
        .join(broadcast_if_small(items_df.drop("seeds")), "item")
        .withColumn("block", floor(cumulative_words / _BLOCK_WORDS))
        .groupBy("key", "block")
        .agg(collect_list(struct("item_id", "words", "bands")).alias("leads"))
        .drop("block")
    )


def _passage_bounds(item_length: int, bands: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return each passage's start and end, padded to fit any alignment through its seeds."""
    margin = max_span(item_length)
    starts = np.maximum(bands * _BAND_WORDS - margin, 0)
    ends = (bands + 1) * _BAND_WORDS + margin
    runs = run_bounds(starts > np.append(-1, ends[:-1]))
    return zip(starts[runs[:-1]].tolist(), ends[runs[1:] - 1].tolist())
