"""License notice detection at any position in a text, using only built-in Spark functions.

Texts are scanned in sliding windows of word shingles. Each template has a *stride*, its shingle
count rounded up to a power of two. Windows are two strides long and one stride apart, so any copy
of the template falls entirely within some window. MinHash LSH retrieves the candidate templates
for each window, and an exact containment check verifies them.

Shingles that appear in no template are dropped before a window is hashed. They cannot contribute
to containment, and dropping them only raises the collision probability of a true match.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from signalstate.folders import materialize, scratch
from signalstate.llm.frames import sanitize_text, broadcast_if_small
from signalstate.llm.license_notices import COMMON_NOTICES

_WORD = r"[\p{L}\p{N}]+"
_DOCUMENT = "doc_id", "content"


def template_table(
    spark: SparkSession, notices: Sequence[tuple[str, str]] = COMMON_NOTICES
) -> DataFrame:
    """Build a DataFrame of ``license`` and ``text`` from (license name, notice) pairs."""
    pairs = from_json(lit(json.dumps(notices)), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return df.select(col("pair")[0].alias("license"), col("pair")[1].alias("text"))


@dataclass(frozen=True)
class LicenseScanner:
    """Finds windows containing at least ``min_containment`` of a template's distinct shingles.

    Matching ignores case, punctuation and line breaks. The number of LSH bands is chosen so that
    even the least similar matching window is missed with probability at most ``miss_probability``.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    band_rows: int = 2
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The containment and the miss probability must lie between 0 and 1"
            )

    def bands(self, jaccard: float) -> int:
        """Return the number of LSH bands needed to retrieve a match at this Jaccard similarity."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(jaccard**self.band_rows))
        )

    def scan(self, docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
        """Return one row per document (``doc_id``, ``text``) and detected license.

        The columns are ``doc_id``, ``license``, ``containment``, ``n_shingles`` (number matched),
        ``first_word``, the exclusive ``end_word``, and ``best``, which is false if another
        license has an overlapping match with a higher score. If a license matches more than once,
        the match with the highest containment is kept, then the longest, then the earliest.

        Documents without a notice are omitted, and duplicate rows count once. Templates that are
        null or shorter than a shingle match nothing. ``templates`` defaults to ``COMMON_NOTICES``.
        """
        spark = docs.sparkSession
        with scratch(spark, "license-windows") as store:
            templates = template_table(spark) if templates is None else templates
            notices = store(self._prepare(templates))
            # Worst case: a full window with only the minimum number of matching shingles.
            jaccard = col("needed") / (
                2 * col("stride") + size("wanted") - col("needed")
            )
            stride_stats = (
                notices.groupBy("stride").agg(F.min("needed"), F.min(jaccard)).collect()
            )
            n_bands = self.bands(min((row[2] for row in stride_stats), default=0.5))

            windows = store(self._windows(docs, notices, stride_stats))
            index = store(
                self._banded(notices, "wanted", n_bands).select("band", "template")
            )
            probes = self._banded(
                windows.select("stride", "held").distinct(), "held", n_bands
            )
            candidates = probes.join(broadcast_if_small(index), "band").select(
                "held", "template"
            )
            matches = store(
                _verify_candidates(candidates.distinct().join(notices, "template"))
            )
            return materialize(
                self._report(windows.join(matches, ["stride", "held"])), "licenses"
            )

    def _shingles(self, words: Column) -> Column:
        count = greatest(size(words) - self.shingle_words + 1, lit(0))
        shifted = (
            F.slice(words, shift + 1, count) for shift in range(self.shingle_words)
        )
        return arrays_zip(*shifted)

    def _spelled(self, shingle: Column) -> Column:
        return concat_ws(" ", *(shingle[str(i)] for i in range(self.shingle_words)))

    def _prepare(self, templates: DataFrame) -> DataFrame:
        shingles = transform(self._shingles(_words()), self._spelled)
        df = (
            templates.select("license", shingles.alias("all"))
            .filter("size(all) > 0")
            .distinct()
        )
        distinct_shingles = array_distinct("all")
        return df.select(
            monotonically_increasing_id().alias("template"),
            "license",
            distinct_shingles.alias("wanted"),
            ceil(F.round(size(distinct_shingles) * self.min_containment, 9)).alias(
                "needed"
            ),
            F.pow(2, ceil(log2(size("all")))).cast("int").alias("stride"),
        )

    def _windows(
        self, docs: DataFrame, notices: DataFrame, stride_stats: list[Row]
    ) -> DataFrame:
        """Collect each window's template shingles as ``held``, dropping windows with too few."""
        hashes = notices.select(explode("wanted")).select(xxhash64("col").alias("hash"))
        # Use a generator so that the words and the content hash are computed once per text.
        tokenized = array(
            struct(xxhash64("text").alias("content"), _words().alias("words"))
        )
        ngrams = self._shingles(col("words"))
        shingles = (
            docs.select("doc_id", inline(tokenized))
            .select(*_DOCUMENT, posexplode(ngrams).alias("place", "parts"))
            .select(*_DOCUMENT, "place", self._spelled(col("parts")).alias("shingle"))
        )
        join_condition = xxhash64("shingle") == col("hash")
        hits = shingles.join(broadcast_if_small(hashes), join_condition, "left_semi")

        strides = array(*(struct(lit(row[0]), lit(row[1])) for row in stride_stats))
        last_window = floor(col("place") / col("stride"))
        return (
            hits.select(
                "*", inline(strides.cast("array<struct<stride: int, fewest: int>>"))
            )
            .withColumn("window", explode(array(last_window - 1, last_window)))
            .groupBy(*_DOCUMENT, "stride", "fewest", "window")
            .agg(collect_set(struct("place", "shingle")).alias("hits"))
            .withColumn("held", sort_array(array_distinct("hits.shingle")))
            .filter(size("held") >= col("fewest"))
            .drop("fewest", "window")
        )

    def _banded(self, df: DataFrame, shingles_col: str, n_bands: int) -> DataFrame:
        """Explode each row into one row per LSH ``band`` of its shingles' MinHash signature."""

        def hash_band(band: Column) -> Column:
            def minhash(row: int) -> Column:
                return array_min(
                    transform("hashes", lambda h: xxhash64(h, band, lit(row)))
                )

            return xxhash64("stride", band, *map(minhash, range(self.band_rows)))

        band_keys = transform(sequence(lit(1), lit(n_bands)), hash_band)
        hashed = df.withColumn("hashes", transform(shingles_col, lambda s: xxhash64(s)))
        return hashed.withColumn("band", explode(band_keys)).drop("hashes")

    def _report(self, matches: DataFrame) -> DataFrame:
        positions = F.filter(
            "hits", lambda hit: array_contains("found", hit.shingle)
        ).place
        match = struct(
            "containment",
            size("found").alias("n_shingles"),
            (-array_min(positions)).alias("earliness"),
            (array_max(positions) + self.shingle_words).alias("end_word"),
        )
        top_matches = matches.groupBy(*_DOCUMENT, "license").agg(
            F.max(match).alias("match")
        )
        df = top_matches.select("*", "match.*").withColumn(
            "first_word", -col("earliness")
        )

        def is_better_match(other: Column) -> Column:
            starts_before_end = -other.earliness < col("end_word")
            overlaps = starts_before_end & (other.end_word > col("first_word"))
            score = col("containment") * col("n_shingles")
            return overlaps & (other.containment * other.n_shingles > score)

        doc_matches = collect_list("match").over(Window.partitionBy(*_DOCUMENT))
        is_best = (~exists("rivals", is_better_match)).alias("best")
        return df.withColumn("rivals", doc_matches).select(
            "doc_id",
            "license",
            "containment",
            "n_shingles",
            "first_word",
            "end_word",
            is_best,
        )


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD), 0)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the (window shingles, template) pairs that meet the containment threshold."""
    intersection = array_intersect("held", "wanted")
    containment = (size(intersection) / size("wanted")).alias("containment")
    verified = candidates.filter(size(intersection) >= col("needed"))
    return verified.select(
        "stride", "held", "license", intersection.alias("found"), containment
    )
