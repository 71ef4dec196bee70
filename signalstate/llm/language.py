"""Word-level language identification, aggregated to a prediction per document.

A conditional random field combines each word's affix, character n-gram and lexicon features with
a transition cost for switching language. A quotation in another language therefore gets its own
label, while a short ambiguous word takes the label of its neighbours.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from signalstate.llm.frames import sanitize_text
from signalstate.llm.kernels.arrays import (
    changes,
    list_array,
    row_indices,
    concat_ranges,
    run_bounds,
)
from signalstate.llm.kernels.crf import WordTagger
from signalstate.llm.kernels.words import split_words
from signalstate.llm.tasks import Columns, annotate

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_COLUMNS = (
    "lang_pred string, score double, "
    "lang_runs array<struct<lang: string, first_word: long, n_words: long>>"
)
# Oversample to allow for approximate counts and sampling variance; extra rows are discarded.
_OVERSAMPLING, _SPARE_TEXTS = 1.5, 30


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language identification model. If fitted on no texts, it has no ``tagger`` or languages."""

    languages: tuple[str, ...]
    tagger: WordTagger | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        texts_per_language: int = 500,
        excerpt_chars: int = 2000,
        max_languages: int = 256,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Training uses a bounded sample: for each language, the middle ``excerpt_chars`` of at most
        ``texts_per_language`` distinct texts, selected by content hash. Raises ``ValueError`` if
        there are more than ``max_languages`` labels, which likely indicates bad input.
        """
        sample = _sample_per_language(
            labelled_df, texts_per_language, excerpt_chars, max_languages, seed
        )
        texts = sample["text"].combine_chunks()
        has_words = np.diff(split_words(texts, digits=False).bounds) > 0
        if not has_words.any():
            return cls((), None)
        languages, labels = np.unique(
            sample["lang"].to_numpy()[has_words], return_inverse=True
        )
        words = split_words(texts.filter(has_words), digits=False)
        return cls(tuple(languages), WordTagger.train(words, labels, seed))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_runs`` columns based only on ``text``.

        ``lang_pred`` is the language with the largest expected fraction of words, with ties broken
        alphabetically, and ``score`` is that fraction. ``lang_runs`` lists the spans of consecutive
        words with the same most probable language. If the text is null or has no letters, or the
        model is untrained, the result is ``und`` with score 0 and no runs.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(docs, partial(_predict, model), _COLUMNS, text=sanitize_text())

    def filter(
        self, docs: DataFrame, min_score: float = 0.5, languages: Sequence[str] = ()
    ) -> DataFrame:
        """Return input rows scoring at least ``min_score``, limited to ``languages`` if given."""
        is_allowed = col("lang_pred").isin(*(languages or self.languages))
        scored_df = self.predict(docs.select(struct("*").alias("row"), "text"))
        return scored_df.filter(is_allowed & (col("score") >= min_score)).select(
            "row.*"
        )


def _sample_per_language(
    labelled_df: DataFrame,
    sample_size: int,
    excerpt_chars: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    """Sample excerpts from the texts with the lowest content hashes in each language.

    Hashes are uniform, so each language's threshold can be estimated from its text count. This
    avoids sorting an entire language in a single task.
    """
    df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    sample_key = xxhash64(lit(seed), "text") / 2.0**64 + 0.5
    df = df.filter(col("text").rlike(_LETTER)).withColumn("draw", sample_key)
    counts = (
        df.groupBy("lang").agg(approx_count_distinct("draw")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The rows have more than {max_languages} languages")
    if not counts:
        return df.limit(0).toArrow()

    n_target = _OVERSAMPLING * sample_size + _SPARE_TEXTS
    fractions = create_map(
        *(lit(item) for lang, n in counts for item in (lang, n_target / n))
    )
    start = greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    excerpt = substring("text", start, excerpt_chars)
    sampled_df = df.filter(col("draw") <= fractions[col("lang")]).withColumn(
        "text", excerpt
    )
    sample = (
        sampled_df.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    bounds = run_bounds(changes(sample["lang"].to_numpy()))
    return sample.take(
        concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), sample_size))
    )


def _predict(model: Broadcast, batch: pa.RecordBatch) -> Columns:
    identifier: LanguageIdentifier = model.value
    languages = np.array([*identifier.languages, UNDETERMINED], object)
    if identifier.tagger is None:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_runs": []}
        return {name: [value] * len(batch) for name, value in defaults.items()}

    has_letters = pc.match_substring_regex(batch["text"], _LETTER)
    words = split_words(pc.if_else(has_letters, batch["text"], ""), digits=False)
    marginals = identifier.tagger.label(words)
    rows = row_indices(words.bounds)
    counts = np.diff(words.bounds)
    expected = np.column_stack(
        [np.bincount(rows, column, len(batch)) for column in marginals.T]
    )

    labels = marginals.argmax(axis=1)
    runs = run_bounds(changes(labels) | changes(rows))
    starts = runs[:-1]
    fields = (
        pa.array(languages[labels[starts]], pa.string()),
        starts - words.bounds[rows[starts]],
    )
    field_names = "lang", "first_word", "n_words"
    records = pa.StructArray.from_arrays([*fields, np.diff(runs)], field_names)
    return {
        "lang_pred": languages[np.where(counts > 0, expected.argmax(axis=1), -1)],
        "score": np.minimum(expected.max(axis=1) / np.maximum(counts, 1), 1.0).round(4),
        "lang_runs": list_array(records, np.searchsorted(starts, words.bounds)),
    }
