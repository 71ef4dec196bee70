"""Test language identification on held-out texts."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from signalstate.llm import jobs
from signalstate.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = Random(1)
    rows = [
        (prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled words", None)]
    return LanguageIdentifier.fit(
        table(spark, LABELLED_SCHEMA, rows), texts_per_language=30
    )


def test_predicts_word_level_languages_in_code_switched_text(spark, identifier):
    rng = Random(2)
    language_orders = [rng.sample(list(SYLLABLES), 3) for _ in range(40)]
    doc_segments = [
        [(lang, rng.randint(3, 25)) for lang in order] for order in language_orders
    ]
    texts = [
        " ".join(prose(rng, size, lang) for lang, size in segments)
        for segments in doc_segments
    ]
    predictions = (
        identifier.predict(documents(spark, texts)).orderBy("doc_id").collect()
    )
    expected = [
        lang
        for segments in doc_segments
        for lang, size in segments
        for _ in range(size)
    ]
    actual = [
        run.lang
        for row in predictions
        for run in row.lang_runs
        for _ in range(run.n_words)
    ]
    assert sum(a == b for a, b in zip(expected, actual, strict=True)) > 0.98 * len(
        expected
    )
    assert identifier.languages == tuple(SYLLABLES)
    assert (identifier.tagger.transitions.argmax(axis=1) == range(3)).all()


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, identifier
):
    rng = Random(3)
    long_text = f"{prose(rng, 20_000, 'aa')} {prose(rng, 40_000, 'bb')}"
    texts = [None, "", "12 + 3 😀 ́", long_text, "eau" * 50_000]
    predictions = (
        identifier.predict(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "bb", "cc"]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 2 / 3, 1], abs=0.02
    )


def test_filter_keeps_high_confidence_rows_unchanged(spark, identifier):
    rng = Random(4)
    multilingual = " ".join(prose(rng, 30, lang) for lang in SYLLABLES)
    monolingual = prose(rng, 30)
    rows = [
        (1, None),
        (2, multilingual),
        (None, monolingual),
        (None, monolingual),
        (3, prose(rng, 30, "cc")),
    ]
    docs_df = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    docs_df = docs_df.withColumn("score", lit("mine"))
    actual = identifier.filter(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.score) for row in actual] == [
        (n, "mine") for n in (None, None, 3)
    ]
    assert_clashing_columns_preserved(actual)
    assert [
        row.doc_id for row in identifier.filter(docs_df, languages=["cc"]).collect()
    ] == [3]


def test_fit_and_predict_handle_empty_input(spark, identifier):
    empty_model = LanguageIdentifier.fit(table(spark, LABELLED_SCHEMA, []))
    assert empty_model.predict(documents(spark, ["words"])).first().lang_pred == "und"
    assert identifier.predict(documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels_df = jobs.read_table(spark, corpus_dir, "documents").select("doc_id", "lang")
    predictions_df = jobs.document_languages(spark, corpus_dir)
    rows = predictions_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert 200 < len(rows) < 300
    assert sum(row.lang == row.lang_pred for row in rows) > 0.97 * len(rows)
