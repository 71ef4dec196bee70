"""The corpus pipeline on planted cases. The credential in them is made up for the test."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def item(spark, tmp_path) -> str:
    """Write a single-item benchmark table to ``tmp_path`` and return the item's text."""
    text = prose(Random(1), 25)
    benchmark_df = table(spark, "item_id long, text string", [(1, text)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return text


def test_each_stage_affects_only_expected_documents(spark, folder, item, vocabulary):
    rng, languages = Random(2), list(SYLLABLES)
    clean = {n: prose(rng, 120, languages[n % 3]) for n in range(60)}
    injected = [
        *[(100, None), (101, "1 2 3"), (102, "")],
        *[
            (0, clean[0]),
            (200, clean[3]),
            (201, replace_random_words(rng, clean[6], 1)),
        ],
        (300, f"{prose(rng, 50)} {replace_random_words(rng, item, 2)}"),
        (None, f"{prose(rng, 30_000)} password: hunter2hunter2"),
    ]
    rows = [(n, text, languages[n % 3], "web", len(text)) for n, text in clean.items()]
    rows += [(n, text, None, None, None) for n, text in injected]
    docs_df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows))

    expected_ids = {row[0] for row in rows}
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = [{100, 101, 102}, {200, 201}, {300}, set()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = (folder / name).store(stage(spark, docs_df, folder.path))
        actual = docs_df.collect()
        expected_ids -= dropped_ids
        assert {
            row.doc_id for row in actual
        } == expected_ids and docs_df.dtypes == expected_dtypes
    assert len(actual) == len(expected_ids) and all(
        row.n_chars == len(row.text) for row in actual
    )
    assert_clashing_columns_preserved(actual)
    texts = {row.doc_id: row.text for row in actual}
    assert texts[None].endswith("password: [SECRET]") and clean.items() <= texts.items()

    chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, folder.path)
        .orderBy("start")
        .collect()
    )
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(c.ids for c in chunks if c.doc_id == doc_id), "<u4"
        )
        assert vocabulary.encoder().decode(token_ids[:-1]) == text


def test_pipeline_handles_empty_corpus(spark, tmp_path, item):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
