"""Test decontamination against brute-force alignment of every item with every full document."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from signalstate.llm import decontamination, jobs
from signalstate.llm.decontamination import Decontaminator
from signalstate.llm.kernels.alignment import align
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def perturb_text(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` words, delete one and insert two."""
    tokens = replace_random_words(rng, text, n_edits).split()
    del tokens[rng.randrange(len(tokens))]
    tokens.insert(rng.randrange(len(tokens)), prose(rng, 2, "cc"))
    return " ".join(tokens)


def perturb_keeping_one_ngram(rng: Random, passage: list[str]) -> str:
    """Replace every third word starting at the fifth, leaving only one 4-gram intact."""
    tokens = list(passage)
    tokens[4::3] = prose(rng, len(tokens[4::3]), "bb").split()
    return " ".join(tokens)


def brute_force_leaks(texts: list[str], items: list[str]) -> dict:
    """Return the alignment score and word span of each leak, keyed by (doc_id, item_id)."""
    leaks = {}
    for doc_id, text in enumerate(map(words, texts)):
        for item_id, item in enumerate(map(words, items)):
            alignment = align(np.array(item), np.array(text))
            if alignment.score >= min(26, 1.2 * len(item)):
                leaks[doc_id, item_id] = tuple(alignment)
    return leaks


def assert_leaks(scanned_df: DataFrame, expected: dict) -> None:
    """Assert that each document has exactly the expected leaks, once each, in item ID order."""
    actual = [
        ((row.doc_id, leak.item_id), (leak.score, leak.first_word, leak.end_word))
        for row in sorted(scanned_df.filter("contaminated").collect())
        for leak in row.leaks
    ]
    assert len(actual) == len(expected)
    assert actual == sorted(expected.items())


@pytest.mark.parametrize("filter_cells", [2**21, 2])
def test_leaks_match_brute_force_even_with_saturated_prefilter(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = Random(1)
    prefix = "which of the following is"
    items = [f"{prefix} {prose(rng, size)}" for size in (10, 20, 40, 60)]
    passages = [
        perturb_text(rng, item, n_edits) for item in items for n_edits in (0, 1, 3)
    ]
    passages += [
        items[0].upper().replace(" ", ",\n"),
        " ".join(items[3].split()[20:35]),
    ]
    passages += [f"{items[1]} {prose(rng, 90)} {items[2]}", *[prefix] * 30]
    texts = [f"{prose(rng, rng.randint(0, 60))} {p} {prose(rng, 20)}" for p in passages]

    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(words, items)):
            score = align(np.array(item), np.array(words(text))).score
            if score >= min(26, 1.2 * len(item)):
                expected[doc_id, item_id] = score
    scanned_df = Decontaminator().scan(
        documents(spark, texts), table(spark, ITEM_SCHEMA, enumerate(items))
    )
    rows = scanned_df.collect()
    assert {
        (r.doc_id, leak.item_id): leak.score for r in rows for leak in r.leaks
    } == expected
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert len(expected) >= 15


@pytest.mark.parametrize("n_unrelated", [0, 20_000])
def test_detects_excerpts_alongside_full_copies_at_any_corpus_size(spark, n_unrelated):
    # The items, their copies and the corrupted excerpts are synthetic test data.
    rng = Random(4)
    items = [prose(rng, 60), prose(rng, 60)]
    frequent_excerpt, rare_excerpt = (item.split()[20:40] for item in items)
    passages = [*items, *[" ".join(frequent_excerpt)] * 40, " ".join(rare_excerpt)]
    passages.append(perturb_keeping_one_ngram(rng, items[0].split()[20:]))
    texts = [f"{prose(rng, rng.randint(0, 60))} {p} {prose(rng, 20)}" for p in passages]
    unrelated_df = spark.range(-n_unrelated, 0).selectExpr(
        "id", "concat('unrelated note ', id)"
    )
    docs_df = documents(spark, texts).union(unrelated_df)

    expected = brute_force_leaks(texts, items)
    assert len(expected) == len(texts)
    assert_leaks(
        Decontaminator().scan(docs_df, table(spark, ITEM_SCHEMA, enumerate(items))),
        expected,
    )


@pytest.mark.parametrize(
    "n_items, broadcast", [(32, True), (33, True), (300, True), (300, False)]
)
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, n_items, broadcast
):
    if not broadcast:
        monkeypatch.setattr("signalstate.llm.frames.MAX_BROADCAST_BYTES", -1)
    # The items, their copies and the corrupted excerpts are synthetic test data.
    rng = Random(5)
    shared_passage = prose(rng, 54)
    items = [
        f"{prose(rng, n % 3)} {shared_passage} {prose(rng, 6)}" for n in range(n_items)
    ]
    tokens = shared_passage.split()
    contaminated = [
        shared_passage,
        items[0],
        " ".join(tokens[20:33]),
        perturb_keeping_one_ngram(rng, tokens),
    ]
    contaminated.append(
        f"{' '.join(tokens[:15])} {prose(rng, 500, 'cc')} {perturb_text(rng, shared_passage, 2)}"
    )
    passages = [*contaminated, " ".join(tokens[20:32])]
    texts = [f"{prose(rng, 30, 'cc')} {p} {prose(rng, 20, 'cc')}" for p in passages]

    expected = brute_force_leaks(texts, items)
    assert len(expected) == len(contaminated) * n_items
    scanned_df = Decontaminator().scan(
        documents(spark, texts), table(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert_leaks(scanned_df, expected)


def test_filter_handles_frequently_leaked_item_and_edge_case_rows(spark):
    rng = Random(2)
    item = prose(rng, 20)
    long_text = prose(rng, 150_000)
    clean = [
        (1, None),
        (2, ""),
        (None, "too short to count"),
        (3, long_text),
        (3, long_text),
    ]
    contaminated = [
        (3, f"{long_text} {item}"),
        (None, item),
        *((n, f"{n} {item}") for n in range(10, 300)),
    ]
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(None, item), (None, item), (1, None), (2, clean[2][1])]
    )
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string", clean + contaminated)
    )
    result_df = Decontaminator().filter(docs_df, with_clashing_columns(benchmark_df))
    actual = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == [None, 1, 2, 3, 3]
    assert result_df.columns == docs_df.columns
    assert_clashing_columns_preserved(actual)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, prose(Random(3), 20))])
    assert Decontaminator().scan(documents(spark, []), benchmark_df).collect() == []
    assert (
        Decontaminator()
        .filter(documents(spark, ["a b c d"]), benchmark_df.limit(0))
        .count()
        == 1
    )


def test_job_finds_verbatim_items_in_sample_corpus(spark, corpus_dir):
    read_table = jobs.read_table
    docs, items = (
        {
            row[0]: " ".join(words(row.text))
            for row in read_table(spark, corpus_dir, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    expected = {
        doc_id: sum(item in text for item in items.values())
        for doc_id, text in docs.items()
    }
    actual = jobs.benchmark_leaks(spark, corpus_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.n_items for row in actual} == expected
    )
