"""Test repeated substring removal against a brute-force count of every byte window."""

from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from signalstate.llm import jobs
from signalstate.llm.frames import per_key
from signalstate.llm.repeats import RepeatRemover
from signalstate.llm.tasks import map_stream
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[s : s + min_bytes]
        for data in encoded
        for s in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        results.append(
            (
                bytes(compress(data, keep_mask)),
                sum(not keep for keep, _ in groupby(keep_mask)),
            )
        )
    return results


def outcome(rows) -> list[tuple[bytes, int]]:
    return [(bytes(row.remainder), len(row.repeats)) for row in rows]


@pytest.mark.parametrize(
    "remover",
    [
        RepeatRemover(min_bytes=40),
        RepeatRemover(
            min_bytes=40, shard_bytes=300, merge_bytes=2000, max_home_bytes=1000
        ),
        RepeatRemover(min_bytes=9),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, remover):
    rng = Random(1)
    passage = prose(rng, 20, "cc")
    original = prose(rng, 200)
    texts = [
        *(f"{prose(rng, 15)} {passage} {prose(rng, 15)}" for _ in range(60)),
        *(replace_random_words(rng, original, 10) for _ in range(5)),
        *("".join(rng.choices("xy", k=300)) for _ in range(5)),
        *[
            "z" * 40,
            "w" * 41,
            "ab" * 400,
            passage[:30],
            passage[30:],
            "é" * 19,
            "é" * 19,
        ],
    ]
    actual = remover.remove(documents(spark, texts)).orderBy("doc_id").collect()
    assert outcome(actual) == brute_force_remove_repeats(texts, remover.min_bytes)


def test_many_near_duplicates_do_not_cause_partition_skew(spark, monkeypatch):
    rng, partition_sizes = Random(3), []
    original = prose(rng, 500)
    texts = [replace_random_words(rng, original, 3) for _ in range(150)]

    def spy_map_stream(chunks_df, *args):
        sizes_df = chunks_df.groupBy("home").agg(F.sum(length("text")))
        partition_sizes.extend(size for _, size in sizes_df.collect())
        return map_stream(chunks_df, *args)

    monkeypatch.setattr("signalstate.llm.repeats.map_stream", spy_map_stream)
    cleaned_df = RepeatRemover(max_home_bytes=30_000).remove(documents(spark, texts))
    assert outcome(
        cleaned_df.orderBy("doc_id").collect()
    ) == brute_force_remove_repeats(texts, 200)
    assert max(partition_sizes) <= 30_000 < sum(map(len, texts)) / 15


def test_frequent_passage_does_not_cause_per_byte_join_fanout(spark, monkeypatch):
    rng, join_counts = Random(4), []
    passage = prose(rng, 100, "cc")
    # Each suffix follows the passage in only two texts, which are rarely in the same block.
    suffixes = [prose(rng, 6) for _ in range(300)] * 2
    texts = [f"{prose(rng, 6)} {passage} {suffix}" for suffix in suffixes]

    def spy_per_key(anchor_runs_df, *args):
        assignments_df = per_key(anchor_runs_df, *args)
        join_counts.append(
            anchor_runs_df.join(assignments_df.filter("twice"), "anchor").count()
        )
        return assignments_df

    monkeypatch.setattr("signalstate.llm.repeats.per_key", spy_per_key)
    cleaned_df = RepeatRemover(max_home_bytes=300_000).remove(documents(spark, texts))
    assert outcome(
        cleaned_df.orderBy("doc_id").collect()
    ) == brute_force_remove_repeats(texts, 200)
    assert len(join_counts) == 2
    assert sum(join_counts) < sum(map(len, texts)) / 8


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    rng = Random(2)
    long_text = prose(rng, 40_000)
    duplicate_text = prose(rng, 9_000)
    short_text = prose(rng, 80)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, long_text),
            (3, long_text[70_000:70_200]),
            (4, long_text[100_000:100_199]),
        ],
        *[
            (None, duplicate_text),
            (None, duplicate_text),
            (5, short_text + short_text),
            (6, "a" * 100_000),
        ],
    ]
    docs_df = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    actual = RepeatRemover().remove(docs_df.coalesce(1)).collect()
    assert len(actual) == len(rows)
    assert outcome(actual) == brute_force_remove_repeats(
        [row.text for row in actual], 200
    )
    assert_clashing_columns_preserved(actual)


def test_empty_input_has_no_repeats(spark):
    assert RepeatRemover().remove(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    docs = jobs.read_table(spark, corpus_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            n := len(doc.text.encode()),
            n - len(remainder),
            n_spans,
            sha256(remainder).hexdigest(),
        )
        for doc, (remainder, n_spans) in zip(
            docs, brute_force_remove_repeats([doc.text for doc in docs], 200)
        )
    ]
    assert sorted(jobs.repeated_bytes(spark, corpus_dir).collect()) == expected
