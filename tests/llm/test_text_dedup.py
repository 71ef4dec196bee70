"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, lit

from signalstate.folders import scratch
from signalstate.llm import buckets
from signalstate.llm.buckets import BlockSize
from signalstate.llm.components import connected_components
from signalstate.llm.kernels.probminhash import WeightedSets
from signalstate.llm.text_dedup import NearDuplicates
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    prose,
    brute_force_components,
    table,
    with_clashing_columns,
)


def make_near_duplicate_texts(rng: Random) -> list[str]:
    """Build copies on both sides of the similarity threshold, an edit chain and unrelated texts."""
    boilerplate = prose(rng, 8) + " "
    originals = prose(rng, 150), prose(rng, 120) + " " + boilerplate * 6
    texts = [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(40)
    ]
    chain = [prose(rng, 120)]
    for _ in range(6):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += chain + [boilerplate * 3 + prose(rng, 30) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block, broadcast_bytes", [(BlockSize(), 2**25), (BlockSize(rows=6), -1)]
)
def test_classes_match_brute_force_across_block_and_broadcast_settings(
    spark, monkeypatch, block, broadcast_bytes
):
    monkeypatch.setattr("signalstate.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = make_near_duplicate_texts(Random(1))
    sets = WeightedSets.of(pa.array(texts), 5)
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if sets.similarity(a, sets, b) >= 0.8 - 1e-9]
    expected = brute_force_components(len(texts), edges)
    assert 35 < len(set(expected)) < 80

    result_df = (
        NearDuplicates(block=block).classify(documents(spark, texts)).orderBy("doc_id")
    )
    rows = [(row.class_id, row.class_size) for row in result_df.collect()]
    assert rows == [(label, expected.count(label)) for label in expected]


def test_deduplicate_keeps_one_row_per_class_for_edge_cases(spark):
    rng = Random(2)
    long_text = prose(rng, 150_000)
    first = prose(rng, 50)
    second = prose(rng, 50)
    rows = [
        *[(1, None), (2, ""), (3, "?!"), (4, "Two words"), (5, "two, WORDS.")],
        *[(7, long_text), (6, replace_random_words(rng, long_text, 100))],
        *[(8, first), (8, first), (8, first.upper()), (None, first), (8, second)],
        *[(None, "no id at all"), (None, "no id at all")],
    ]
    docs_df = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    result_df = NearDuplicates().deduplicate(docs_df)
    result_rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in result_rows] == [None, 1, 3, 4, 6, 8, 8]
    assert result_df.columns == docs_df.columns
    assert_clashing_columns_preserved(result_rows)


def test_empty_input_has_no_classes(spark):
    assert NearDuplicates().classify(documents(spark, [])).collect() == []


def test_large_existing_cluster_is_not_compared_with_itself(spark):
    members_df = spark.range(30_000).select(
        lit(1).alias("bucket"),
        col("id").alias("node"),
        least("id", lit(5)).alias("circle"),
        lit(1).alias("n_bytes"),
    )
    tiles_df = (
        buckets.assign_tiles(members_df, BlockSize(rows=128))
        .groupBy("low", "high")
        .count()
    )
    sizes = [row["count"] for row in tiles_df.collect()]
    assert max(sizes) < 2 * 128 and sum(sizes) < 32_000


def test_connected_components_of_path_star_and_isolated_nodes(spark):
    rng = Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 190)),
        (195, 195),
    ]
    with scratch(spark, "test") as store:
        result_df = connected_components(
            table(spark, "node long, other long", edges * 2), store
        )
        labels = dict(result_df.collect())
    assert [labels.get(node, node) for node in range(200)] == brute_force_components(
        200, edges
    )
