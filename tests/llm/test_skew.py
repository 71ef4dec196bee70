"""Heavily duplicated keys do not skew a single task when results are too large to broadcast."""

from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from signalstate.llm.buckets import BlockSize
from signalstate.llm.embedding_dedup import EmbeddingDuplicates
from signalstate.llm.frames import per_key, lookup_texts
from signalstate.llm.text_dedup import NearDuplicates
from tests.llm.corpus import table


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins and lower the AQE skew thresholds to suit small tables."""
    monkeypatch.setattr("signalstate.llm.frames.MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def flood(spark) -> DataFrame:
    """Return skewed documents with 20 distinct texts, the last of which fills nearly all rows."""
    key = least("id", lit(19))
    df = spark.range(12_000, numPartitions=4)
    return df.select(
        col("id").alias("doc_id"), key.alias("key"), F.hex(key).alias("text")
    )


def get_final_plan(df: DataFrame, expected_count: int) -> str:
    assert len(df.collect()) == expected_count
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_lookup_texts_deduplicates_before_shuffle(spark, flood):
    plan = get_final_plan(lookup_texts(flood, spark.range(15, 25).toDF("key")), 5)
    assert "Exchange" not in plan.partition("partial_first")[2].partition("Range")[0]


def test_join_to_per_key_aggregate_uses_skew_join(flood):
    joined_df = flood.join(per_key(flood, "key", count("*")), "key")
    assert "SortMergeJoin(skew=true)" in get_final_plan(joined_df, 12_000)


def test_deduplicate_handles_skew_in_every_sort_merge_join(flood):
    plan = get_final_plan(NearDuplicates().deduplicate(flood), 20)
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") > 0


def test_finds_all_links_in_oversized_and_regular_buckets_without_broadcast(spark):
    rng = np.random.default_rng(0)
    groups = np.repeat(np.arange(4), [30, 2, 1, 1])
    vectors = np.eye(16)[groups] + rng.normal(0, 0.01, (len(groups), 16))
    df = table(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    result_df = (
        EmbeddingDuplicates(block=BlockSize(rows=8)).classify(df).orderBy("vec_id")
    )
    expected = [(29, 0)] * 30 + [(1, 30)] * 2 + [(0, 32), (0, 33)]
    assert result_df.select("n_links", "component_id").collect() == expected
