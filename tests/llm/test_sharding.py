"""Test that shard assignments are balanced and deterministic, with contiguous slots."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, md5

from signalstate.llm import jobs, sharding
from signalstate.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, weight long"
KEYS = ["text", "doc_id"]


def assert_balanced(rows, sizes: list[int], n_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row, size in zip(rows, sizes):
        shard_sizes[row.shard] += size
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(n_shards))
    assert all(
        abs(shard_sizes[shard] - sum(sizes) / n_shards) < max(sizes)
        for shard in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    rows = [(doc_id, f"text {doc_id}", rng.randint(1, 60)) for doc_id in range(1000)]
    rows += [(doc_id, "one text", 30) for doc_id in range(1000)] + [
        (7, "one row", 30)
    ] * 1000
    rng.shuffle(rows)
    return rows + [(None, None, None), (None, "", -4)]


def test_balances_skewed_and_edge_case_rows_regardless_of_partitioning(spark):
    docs_df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, make_skewed_rows()))
    actual = assign_shards(docs_df.repartition(12), 7, col("weight"), KEYS).collect()
    assert_balanced(actual, [max(row.weight or 1, 1) for row in actual], 7)
    assert_clashing_columns_preserved(actual)
    coalesced_rows = assign_shards(
        docs_df.coalesce(1), 7, col("weight"), KEYS, range_bytes=500
    ).collect()
    assert len(actual) == len(make_skewed_rows()) and Counter(
        coalesced_rows
    ) == Counter(actual)


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    keys_df = spark.range(8000).select(md5(col("id").cast("string")).alias("key"))
    ranges = sharding._balanced_ranges(
        keys_df.withColumn("size", lit(1)), 1, range_bytes=200
    )
    assert sum(key_range.rows for key_range in ranges) == 8000
    assert max(key_range.bytes for key_range in ranges) <= 400


def test_handles_empty_input_and_oversized_row(spark):
    assert (
        assign_shards(
            table(spark, DOCUMENT_SCHEMA, []), 4, col("weight"), KEYS
        ).collect()
        == []
    )
    docs_df = table(spark, DOCUMENT_SCHEMA, [(1, "x" * 2_000_000, 10**15), (2, "b", 1)])
    actual = assign_shards(docs_df, 100_000, col("weight"), KEYS).collect()
    assert_balanced(actual, [row.weight for row in actual], 100_000)


def test_writes_sample_corpus_as_one_sorted_file_per_shard(spark, corpus_dir, tmp_path):
    assignments_df = jobs.shard_assignments(spark, corpus_dir)
    rows = assignments_df.collect()
    assert_balanced(rows, [row.size for row in rows], 16)
    write_shards(assignments_df, str(tmp_path / "shards"))
    slots_by_file = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert len(slots_by_file) == 16 and sum(map(len, slots_by_file)) == 1000
    assert all(slots == list(range(len(slots))) for slots in slots_by_file)
