"""Test embedding duplicate pairs and components against the full cosine similarity matrix."""

import math

import duckdb
import numpy as np
import pytest

from signalstate.llm import jobs
from signalstate.llm.buckets import BlockSize
from signalstate.llm.definitions import EMBEDDING_DUPLICATES_SQL
from signalstate.llm.embedding_dedup import EmbeddingDuplicates
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    brute_force_components,
    table,
    with_clashing_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_embeddings() -> np.ndarray:
    """Generate dense and near-threshold clusters, an arc, exact duplicates and random vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(3, 24))
    arc = np.zeros((6, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(6) * 0.3), np.sin(np.arange(6) * 0.3)
    groups = [
        centroids[0] + rng.normal(0, 0.05, (120, 24)),
        centroids[1] + rng.normal(0, 0.22, (80, 24)),
        np.tile(centroids[2], (5, 1)) * [[1], [1], [1], [7], [-1]],
        arc,
        rng.normal(size=(100, 24)),
    ]
    return rng.permutation(np.vstack(groups))


def test_links_and_components_match_brute_force_with_small_blocks(spark):
    vectors = make_clustered_embeddings()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = brute_force_components(len(vectors), np.argwhere(adjacency))

    embeddings_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    deduplicator = EmbeddingDuplicates(miss_probability=1e-7, block=BlockSize(rows=16))
    actual = deduplicator.classify(embeddings_df).orderBy("vec_id").collect()
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == labels
    assert [row.kept for row in actual] == [
        label == i for i, label in enumerate(labels)
    ]


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(make_clustered_embeddings().tolist()),
        (900, None),
        (901, [0.0] * 24),
    ]
    embeddings_df = table(spark, "vec_id long, embedding array<float>", rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as connection:
        files = f"{tmp_path}/embeddings.parquet/*.parquet"
        connection.read_parquet(files).create_view("embeddings")
        expected = connection.sql(EMBEDDING_DUPLICATES_SQL).fetchall()
    assert sorted(jobs.embedding_duplicates(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 1.0]), (20, [1.0, 1.0]), (None, [1e300, 1e300])],
        *[(21, [1.0]), (22, [1.0, 1.0, 0.0])],
    ]
    result_df = EmbeddingDuplicates().classify(
        with_clashing_columns(table(spark, EMBEDDING_SCHEMA, rows))
    )
    actual = result_df.orderBy("vec_id").collect()
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in actual] == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True), (20, 2, 20, True), (21, 0, 21, True), (22, 0, 22, True)],
    ]
    assert_clashing_columns_preserved(actual)


def test_empty_input_has_no_components(spark):
    assert (
        EmbeddingDuplicates().classify(table(spark, EMBEDDING_SCHEMA, [])).collect()
        == []
    )


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**7, 10**11])
def test_lsh_parameters_bound_miss_probability_and_bucket_size(n_vectors):
    hyperplanes = EmbeddingDuplicates().hyperplanes(n_vectors)
    collision_probability = (1 - math.acos(0.95) / math.pi) ** hyperplanes.bits
    assert (1 - collision_probability) ** hyperplanes.tables <= 1e-4
    assert n_vectors / 2**hyperplanes.bits <= EmbeddingDuplicates.bucket_rows
