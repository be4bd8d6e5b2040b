"""Tests that embedding LSH has high recall at the threshold and verification rejects pairs below it."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows
from wharfline.llm import linking
from wharfline.llm.embedding_dedup import (
    CrossPolytopeIndex,
    cluster_embeddings,
    hadamard_transform,
)
from wharfline.llm.queries import embedding_duplicates
from wharfline.session import settings


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(ids, vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    return find_connected_components(
        {n: set(np.array(ids)[row].tolist()) - {n} for n, row in zip(ids, adjacency)}
    )


def generate_vector_pairs(cosine, num_pairs, dim, seed):
    base, orthogonal = map(
        unit, np.random.default_rng(seed).normal(size=(2, num_pairs, dim))
    )
    orthogonal = unit(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(np.kron(h2, h2), h2) / math.sqrt(8)
    )


def test_sample_embedding_clusters_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    vectors = np.array([row["embedding"] for row in rows])
    expected = brute_force_clusters([row["vec_id"] for row in rows], vectors)
    assert_same_rows(embedding_duplicates(spark, sample_dir), expected)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    vectors = np.concatenate(
        [
            *generate_vector_pairs(0.950001, 500, 64, 1),
            *generate_vector_pairs(0.949999, 500, 64, 2),
        ]
    )
    actual = (
        cluster_embeddings(embeddings(spark, enumerate(vectors)))
        .orderBy("vec_id")
        .collect()
    )
    assert sum(row.n_links for row in actual[:1000]) >= 990
    assert not any(row.n_links for row in actual[1000:])


@pytest.mark.parametrize(("vectors", "length"), [(10, 8), (10**6, 300), (10**10, 64)])
def test_recall_holds_across_table_sizes_and_dimensions(vectors, length):
    index = CrossPolytopeIndex.tuned(vectors, 0.95, recall=0.99, probes=8)
    left_keys, right_keys = (
        index.keys(side).reshape(400, -1, 8)
        for side in generate_vector_pairs(0.95, 400, length, 3)
    )
    collisions = (left_keys == right_keys[:, :, :1]) | (
        right_keys == left_keys[:, :, :1]
    )
    assert (
        collisions.any(axis=(1, 2)).mean()
        >= 0.97
        > collisions[:, :, 0].any(axis=1).mean()
    )


def test_tiling_large_cluster_preserves_all_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    near_duplicates = rng.normal(size=64) + 0.22 * rng.normal(size=(300, 64))
    vectors = rng.permutation(
        [*near_duplicates, *[near_duplicates[0]] * 100, *rng.normal(size=(200, 64))]
    )
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 50)
    clusters_df = cluster_embeddings(embeddings(spark, enumerate(vectors)))
    assert_same_rows(clusters_df, brute_force_clusters(range(600), vectors))


def test_dense_cluster_with_noisy_duplicates_preserves_all_links(spark, monkeypatch):
    rng = np.random.default_rng(6)
    noise = np.linspace(0, 0.35, 300)[:, None] * rng.normal(size=(300, 64))
    near_duplicates = rng.normal(size=64) + noise
    vectors = np.concatenate([near_duplicates, near_duplicates[::7]])
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 40)
    clusters_df = cluster_embeddings(embeddings(spark, enumerate(vectors)))
    assert_same_rows(clusters_df, brute_force_clusters(range(len(vectors)), vectors))


def test_counts_dense_cluster_links_without_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_compare = CrossPolytopeIndex.compare

    def count_and_compare(index, vectors, rows, columns):
        comparison_count.add(len(rows) * len(columns))
        return original_compare(index, vectors, rows, columns)

    rng = np.random.default_rng(7)
    vectors = rng.normal(size=64) + 0.01 * rng.normal(size=(3000, 64))
    monkeypatch.setattr(CrossPolytopeIndex, "compare", count_and_compare)
    clusters_df = cluster_embeddings(embeddings(spark, enumerate(vectors)))
    assert_same_rows(clusters_df, [(n, 2999, 0, n == 0) for n in range(3000)])
    assert 0 < comparison_count.value < 10 * len(vectors)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_small_clusters_preserve_links_across_batch_boundaries(spark, batch_rows):
    rng = np.random.default_rng(5)
    centroids = np.repeat(rng.normal(size=(60, 64)), rng.integers(1, 12, 60), axis=0)
    vectors = rng.permutation(centroids + 0.2 * rng.normal(size=centroids.shape))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        clusters_df = cluster_embeddings(embeddings(spark, enumerate(vectors)))
        assert_same_rows(
            clusters_df, brute_force_clusters(range(len(vectors)), vectors)
        )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1.1e-300]),
        (2, [1e-300, 1.1e-300]),
        (3, [1, 1, 0]),
    ]
    rows += [
        (4, [1.0] * 20_000),
        (5, [2.0] * 20_000),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    expected += [(n, 0, n, True) for n in (3, None, *range(10, 22))]
    assert_same_rows(cluster_embeddings(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert not cluster_embeddings(embeddings(spark, [])).collect()
