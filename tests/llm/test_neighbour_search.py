"""Test that learned partitions are balanced and that search meets its recall target against brute-force k-NN."""

import numpy as np
import pytest

from dayloom.llm.corpus import read_corpus_table
from dayloom.llm.neighbour_search import (
    build_index,
    nearest_neighbours,
    measure_recall_by_probes,
    search,
)
from dayloom.llm.queries import nearest_embeddings
from dayloom.llm.router import partition_graph, build_neighbour_graph
from tests.llm.corpora import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_id: int, k: int) -> list[tuple]:
    scores = {
        vec_id: float(np.dot(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(nearest_ids, 1)
    ]


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    return (
        rng.integers(-9, 10, (16, 12))[np.arange(n_rows) % 16]
        + rng.integers(-1, 2, (n_rows, 12))
        + 0.0
    )


def test_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_vectors(1024)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_neighbour_graph(points)
    partition_ids = partition_graph(points, graph, 3, seed=0)
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_meets_recall_target_on_sample_embeddings(spark, sample_dir):
    vectors = dict(
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = {
        (row[0], row[2])
        for query_id in vectors
        if query_id % 20 == 0
        for row in brute_force_knn(vectors, query_id, 20)
    }
    actual = nearest_embeddings(spark, sample_dir).collect()
    assert len(actual) == len(ground_truth)
    assert all(
        abs(row.score - np.dot(vectors[row.query_id], vectors[row.vec_id])) < 1e-12
        for row in actual
    )
    recall = np.mean([(row.query_id, row.vec_id) in ground_truth for row in actual])
    assert recall >= 0.9 and recall == pytest.approx(actual[0].trial_recall)


def test_clusters_need_few_probes_and_exhaustive_search_is_exact_with_ties_and_small_tiles(
    spark,
):
    vectors = dict(
        enumerate(
            [
                *make_clustered_vectors(600).tolist(),
                *make_clustered_vectors(1).tolist() * 300,
            ]
        )
    )
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, n_partitions=16, sample_rows=500)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert index.sizes.sum() == 900
    assert measure_recall_by_probes(index, queries_df, 5)[3] >= 0.95
    expected = [
        row
        for query_id in range(0, 900, 7)
        for row in brute_force_knn(vectors, query_id, 5)
    ]
    assert (
        sorted(search(index, queries_df, 5, n_visits=16, tile_rows=64).collect())
        == expected
    )
    assert (
        search(index, queries_df, 400, n_visits=1).count() == 400 * queries_df.count()
    )


def test_splitting_large_partitions_reduces_rows_scanned(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.integers(-90, 91, (128, 24))[np.arange(4096) % 128]
        + rng.integers(-3, 4, (4096, 24))
        + 0.0
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 67 = 0")
    expected = [
        brute_force_knn(vectors, query_id, 5) for query_id in range(0, 4096, 67)
    ]
    ground_truth = {row for neighbours in expected for row in neighbours}

    def measure_search_cost(index):
        n_probes = (
            int(np.searchsorted(measure_recall_by_probes(index, queries_df, 5), 0.95))
            + 1
        )
        return (
            n_probes,
            index.sizes[index.router.ranking(points[::67])[:, :n_probes]].sum(),
        )

    flat_index, split_index = (
        build_index(vectors_df, n_partitions=4, sample_rows=512, partition_rows=n)
        for n in (4096, 32)
    )
    assert (
        len(flat_index.sizes) == 4
        and 16 < len(split_index.sizes) <= 64
        and split_index.sizes.sum() == 4096
    )
    n_probes, n_scanned = measure_search_cost(split_index)
    assert n_scanned < measure_search_cost(flat_index)[1] / 3
    actual = {
        (row.query_id, row.vec_id)
        for row in search(split_index, queries_df, 5, n_probes).collect()
    }
    assert (
        np.mean(
            [(query_id, vec_id) in actual for query_id, _, vec_id, _ in ground_truth]
        )
        >= 0.95
    )
    assert (
        set(search(split_index, queries_df, 5, len(split_index.sizes)).collect())
        == ground_truth
    )


def test_partition_of_identical_vectors_is_not_split(spark):
    vectors_df = table(spark, enumerate([[1.0, 2.0]] * 400), VECTOR_SCHEMA)
    index = build_index(vectors_df, n_partitions=4, sample_rows=100, partition_rows=20)
    assert sorted(index.sizes) == [0, 0, 0, 400]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [9.0, None], [9.0, float("nan")], [float("inf"), 1.0]],
        10,
    )
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    actual = (
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), 20)
        .drop("trial_recall")
        .collect()
    )
    assert sorted(actual) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 3).count() == 0
