"""Test cross-polytope LSH deduplication against a brute-force reference."""

import numpy as np
import pytest

from dayloom.llm.embedding_dedup import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(0)
    base, unrelated = l2_normalize(rng.normal(size=(2, 4000, 64)))
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * l2_normalize(
        unrelated - (base * unrelated).sum(axis=1, keepdims=True) * base
    )
    a, b, c = (
        CrossPolytopeLSH().buckets(vectors, np.zeros(4000, np.int64))
        for vectors in (base, similar, unrelated)
    )

    def collision_rate(left, right):
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(a, b) > 0.999
    assert collision_rate(a, c) < 0.001


def test_degrees_and_components_match_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(40, 24)))
    cluster_ids = np.concatenate([np.zeros(120, int), rng.integers(40, size=160)])
    vectors = (
        centroids[cluster_ids] + 0.027 * rng.normal(size=(280, 24))
    ) * rng.uniform(0.1, 9, (280, 1))
    vectors = np.concatenate([vectors, np.repeat(vectors[:2], 10, axis=0)])
    ids = rng.permutation(300).tolist()
    labels = rng.integers(2, size=300)
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )

    vectors_df = table(
        spark, zip(ids, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    actual = find_near_duplicate_vectors(
        vectors_df, 0.98, "label", CrossPolytopeLSH(n_tables=10, tile_rows=16)
    ).collect()
    assert sorted(actual) == sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons = {(row[0], 0, row[0], True) for row in rows}
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    actual = find_near_duplicate_vectors(vectors_df, group_column="label").collect()
    assert len(actual) == len(rows)
    assert set(actual) == singletons | {
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    }
    assert find_near_duplicate_vectors(vectors_df.limit(0)).count() == 0
