"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from spokehouse.llm.embeddings import (
    HyperplaneLSH,
    _hyperplane_normals,
    find_embedding_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count):
    """Return clustered vector rows and their adjacency matrix at a cosine similarity threshold of 0.9.

    About a third of the vectors share one centroid, with similarities on both sides of the threshold.
    Some vectors are exact duplicates.
    """
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((25, 24))
    vectors = centroids[
        np.maximum(rng.integers(-12, 25, count), 0)
    ] + 0.33 * rng.standard_normal((count, 24))
    vectors[-20:] = vectors[rng.integers(0, 5, 20)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(enumerate(vectors.tolist())), (
        unit_vectors @ unit_vectors.T >= 0.9
    ) & ~np.eye(count, dtype=bool)


def test_counts_each_edge_once_across_tiles_and_hash_tables(frame, tiny_tasks):
    rows, adjacency = generate_clustered_vectors(300)
    components = find_connected_components(
        range(300), zip(*np.nonzero(np.triu(adjacency)))
    )
    expected = [
        (node, int(adjacency[node].sum()), components[node], components[node] == node)
        for node in range(300)
    ]
    assert_same_rows(
        find_embedding_duplicates(frame(rows, VECTORS_SCHEMA), recall=1 - 1e-7),
        expected,
    )


def test_meets_default_recall_without_false_positives(frame):
    rows, adjacency = generate_clustered_vectors(2500)
    degrees = np.array(
        [
            row.n_links
            for row in find_embedding_duplicates(frame(rows, VECTORS_SCHEMA))
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.995 * adjacency.sum()


@pytest.mark.parametrize("table_size", [10**3, 10**6, 10**9])
def test_pairs_at_threshold_collide_for_all_table_sizes(table_size):
    rng = np.random.default_rng(2)
    orthonormal_bases = np.linalg.qr(rng.standard_normal((1000, 32, 2))).Q
    left = orthonormal_bases[:, :, 0]
    right = orthonormal_bases @ [0.9, math.sqrt(1 - 0.81)]
    lsh = HyperplaneLSH.sized_for(table_size, 0.9, 0.999)
    assert (lsh.buckets(left) == lsh.buckets(right)).any(axis=1).mean() >= 0.99


def test_buckets_are_independent_of_batching_and_hash_table_selection():
    lsh = HyperplaneLSH(bits=12, tables=9)
    # These vectors lie on every hyperplane, so rounding error could flip the sign of the dot product.
    normals = _hyperplane_normals(lsh, 200).reshape(-1, 200)
    vectors = np.linalg.svd(normals).Vh[len(normals) :]
    unbatched_buckets = [
        lsh.buckets(vector[None], slice(3, 6))[0] for vector in vectors
    ]
    assert np.array_equal(unbatched_buckets, lsh.buckets(vectors)[:, 3:6])


def test_handles_edge_case_vectors_null_ids_duplicate_rows_and_column_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (None, [3.0, 4.0]),
        (50, [3.0, 4.0, 0.0]),
    ]
    duplicates = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e300, 4e300]),
        (3, [3e-300, 4e-300]),
    ]
    vectors_df = frame(
        [(*row, 0, "x") for row in rows + duplicates],
        f"{VECTORS_SCHEMA}, id int, kept string",
    )
    expected = [(node, 0, node, True) for node, _ in rows] + [
        (node, 3, 1, node == 1) for node, _ in duplicates
    ]
    assert_same_rows(find_embedding_duplicates(vectors_df), expected)


def test_empty_table(frame):
    assert find_embedding_duplicates(frame([], VECTORS_SCHEMA)).collect() == []
