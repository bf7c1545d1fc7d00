from __future__ import annotations

import math
from dataclasses import replace

import numpy as np

from tests.llm.texts import (
    brute_force_clusters,
    row_counter,
    table,
    with_clashing_columns,
)
from tillhouse.llm.embedding_dedup import ForestConfig, near_duplicate_vectors
from tillhouse.llm.vectors import (
    hamming_distances,
    compute_sketches,
    max_hamming_distance,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_deep_trees_match_brute_force(spark):
    """Cover pairs on both sides of the threshold, a chain, and a cluster with a third of all rows."""
    rng = np.random.default_rng(1)
    center = np.eye(24)[0]
    vectors = [random_vector_at_cosine(center, 0.6, rng) for _ in range(400)]
    vectors += [
        random_vector_at_cosine(vectors[n], 0.9801 if n % 2 else 0.9799, rng)
        for n in range(160)
    ]
    for _ in range(40):
        vectors.append(random_vector_at_cosine(vectors[-1], 0.985, rng))
    vectors += [
        random_vector_at_cosine(vectors[300], 0.99, rng) for _ in range(280)
    ] + [vectors[300]] * 20
    ids = rng.permutation(len(vectors)).tolist()
    labels = [int(i % 7 == 0) for i in range(len(vectors))]
    cosines = np.array(vectors) @ np.array(vectors).T

    df = table(spark, zip(ids, (3 * np.array(vectors)).tolist(), labels), SCHEMA)
    actual = near_duplicate_vectors(
        df, forest=ForestConfig(leaf_size=24, block_size=100)
    )
    expected = brute_force_clusters(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98
    )
    assert row_counter(actual) == row_counter(expected)


def test_dense_cluster_is_counted_as_clique_and_still_compared_with_neighbors(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    center = np.eye(24)[0]
    vectors = np.array(
        [
            random_vector_at_cosine(center, cosine, rng)
            for cosine in [0.999] * 400 + [0.981] * 6
        ]
    )
    cosines = vectors @ vectors.T
    ids = range(len(vectors))
    df = table(spark, [(vec_id, vectors[vec_id].tolist(), 1) for vec_id in ids], SCHEMA)

    actual = near_duplicate_vectors(df, forest=ForestConfig(trees=4, block_size=10))
    assert row_counter(actual) == row_counter(
        brute_force_clusters(ids, lambda a, b: cosines[a, b] >= 0.98)
    )
    assert sum(tile_rows) < 12 * len(vectors)


def make_similar_pairs(spark):
    """Return vectors that are dissimilar except for 300 pairs, as a list and as a DataFrame."""
    rng = np.random.default_rng(3)
    vectors = [random_vector_at_cosine(np.eye(24)[0], 0.1, rng) for _ in range(900)]
    vectors += [random_vector_at_cosine(vector, 0.985, rng) for vector in vectors[:300]]
    df = table(
        spark,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )
    return vectors, df


def test_shuffles_full_vectors_only_for_candidates_and_about_once(spark, tile_rows):
    _, df = make_similar_pairs(spark)
    actual = near_duplicate_vectors(df, forest=ForestConfig(leaf_size=32))
    assert actual.filter("n_links = 1").count() == 600
    assert 600 <= sum(tile_rows) < 700


def test_sketch_false_negative_rate_at_threshold_meets_target():
    rng = np.random.default_rng(4)
    left = np.array(
        [random_vector_at_cosine(np.eye(64)[0], 0, rng) for _ in range(5000)]
    )
    right = np.array([random_vector_at_cosine(vector, 0.98, rng) for vector in left])
    sketch_words = [
        compute_sketches(side, 4).flatten().to_numpy().view(np.uint64)
        for side in (left, right)
    ]
    pairs = np.stack(sketch_words, axis=1).reshape(-1, 4, 2)
    distances = np.array([hamming_distances(pair)[0, 1] for pair in pairs])
    assert 0.02 < np.mean(distances > max_hamming_distance(4, 0.98, miss=0.1)) < 0.11
    assert distances.max() <= max_hamming_distance(4, 0.98, miss=1e-6) < 48


def test_batching_limits_shuffle_size_without_changing_results(spark, tile_rows):
    """Use the worst case: empty sketches prune nothing, so each vector is sent to all its leaves."""
    vectors, df = make_similar_pairs(spark)
    forest = ForestConfig(trees=4, leaf_size=32, sketch_words=0)

    unbatched = near_duplicate_vectors(df, forest=replace(forest, wave_copies=100))
    batched = near_duplicate_vectors(df, forest=forest)
    unbatched_count, *batch_counts = tile_rows
    assert row_counter(batched) == row_counter(unbatched)
    assert batched.filter("n_links = 1").count() == 600
    assert sum(batch_counts) == unbatched_count > 4 * len(vectors)
    assert max(batch_counts) < 2 * len(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1), (None, None, None)]
    duplicates = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]

    actual = near_duplicate_vectors(
        with_clashing_columns(table(spark, singletons + duplicates, SCHEMA))
    )
    assert row_counter(actual) == row_counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).isEmpty()
