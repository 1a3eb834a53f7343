"""Tests that the pigeonhole similarity join finds every near-duplicate pair exactly once."""

import math
from collections import Counter

import numpy as np
import pytest

from kinfold.llm.embedding_dedup import CosineJoin, find_near_duplicate_vectors
from tests.llm.corpus import connected_components, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 3,
    [0.0] * 3,
    [1.0, None, 1.0],
    [1.0, None, 1.0],
    [math.nan] * 3,
    [math.inf, 1.0, 1.0],
]


def brute_force_dedup(vectors, threshold):
    edges = [
        (a, b)
        for a, vec_a in enumerate(map(np.array, vectors))
        for b, vec_b in enumerate(vectors)
        if a != b
        and len(vec_a) == len(vec_b)
        and vec_a @ vec_b / math.sqrt((vec_a @ vec_a) * np.dot(vec_b, vec_b))
        >= threshold
    ]
    degrees = Counter(a for a, _ in edges)
    components = connected_components(range(len(vectors)), edges)
    return {
        (vec_id, degrees[vec_id], component, component == vec_id)
        for vec_id, component in components.items()
    }


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 64))
    loose_clusters = centroids.repeat(20, axis=0) + rng.normal(
        scale=0.34, size=(240, 64)
    )
    tight_cluster = centroids[0] + rng.normal(scale=0.01, size=(130, 64))
    other_vectors = [
        *rng.normal(size=(90, 3)),
        *rng.normal(1, 0.4, size=(60, 13)),
        *[centroids[1]] * 9,
        5 * centroids[1],
    ]
    return [
        vector.tolist() for vector in (*loose_clusters, *tight_cluster, *other_vectors)
    ] + [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0], [2.0], [-1.0]]


@pytest.mark.parametrize(
    "join", [CosineJoin(), CosineJoin(tile_rows=60), CosineJoin(0.98, 4, 150)]
)
def test_matches_brute_force(spark, vectors, join):
    rows = [
        *enumerate(vectors + INVALID_EMBEDDINGS),
        (0, vectors[0]),
        (1, None),
        (None, vectors[0]),
    ]
    actual = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), join
    ).collect()
    singletons = {
        (vec_id, 0, vec_id, True)
        for vec_id in range(len(vectors), len(vectors + INVALID_EMBEDDINGS))
    }
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_dedup(vectors, join.threshold) | singletons
    )


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    result_df = find_near_duplicate_vectors(
        table(spark, [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])], EMBEDDING_SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).isEmpty()
