"""Clusters of embeddings against plain k-means on whole numbers. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from cairn.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def plain_k_means(vectors, k, rounds):
    """``{key: (cluster, distance, centroid)}`` by comparing every vector with every centroid."""
    whole = {key: [math.floor(256 * x) for x in v] for key, v in vectors.items()}
    order = sorted(whole, key=lambda key: hashlib.sha256(f"2:{key}".encode()).hexdigest())
    middle = [whole[key] for key in order[:k]]

    def nearest(v):
        distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in middle]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        own = {key: nearest(v)[0] for key, v in whole.items()}
        for j in range(len(middle)):
            members = [whole[key] for key in whole if own[key] == j]
            if members:
                middle[j] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return {key: (*nearest(v), middle[nearest(v)[0]]) for key, v in whole.items()}


def test_clusters_equal_plain_k_means(spark):
    random = np.random.default_rng(5)
    spots = random.normal(0, 0.5, (6, 4))
    vectors = {i: (spots[i % 6] + random.normal(0, 0.1, 4)).astype(np.float32).tolist() for i in range(300)}
    # A third of all rows are one vector, and some lie just between others.
    vectors |= {1000 + i: [0.25, 0.25, 0.0, 0.0] for i in range(150)}
    vectors |= {2000 + i: [float(i % 2), 0.5, 0.5, 0.0] for i in range(9)}
    odd = [(-1, None), (-2, [0.1] * 3), (-3, [0.1, None, 0.1, 0.1]), (-4, [0.1, math.nan, 0.1, 0.1]), (-5, [0.1, math.inf, 0.1, 0.1]), (-6, [])]
    df = spark.createDataFrame([(*row, 7, "x") for row in [*vectors.items(), *odd]], SCHEMA).repartition(4)
    rows = centroids.k_means(df, components=4, clusters=9, rounds=4).collect()
    want = plain_k_means(vectors, 9, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in rows} == want
    assert {r["inertia"] for r in rows} == {sum(d for _, d, _ in want.values())}
    for r in rows:
        assert r["cluster_inertia"] == sum(d for c, d, _ in want.values() if c == r["cluster"])


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (1, [0.5, 0.5], 0, ""), (2, [-0.5, 0.1], 0, "")], SCHEMA)
    rows = centroids.k_means(two, components=2).collect()
    assert len(rows) == 3
    assert {r["distance"] for r in rows} == {0}
    assert centroids.k_means(two.limit(0), components=2).count() == 0


def test_too_large_components_end_the_job(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.k_means(spark.createDataFrame([(1, [1e30, 0.0], 0, "")], SCHEMA), components=2)


def test_bounds_loosen_less_than_the_drift_and_always_enough():
    random = np.random.default_rng(1)
    for dimensions in (2, 3, 16):
        old = random.normal(0, 100, (5, dimensions))
        new = old + random.normal(0, 20, (5, dimensions))
        new[3] = old[3]
        radius = np.array([1.0, 10, 40, 100, 400])
        loosened = centroids.loosening(old, new, radius)
        drift = np.linalg.norm(new - old, axis=1)
        for i in range(5):
            others = np.delete(np.arange(5), i)
            away = random.normal(0, 1, (20_000, dimensions))
            points = old[i] + away / np.linalg.norm(away, axis=1)[:, None] * radius[i] * random.random((20_000, 1))
            nearer = max((np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)).max() for j in others)
            assert nearer <= loosened[i] + 1e-9
            assert loosened[i] <= drift[others].max() + 1e-9
        assert loosened[0] < 0.99 * drift[1:].max()


def test_vectors_with_clear_bounds_are_not_compared_again():
    spots = np.array([[0.0, 0.0], [1000.0, 0.0]])
    vectors = np.array([[1.0, 0.0], [999.0, 0.0], [500.0, 0.0]])
    unknown = np.full(3, np.inf)
    cluster, upper, lower, _, compared = centroids.assign(vectors, spots, np.zeros(3, int), unknown, -unknown)
    assert (cluster.tolist(), compared) == ([0, 1, 0], 3)
    *_, compared = centroids.assign(vectors, spots, cluster, upper, lower)
    assert compared == 1
