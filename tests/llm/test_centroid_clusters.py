import hashlib
import math

import numpy as np
import pytest

from feedlake.llm.centroid_clusters import cluster_vectors, embedding_clusters, nearest_centroids
from tests.conftest import tables_dir


def plain_clusters(vectors, centroids, rounds):
    """Lloyd's rounds in full.  vectors: {id: components}."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[0], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c
                     for n, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("kind", ["spread", "copies", "ties", "far"])
def test_equals_full_rounds(spark, scratch, kind):
    rng = np.random.default_rng(5)
    v = rng.integers(-40, 40, size=(600, 6))
    if kind == "copies":
        v[:300] = v[0]
    if kind == "ties":
        v = rng.integers(0, 2, size=(600, 6))
    if kind == "far":
        v[::7] *= 1_000_000
    vectors = {i: x.tolist() for i, x in enumerate(v)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(5)
    found, centroids = cluster_vectors(table, v[:9], 4, f"{scratch}/{kind}")
    expected, moved = plain_clusters(vectors, v[:9].tolist(), 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids.tolist() == moved


def test_bounds_leave_out_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-1000, 1000, size=(10, 8))
    vectors = centres[rng.integers(10, size=500)] + rng.integers(-9, 9, size=(500, 8))
    start = np.zeros(500, np.int64), np.zeros((500, 10)), np.zeros((500, 10), np.int64)
    cluster, _, bounds, computed = nearest_centroids(vectors, *start, centres[None])
    _, _, _, again = nearest_centroids(vectors, cluster, bounds, computed, np.stack([centres, centres + 1]))
    assert (again == 1).sum() == 500


def test_embeddings(spark):
    folder = tables_dir("sf0.01")
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    expected, centroids = plain_clusters(rows, [rows[i] for i in first], 5)
    found = embedding_clusters(spark, folder).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    total = sum(d for _, d in expected.values())
    for r in found:
        assert r["inertia"] == total
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_odd_vectors(spark, scratch):
    odd = [(1, [0.5] * 64), (1, [0.5] * 64), (2, None), (3, [float("nan")] + [0.0] * 63), (4, [0.1] * 3), (None, [0.2] * 64),
           (5, [None] + [0.0] * 63)]
    schema = "vec_id long, embedding array<float>, cluster string, inertia int"
    spark.createDataFrame([(*row, "own", 1) for row in odd], schema).write.parquet(f"{scratch}/embeddings.parquet")
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in embedding_clusters(spark, scratch).collect()] == [(1, 0, 0)]
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert embedding_clusters(spark, f"{scratch}/none").collect() == []
