"""Clusters against a plain version that measures every vector in every round."""

import hashlib
import math
import os

import numpy as np
import pytest

from churnscope.llm import centroids


def plain_clusters(rows, dimensions, clusters=8, rounds=10):
    """The same clustering in plain loops over Python integers: (id, cluster, distance) per vector, and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted(kept, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:clusters]
    centers = [v for _, v in seeds]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers] for _, v in kept]
        return [(min(range(len(d)), key=d.__getitem__), min(d)) for d in distances]

    for _ in range(rounds):
        labels = [label for label, _ in assign()]
        for c in range(len(centers)):
            own = [v for (_, v), label in zip(kept, labels) if label == c]
            if own:
                centers[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, label, distance) for (i, _), (label, distance) in zip(kept, assign())), centers


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks and buckets small enough that a short table has several."""
    monkeypatch.setattr(centroids, "BUCKET", 200)
    monkeypatch.setattr(centroids, "BLOCK", 50)


def test_embeddings_equal_the_plain_version(spark, data_dir, small_blocks):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, centers = plain_clusters(rows, 64)
    found = centroids.embedding_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    sums = {c: sum(d for _, label, d in want if label == c) for c in range(8)}
    assert all((r.centroid_sha256, r.cluster_inertia, r.inertia) == (digests[r.cluster], sums[r.cluster], sum(sums.values())) for r in found)


def test_ties_copies_and_odd_rows(spark, small_blocks):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 2)]) for i in range(300)] + [(7, [1.0, 1.0])] * 200
    odd = [(1000, None), (1001, []), (1002, [1.0]), (1003, [None, 1.0]), (1004, [float("nan"), 1.0]), (1005, [float("inf"), 0.0]), (1006, [1e300, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "id long, vector array<double>, cluster string")
    found, centers = centroids.cluster_vectors(spark, vectors, "id", "vector", 2)
    want, plain = plain_clusters(rows, 2)
    assert sorted(map(tuple, found.collect())) == want and centers.tolist() == plain
    assert centroids.cluster_vectors(spark, vectors.limit(0), "id", "vector", 2)[0].count() == 0
    few, centers = centroids.cluster_vectors(spark, vectors.where("id in (1, 2)"), "id", "vector", 2)
    assert few.count() == 2 and len(centers) == 2


def test_only_expired_vectors_are_measured_again():
    values = np.array([[0, 0], [1, 0], [49, 0], [100, 0]], dtype=np.int32)
    now = centroids.Movement(np.array([[0, 0], [100, 0]]), np.zeros(2))
    labels, heaps, _ = centroids.assign_block(values, None, None, now)
    later = centroids.moved_centroids(now, np.array([[0, 0, 2], [180, 0, 2]]))
    assert centroids.expired(centroids.heaps_from_bytes(heaps, 2), later.shrunk) == [2]
    labels, _, moved = centroids.assign_block(values, labels, heaps, later)
    assert np.frombuffer(labels, dtype="<i4").tolist() == [0, 0, 1, 1]
    assert moved.tolist() == [[-49, 0, -1], [49, 0, 1]]
