"""Clusters of vectors against a plain k-means in Python integers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from mantlegrid.llm import vector_clusters as vc


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for point in points.values():
            groups.setdefault(nearest(point)[1], []).append(point)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    return {i: nearest(point)[::-1] for i, point in points.items()}, centroids


def test_packed_vectors_keep_values_and_products():
    rng = np.random.default_rng(4)
    for spread in (1, 2, 7, 1000, 2**27):
        a, b = rng.integers(-spread, spread, (5, 64)), rng.integers(-3, 3, (4, 64))
        assert (vc.unpack(vc.pack(a)) == a).all()
        assert (vc.distances(vc.pack(a), vc.pack(b)) == ((a[:, None] - b[None]) ** 2).sum(axis=-1)).all()


def test_clusters_equal_plain_integer_means(spark):
    rng = random.Random(6)
    vectors = {i: [rng.gauss(i % 5 / 4, 0.2) for _ in range(64)] for i in range(300)}
    vectors |= {400 + i: vectors[0] for i in range(100)}  # a third as copies of one vector
    vectors[500] = [900.0 + i for i in range(64)]  # far away, needs more planes than the others
    odd = [(600, vectors[1][:63]), (601, [*vectors[1], 0.0]), (602, None), (603, []), (604, [math.nan, *vectors[1][1:]])]
    odd += [(605, [math.inf, *vectors[1][1:]]), (606, [None, *vectors[1][1:]])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    members, centroids = vc.cluster_vectors(frame.repartition(7), clusters=9)
    wanted, known = plain_clusters(vectors, 9, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == wanted
    rows = centroids.orderBy("cluster").collect()
    assert [r.centroid for r in rows] == known
    for r in rows:
        mine = [d for k, d in wanted.values() if k == r.cluster]
        assert (r.n, r.inertia) == (len(mine), sum(mine))


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)]])
def test_few_vectors(spark, vectors):
    members, centroids = vc.cluster_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    whole = [v for _, v in vectors if v]
    assert members.count() == centroids.count() == len(whole)
    assert {r.distance for r in members.collect()} <= {0}
