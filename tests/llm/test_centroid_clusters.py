"""K-means in exact integers against a comparison with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from orderlens.llm.centroid_clusters import cluster_vectors


def expected(rows, clusters, rounds, dimensions, scale=1024):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    total = sum(d for d, _ in found)
    return {
        (i, k, d, sum(e for e, c in found if c == k), total, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, _), (d, k) in zip(kept, found)
    }


@pytest.mark.parametrize("clusters, n", [(8, 300), (5, 3)])
def test_equal_to_comparing_every_centroid(spark, clusters, n):
    # Made-up vectors with many ties, equal rows and unusable ones.
    rng = random.Random(9)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(4)]) for i in range(n)]
    rows += [(n + i, rows[i % n][1]) for i in range(n // 4)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 0.0, 0.0]), (905, [float("inf")] * 4)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id int, embedding array<float>, cluster int").repartition(3)
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    got = cluster_vectors(vectors, clusters=clusters, rounds=4, dimensions=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in got.collect()} == expected(rows, clusters, 4, 4)


def test_no_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id int, embedding array<double>")
    assert cluster_vectors(vectors).count() == 0
