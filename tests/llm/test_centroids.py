import hashlib

import numpy as np
import pytest

from optlake.llm.centroids import Bounds, assign, cluster_vectors


def brute_force(rows, clusters, rounds, seed=2):
    """Plain k-means with exact integers: every distance, every round."""
    ids = [i for i, _ in rows]
    points = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] for _, v in rows], object)
    order = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"{seed}:{ids[k]}".encode()).hexdigest(), rows[k][1]))
    centroids = [points[k] for k in order[:clusters]]
    for n in range(rounds + 1):
        far = [[int(((p - c) ** 2).sum()) for c in centroids] for p in points]
        near = [d.index(min(d)) for d in far]
        if n < rounds:
            for c in range(len(centroids)):
                if mine := [p for p, a in zip(points, near, strict=True) if a == c]:
                    centroids[c] = np.array([sum(column) // len(mine) for column in zip(*mine, strict=True)], object)
    return sorted((i, a, d[a]) for i, a, d in zip(ids, near, far, strict=True)), [c.tolist() for c in centroids]


@pytest.mark.parametrize("clusters,size", [(7, 300), (40, 300), (1, 20), (9, 4)])
def test_equals_plain_k_means(spark, clusters, size):
    rng = np.random.default_rng(clusters)
    # A third of the vectors are copies of one, and coarse values make ties common.
    rows = [(k, (rng.integers(-4, 5, 6) / 16).tolist() if k % 3 else [0.25] * 6) for k in range(size)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    found = cluster_vectors(table, clusters=clusters, rounds=4, width=6)
    want, centroids = brute_force(rows, clusters, 4)
    assert sorted(map(tuple, found.assigned.collect())) == want
    assert [r.centroid for r in found.centroids.orderBy("cluster").collect()] == centroids


def test_leaves_out_broken_vectors(spark):
    good = [0.5, -0.25]
    rows = [(1, good), (1, good), (2, None), (3, [0.5]), (4, [0.5, None]), (5, [float("nan"), 0.0]),
            (6, [float("inf"), 0.0]), (7, []), (None, good)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cluster_vectors(table, clusters=3, width=2).assigned
    assert sorted(found.collect(), key=str) == sorted([(1, 0, 0), (1, 0, 0), (None, 0, 0)], key=str)
    assert cluster_vectors(table.where("false")).assigned.count() == 0


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-9999, 9999, (20, 8))
    points = centroids[rng.integers(0, 20, 500)] + rng.integers(-9, 9, (500, 8))
    bounds = Bounds.unknown(500, 20)
    assign(points, centroids, np.zeros(20), bounds)
    second = bounds.second.copy()
    bounds.second[:] = 0  # a search would write it again
    assign(points, centroids + 1, np.full(20, 3.0), bounds)
    assert (bounds.second == 0).all() and second.any()
