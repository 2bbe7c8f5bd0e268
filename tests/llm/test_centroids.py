"""Bounded k-means against plain k-means, on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from keyline.llm import centroids


def plain_k_means(points, first, rounds):
    centres = first.copy()
    for last in range(rounds + 1):
        distances = np.stack([((points - centre) ** 2).sum(1) for centre in centres], 1)
        nearest = distances.argmin(1)
        if last == rounds:
            return nearest, distances.min(1), centres
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].sum(0) // (nearest == k).sum()


def test_bounds_change_nothing(monkeypatch):
    random = np.random.default_rng(5)
    measured = []
    own = centroids._squares
    monkeypatch.setattr(centroids, "_squares", lambda points, centre: measured.append(len(points)) or own(points, centre))
    for spread, length, count in ((2, 2, 9), (60, 6, 20), (3, 1, 7), (900, 4, 1), (900, 4, 2)):
        # Few different values give many ties and centroids that are equal.
        points = random.integers(0, 5, (40, length))[random.integers(0, 40, 700)] * 50 + random.integers(0, spread, (700, length))
        first = points[:count].copy()
        near, state, moved = centroids.Neighbours(first), None, None
        for rounds in range(8):
            state = centroids.assign(points, near, state, moved)
            nearest, _, centres = plain_k_means(points, first, rounds)
            assert (state[0] == nearest).all()
            following = centres.copy()
            for k in set(nearest.tolist()):
                following[k] = points[nearest == k].sum(0) // (nearest == k).sum()
            moved = np.sqrt(((following - centres) ** 2).sum(1).astype(float))
            near = centroids.Neighbours(following)
    assert sum(measured) < 700 * (9 + 20 + 7 + 1 + 2) * 8 / 2


def test_clusters_of_odd_rows(spark):
    random = np.random.default_rng(2)
    good = [(k % 50 if k else None, (random.normal(size=3) + k % 4 * 5).tolist()) for k in range(60)]
    bad = [(90, None), (91, [1.0, None, 2.0]), (92, [1.0, float("nan"), 2.0]), (93, [1.0]), (94, [float("-inf"), 0.0, 0.0]), (95, [])]
    rows = spark.createDataFrame([(a, b, 1) for a, b in good + bad + [(96, [0.0, 0.0, 0.0])]],
                                 "vec_id long, embedding array<double>, cluster int")
    vectors = centroids.integer_vectors(rows, 3, 256)
    got = centroids.cluster_vectors(vectors, F.col("vec_id"), 4, 3).collect()
    points = np.floor(np.array([b for _, b in good] + [[0.0] * 3]) * 256).astype(int)
    ids = [a for a, _ in good] + [96]
    order = sorted(range(61), key=lambda k: (ids[k] is None, ids[k] or 0, points[k].tolist()))
    nearest, distances, centres = plain_k_means(points, points[order[:4]], 3)
    want = sorted((str(ids[k]), int(nearest[k]), int(distances[k]), int(distances[nearest == nearest[k]].sum()),
                   int(distances.sum()), centres[nearest[k]].tolist()) for k in range(61))
    assert sorted((str(row["vec_id"]), *tuple(row)[1:]) for row in got) == want
    few = centroids.cluster_vectors(vectors.limit(2), F.col("vec_id"), 4, 2)
    assert few.count() == 2 and few.agg(F.sum("distance")).first()[0] == 0
    assert centroids.cluster_vectors(vectors.limit(0), F.col("vec_id")).count() == 0
