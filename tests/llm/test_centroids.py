"""Clusters of integer vectors against plain Python on small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from kerbside.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, v string, apex string"


def plain_clusters(rows, clusters=8, rounds=10):
    """Every distance, in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in e]) for i, e in rows
            if e is not None and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)]
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), n) for n, p in enumerate(points))
    for _ in range(rounds):
        members = [[] for _ in points]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        points = [[sum(c) // len(m) for c in zip(*m)] if m else p for m, p in zip(members, points)]
    found = [(i, *nearest(v)) for i, v in kept]
    hashes = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((i, n, d, sum(e for _, e, m in found if m == n), sum(e for _, e, _ in found), hashes[n])
                  for i, d, n in found)


def made_up(seed: int, count: int, spread: float):
    """Float vectors around a few centres; some equal, some on a coarse grid so that distances tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (5, 64))
    vectors = centres[rng.integers(0, 5, count)] + rng.normal(0, spread, (count, 64))
    vectors[::7] = np.round(vectors[::7])
    vectors[1::9] = vectors[0]
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]


def test_clusters_equal_plain_distances(spark):
    for seed, spread in ((1, 0.1), (2, 2.0)):
        rows = made_up(seed, 150, spread)
        odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] + [0.0] * 63),
               (904, [float("-inf")] + [0.0] * 63), (905, []), (906, [0.0] * 64), (907, [100.0] * 64)]
        table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(5)
        got = centroids.cluster(centroids.integer_vectors(table)).collect()
        assert sorted(map(tuple, got)) == plain_clusters(rows + odd)


def test_few_and_no_vectors(spark):
    rows = made_up(3, 4, 1.0)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + [(None, rows[0][1])]], SCHEMA)
    got = centroids.cluster(centroids.integer_vectors(table)).collect()
    assert len(got) == 5 and {r.distance for r in got} == {0}
    empty = centroids.cluster(centroids.integer_vectors(table.limit(0)))
    assert empty.count() == 0 and empty.columns == list(got[0].asDict())


def test_bounds_hold(spark):
    points = np.array([v for _, v in made_up(4, 80, 1.0)])
    points = np.floor(points * 1024).astype(np.int64)
    simplex = centroids.Simplex(points[:16])
    apexes = simplex.apexes(points)
    for a, x in zip(apexes, points):
        true = np.sqrt(centroids.squared_distances(points, x).astype(float))
        flat = ((apexes[:, :-1] - a[:-1]) ** 2).sum(axis=1)
        assert (np.sqrt(flat + (apexes[:, -1] - a[-1]) ** 2) <= true + 1e-3).all()
        assert (np.sqrt(flat + (apexes[:, -1] + a[-1]) ** 2) >= true - 1e-3).all()
