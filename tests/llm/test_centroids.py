"""Centroid clustering against brute force on small made-up vectors with many ties."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from screenlake.llm import centroids

SCHEMA = "id long, vector array<double>, cluster string"


def made_up_vectors(count=400, dimensions=3):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-6, 6) / 256 + rng.choice([0, 0.001]) for _ in range(dimensions)], "own column") for i in range(count)]
    odd = [None, [], [0.1] * 2, [0.1] * 4, [0.1, None, 0.2], [0.1, math.nan, 0.2], [math.inf, 0.1, 0.2], [1e30, 0.0, 0.0]]
    return [*rows, *rows[:3], *((1000 + i, v, None) for i, v in enumerate(odd)), (None, [0.0] * 3, None)]


def brute_force(rows, count, rounds, dimensions=3):
    good = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if good(v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in order[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centres)]
    return centres, sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str)


def test_clusters_equal_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for count, rounds in ((1, 1), (12, 3), (40, 5)):
        expected, assigned = brute_force(rows, count, rounds)
        start = centroids.first_centroids(table, "id", "vector", count, dimensions=3)
        found = centroids.refine(table, "vector", start, rounds)
        assert found.tolist() == expected
        placed = centroids.assign(table, "vector", found, 3)
        assert placed.columns == ["id", "vector", "cluster", "distance"]
        got = placed.collect()
        assert len(got) == len(rows)
        assert sorted(((r.id, r.cluster, r.distance) for r in got if r.cluster is not None), key=str) == assigned


def test_search_measures_few_centroids_and_keeps_ties():
    rng = np.random.default_rng(1)
    centres = rng.integers(-9, 9, (60, 2))
    points = rng.integers(-12, 12, (500, 2))
    cluster, distance = centroids.NearestCentroid(centres).search(points)
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (distance == every.min(axis=1)).all()
    assert (cluster == every.argmin(axis=1)).all()


def test_tables_without_usable_vectors_have_no_clusters(spark):
    for rows in ([], [(1, None, "x"), (2, [0.5], "x")]):
        table = spark.createDataFrame(rows, SCHEMA)
        start = centroids.first_centroids(table, "id", "vector")
        assert len(centroids.refine(table, "vector", start)) == 0
        assert [r.cluster for r in centroids.assign(table, "vector", start).collect()] == [None] * len(rows)


def test_every_embedding_of_a_table_is_placed(spark, odd):
    found = centroids.embedding_clusters(spark, odd).collect()
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where(centroids.usable("embedding")).count()
    assert len(found) == len({r.vec_id for r in found}) == usable > 0
    spread = {r.cluster: r.cluster_inertia for r in found}
    assert all(r.inertia == sum(spread.values()) for r in found)
    assert sum(r.distance for r in found) == sum(spread.values())
