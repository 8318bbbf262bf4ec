"""Clusters equal those of a plain search with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from rollcall.llm import centroid_clusters


def _plain(rows, size, count, rounds):
    """(key, cluster, distance) and centroids, one vector after the other."""
    kept = [(k, [math.floor(1024 * float(x)) for x in v]) for k, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in kept[:count]]

    def place(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in kept:
            groups[place(vector)[1]].append(vector)
        centroids = [[sum(part) // len(group) for part in zip(*group, strict=True)] if group else old for group, old in zip(groups, centroids, strict=True)]
    return [(key, place(vector)[1], place(vector)[0]) for key, vector in kept], centroids


def _order(row):
    return (row[0] is None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_equal_a_plain_search(spark, spread):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)]) for i in range(400)]
    rows += rows[:30] + [(None, rows[0][1]), (901, [0.5] * 6), (902, [0.5] * 6), (903, [1000.0] + [0.0] * 5)]
    rows += [(904, None), (905, []), (906, [1.0] * 5), (907, [1.0] * 5 + [None]), (908, [1.0] * 5 + [math.nan]), (909, [math.inf] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found, centroids = centroid_clusters.cluster_vectors(table, size=6, count=7, rounds=4)
    expected, centres = _plain(rows, 6, 7, 4)
    assert centroids.tolist() == centres
    assert sorted(map(tuple, found.collect()), key=_order) == sorted(expected, key=_order)


def test_intervals_hold_the_distance_and_settle_clear_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-2000, 2000, (4, 8))
    vectors = (centroids[rng.integers(0, 4, 500)] + rng.integers(-150, 150, (500, 8))).astype(np.int32)
    inner = np.quantile(vectors, np.arange(1, 16) / 16, axis=0).astype(np.int64)
    limits = np.vstack([vectors.min(0), inner, vectors.max(0) + 1]).T
    cells = np.stack([np.searchsorted(limits[i, 1:-1], vectors[:, i], "right") for i in range(8)], 1).astype(np.uint8)
    packed, tables = cells[:, ::2] | cells[:, 1::2] << 4, centroid_clusters.interval_tables(limits, centroids)
    bounds = sum(table[packed[:, i]] for i, table in enumerate(tables))
    distances = ((vectors[:, None].astype(np.int64) - centroids) ** 2).sum(2)
    assert (bounds[:, 0] <= distances).all() and (distances <= bounds[:, 1]).all()
    cluster, fetched = centroid_clusters.nearest(packed, vectors, tables, centroids)
    assert (cluster == distances.argmin(1)).all() and len(fetched) < 50


def test_few_vectors_and_whole_table(spark, data_root, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    for name, rows in (("none", []), ("two", [(1, [0.25] * 64, 0), (2, [0.5] * 64, None)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    assert centroid_clusters.embedding_clusters(spark, f"{tmp_path}/none").collect() == []
    assert {(r.vec_id, r.distance) for r in centroid_clusters.embedding_clusters(spark, f"{tmp_path}/two").collect()} == {(1, 0), (2, 0)}
    tables = f"{data_root}/sf0.001"
    expected, centroids = _plain([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()], 64, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, k, d in expected if k == cluster) for cluster in range(8)]
    rows = centroid_clusters.embedding_clusters(spark, tables).collect()
    assert sorted(map(tuple, rows)) == sorted((v, k, d, inertia[k], sum(inertia), digests[k]) for v, k, d in expected)
