"""Clusters against plain comparison with all centroids."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.llm.centroids import cluster_vectors, clustered_embeddings, nearest
from tests.support import data_dir


def brute(rows, k, rounds, seed, size):
    rows = [(i, list(v)) for i, v in rows if v is not None and len(v) == size and None not in v]
    start = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def assign():
        found = []
        for _, v in rows:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        groups = {}
        for (_, v), (c, _) in zip(rows, assign()):
            groups.setdefault(c, []).append(v)
        for c, members in groups.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    total = sum(d for _, d in found)
    return sorted((i, c, d, sum(x for y, x in found if y == c), total,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), (c, d) in zip(rows, found))


def test_nearest_with_ties():
    rng = np.random.default_rng(8)
    for size, k, top in ((1, 5, 4), (3, 40, 3), (64, 40, 300)):
        x, c = rng.integers(-top, top, (500, size)), rng.integers(-top, top, (k, size))
        c[k // 2] = c[0]
        far = ((x[:, None] - c[None]) ** 2).sum(2)
        cluster, distance = nearest(x, c)
        assert (cluster == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_odd_rows_and_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-5, 6, 4).tolist()) for i in range(300)] + [(300 + i, [9, 9, 9, 9]) for i in range(200)]
    rows += [(7, rows[7][1]), (8, [1, 1, 1, 1]), (None, [2, 2, 2, 2]), (900, None), (901, []), (902, [1, 2, 3]),
             (903, [1, None, 2, 3])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumns(
        {"cluster": F.lit("x"), "dim": F.lit("kept")})
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    got = cluster_vectors(table, 12, 3, 2, 4)
    assert {r.dim for r in got.collect()} == {"kept"}
    assert got.count() == 503
    plain = table.where("vec_id is not null")
    assert sorted(map(tuple, cluster_vectors(plain, 12, 3, 2, 4).select(columns).collect())) == \
        brute([r for r in rows if r[0] is not None], 12, 3, 2, 4)
    few = cluster_vectors(plain.limit(3), 12, 3, 2, 4)
    assert few.count() == 3 and {r.distance for r in few.collect()} == {0}
    assert cluster_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    rows = [(r.vec_id, None if r.embedding is None or None in r.embedding or not np.isfinite(r.embedding).all()
             else [int(x) for x in np.floor(np.array(r.embedding, float) * 256)])
            for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()]
    assert sorted(map(tuple, clustered_embeddings(spark, data_dir(scale)).collect())) == brute(rows, 40, 5, 2, 64)
