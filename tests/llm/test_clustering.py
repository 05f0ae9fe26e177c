"""Clustering on dictionaries of vector parts against plain k-means on whole vectors."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from licentia.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def plain_clusters(rows, k, rounds, dims, scale):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in usable if i is not None)
    centroids = [v for _, v in named[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        members = [[v for _, v in usable if nearest(v)[0] == n] for n in range(len(centroids))]
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in usable]
    return Counter((i, c, d, sum(e for _, b, e in found if b == c), sum(e for *_, e in found),
                    hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


@pytest.mark.parametrize("dims, chunk", [(5, 1 << 22), (8, 40), (1, 3)])
def test_clusters_match_plain_k_means(spark, monkeypatch, dims, chunk):
    monkeypatch.setattr(clustering, "CHUNK_VALUES", chunk)
    rng = np.random.default_rng(dims)
    rows = [(i, [float(x) for x in rng.normal(i % 4, 0.3, dims).astype("float32")]) for i in range(80)]
    one = [0.5] * dims
    rows += [(80, one), (80, one), (81, one), (None, one), (82, None), (83, []), (84, [math.nan] * dims), (85, [math.inf] * dims),
             (86, [None] * dims), (87, one + one), (88, [-1000.0] * dims)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    got = clustering.cluster(table, k=7, rounds=2, dims=dims, scale=16).collect()
    assert Counter(map(tuple, got)) == plain_clusters(rows, 7, 2, dims, 16)


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [5.0, 5.0], "x", 1)], SCHEMA)
    assert sorted(r["distance"] for r in clustering.cluster(table, dims=2).collect()) == [0, 0]
    empty = clustering.cluster(table.limit(0), dims=2)
    assert empty.count() == 0 and empty.dtypes == clustering.cluster(table, dims=2).dtypes
