"""Centroid clustering against numpy on the stored vectors."""

import hashlib
import math
import os

import numpy as np

from marketlake.llm.centroids import LARGEST, clustered
from marketlake.llm.jobs import clustered_embeddings


def test_stored_embeddings(spark, odd):
    found = {row.vec_id: tuple(row)[1:] for row in clustered_embeddings(spark, odd).collect()}
    rows = [(row.vec_id, row.embedding) for row in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()
            if row.embedding is not None and len(row.embedding) == 64 and all(x is not None and math.isfinite(x) for x in row.embedding)]
    ids, points = [name for name, _ in rows], np.array([[math.floor(256 * x) for x in vector] for _, vector in rows])
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())[:40]
    centroids = points[first]
    for turn in range(6):
        distances = np.stack([((points - centroid) ** 2).sum(1) for centroid in centroids], 1)
        cluster, least = distances.argmin(1), distances.min(1)
        if turn < 5:
            centroids = np.array([points[cluster == k].sum(0) // max((cluster == k).sum(), 1) if (cluster == k).any() else centroid
                                  for k, centroid in enumerate(centroids)])
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    assert found == {name: (k, d, least[cluster == k].sum(), least.sum(), names[k]) for name, k, d in zip(ids, cluster, least)}


def test_odd_rows(spark):
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [-0.001, 3.0]), (None, [1e30, -1e30]), (3, None), (4, []), (5, [1.0]),
            (6, [None, 1.0]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0])]
    table = spark.createDataFrame([(*row, "c") for row in rows], "vec_id long, embedding array<float>, cluster string")
    found = clustered(table, clusters=4, dimensions=2)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(((row.vec_id, row.distance, tuple(row.centroid)) for row in found.collect()), key=str) == sorted(
        [(1, 0, (0, 0)), (1, 0, (0, 0)), (2, 0, (-1, 768)), (None, 0, (LARGEST, -LARGEST))], key=str)
    far = clustered(table.where("vec_id is null or vec_id = 1"), clusters=1, rounds=0, dimensions=2).where("vec_id is null")
    assert far.first().distance == 2 * LARGEST ** 2
    assert clustered(table.limit(0), dimensions=2).count() == 0
