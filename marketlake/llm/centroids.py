"""Centroid clustering of vectors in integer arithmetic, with exact and repeatable results.

Every round is one pass over the vectors. Distances to all centroids, which are part of the
expression as literal arrays, are computed in the JVM; only the sums of each cluster leave
the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import store

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
DIMENSIONS = 64
# Components beyond this are set to it, so that squared distances fit 64 bits, and so do sums
# of up to 2**36 components.
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, vector: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Rows whose vector has ``dimensions`` finite components, with ``point``: the whole part
    (floor) of each component times ``scale``, kept within plus and minus ``LARGEST``."""
    given = F.col(vector)
    usable = (F.size(given) == dimensions) & F.forall(given, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    point = F.transform(given, lambda x: F.floor(F.greatest(F.least(scale * x.cast("double"), F.lit(float(LARGEST))),
                                                            F.lit(-float(LARGEST)))))
    return table.where(F.coalesce(usable, F.lit(False))).withColumn("point", point)


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid with the smallest squared distance; the smaller
    number wins a tie."""

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(point, centroid, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    listed = F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in centroid) + ')' for centroid in centroids)})")
    return F.array_min(F.transform(listed, lambda centroid, k: F.struct(distance(centroid).alias("distance"), k.alias("cluster"))))


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's exact mean, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("point", F.lit(k))).alias(f"sum{k}") for k in range(len(centroids[0]))]
    found = (points.select("point", nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
             .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect())
    means = {row.cluster: [total // row.n for total in row[2:]] for row in found}
    return [means.get(k, centroid) for k, centroid in enumerate(centroids)]


def first_centroids(points: DataFrame, vec_id: str, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; equal ids follow in the order of their
    vectors, rows without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    return [list(row.point) for row in points.select("point", draw.alias("draw"))
            .orderBy(F.asc_nulls_last("draw"), "point").limit(clusters).collect()]


def clustered(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 2) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid (the integers of its final centroid).

    Vectors that are NULL, have another length or hold a NULL or infinite component are left
    out. Fewer vectors than ``clusters`` give as many clusters as there are vectors; none give
    no rows. Repeated rows each count. Other columns are ignored.
    """
    points = store(whole_vectors(table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector",
                                 dimensions, scale).select("vec_id", "point"), "points")
    centroids = first_centroids(points, "vec_id", clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        centroids = moved(points, centroids)
    found = store(points.select("vec_id", nearest(F.col("point"), centroids).alias("nearest"))
                  .select("vec_id", F.col("nearest.cluster").alias("cluster"), F.col("nearest.distance").alias("distance")),
                  "clustered")
    sums = {row.cluster: int(row.total) for row in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    figures = found.sparkSession.createDataFrame(
        [(k, sums.get(k, 0), sum(sums.values()), centroid) for k, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
