"""K-means clustering on an ``embedding`` column."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.vectors import euclidean_distance


def fit_kmeans(
    points: DataFrame, num_clusters: int, iterations: int, start: str = "k-means||"
) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters,
        maxIter=iterations,
        initMode=start,
        tol=1e-3,
        seed=0,
        predictionCol="cluster",
    )
    return kmeans.fit(
        points.select(array_to_vector(F.col("embedding")).alias("features"))
    )


def cluster_points(
    points: DataFrame, num_clusters: int, iterations: int = 50
) -> DataFrame:
    """Replace ``embedding`` with ``cluster``, ``cluster_size`` and the ``distance`` to the cluster centroid.

    ``points`` is scanned several times, so it should be materialized first.
    """
    vectors = points.withColumn("features", array_to_vector(F.col("embedding")))
    if points.isEmpty():
        assigned = vectors.withColumn("cluster", F.lit(0))
    else:
        assigned = fit_kmeans(points, num_clusters, iterations).transform(vectors)
    # The model's centroids lag one iteration behind its assignments, so recompute them from the assigned points.
    centroids = assigned.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    # Safe to broadcast: there is one row per cluster, regardless of the number of points.
    return assigned.join(F.broadcast(centroids), "cluster").select(
        *points.drop("embedding").columns,
        "cluster",
        "cluster_size",
        euclidean_distance(F.col("embedding"), F.col("mean")).alias("distance"),
    )
