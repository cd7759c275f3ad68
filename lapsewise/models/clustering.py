"""Two-stage k-means segmentation and nearest-centre assignment.

Stage one groups clients into up to 500 micro-clusters with MLlib k-means
on their scaled profiles; stage two groups the micro-cluster centres into
three segments, each centre weighing the same.  Clients inherit the
segment of their micro-cluster.  Both fits run until no centre moves
(tolerance 0), so every reported centre is the mean of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Centres compared at a time in nearest-centre assignment.
CENTRE_BLOCK = 50_000


def fit_kmeans(points: DataFrame, k: int, seed: int, column: str, max_iter: int = 300) -> KMeansModel:
    """Clusters of the points; fewer than ``k`` where the points don't yield that many first centres.

    With many clusters the row solver sends the distances between all centres to the driver in
    every iteration. The block solver does not, but needs ``k`` first centres, so these are drawn first.
    """
    data = points.select(array_to_vector(F.col(column)).alias("features"))
    means = KMeans(k=k, seed=seed, maxIter=0, tol=0.0, featuresCol="features")
    solver = "block" if len(means.fit(data).clusterCenters()) == k else "row"
    return means.setMaxIter(max_iter).setSolver(solver).fit(data)


def assign_with_model(points: DataFrame, model: KMeansModel, column: str, out: str) -> DataFrame:
    """Each point's cluster under a fitted model."""
    with_vec = points.withColumn("features", array_to_vector(F.col(column)))
    return model.setPredictionCol(out).transform(with_vec).drop("features")


def member_means(assigned: DataFrame, cluster: str, column: str, width: int, out: str) -> DataFrame:
    """Mean vector of each cluster's members."""
    return assigned.groupBy(cluster).agg(
        F.array(*[F.avg(F.col(column)[i]) for i in range(width)]).alias(out)
    )


def model_centres(model: KMeansModel, spark: SparkSession) -> DataFrame:
    """(micro_cluster, centroid): the centres of a fitted model, one row per cluster."""
    rows = [(i, [float(x) for x in centre]) for i, centre in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "micro_cluster int, centroid array<double>")


def micro_clusters(scaled: DataFrame, model: KMeansModel, width: int) -> DataFrame:
    """(client_id, micro_cluster, centroid) with centroids as member means."""
    assigned = assign_with_model(scaled, model, "scaled", "micro_cluster").select(
        "client_id", F.col("micro_cluster").cast("int"), "scaled"
    )
    centres = member_means(assigned, "micro_cluster", "scaled", width, "centroid")
    return assigned.join(centres, "micro_cluster").select("client_id", "micro_cluster", "centroid")


def macro_segments(centroids: DataFrame, model: KMeansModel, width: int) -> DataFrame:
    """(micro_cluster, segment, segment_centre); segments numbered by ascending first coordinate."""
    assigned = assign_with_model(centroids, model, "centroid", "raw_segment")
    centres = member_means(assigned, "raw_segment", "centroid", width, "segment_centre")
    # One row per segment: the numbering window runs on k rows.
    order = Window.orderBy(F.col("segment_centre")[0], F.col("raw_segment"))
    numbered = centres.select(
        "raw_segment", "segment_centre", (F.row_number().over(order) - 1).cast("int").alias("segment")
    )
    return assigned.join(numbered, "raw_segment").select(
        F.col("micro_cluster").cast("int"), "segment", "segment_centre"
    )


def _centre_blocks(centroids: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and coordinates of the centres, ``size`` at a time, by ascending id."""
    rows = centroids.select("micro_cluster", "centroid").orderBy("micro_cluster").toLocalIterator()
    width = None
    while block := list(islice(rows, size)):
        width = width or len(block[0][1])
        if any(len(r[1]) != width for r in block):
            raise ValueError("centres have different lengths")
        yield np.array([r[0] for r in block], dtype=np.int32), np.array([r[1] for r in block], dtype=np.float64)


def nearest_centre(
    points: DataFrame, centroids: DataFrame, column: str = "scaled", block_size: int = CENTRE_BLOCK
) -> DataFrame:
    """(client_id, micro_cluster, distance): the nearest given centre, ties to the lowest id.

    Tasks compare their points with one block of centres after the other and keep
    the nearest so far, so any number of centres works and no point-centre pair
    leaves a task.
    """
    best = points.select(
        "client_id", column, F.lit(None).cast("int").alias("micro_cluster"), F.lit(float("inf")).alias("distance")
    )
    schema = best.schema
    for ids, centres in _centre_blocks(centroids, block_size):
        best = best.mapInPandas(_closer(ids, centres, column), schema)
    return best.select("client_id", "micro_cluster", "distance")


def _closer(ids: np.ndarray, centres: np.ndarray, column: str):
    """Replace each point's centre where one of ``centres`` is strictly nearer."""

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            points = np.vstack(pdf[column].to_numpy())
            if points.shape[1] != centres.shape[1]:
                raise ValueError(
                    f"vectors have {points.shape[1]} positions but the centres have {centres.shape[1]}"
                )
            # Chunks keep the chunk x centres x positions block small.
            step = max(1, 4_000_000 // centres.size)
            nearest, distance = np.empty(len(points), dtype=np.int64), np.empty(len(points))
            for start in range(0, len(points), step):
                squares = ((points[start : start + step, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
                nearest[start : start + step] = squares.argmin(axis=1)
                distance[start : start + step] = np.sqrt(squares.min(axis=1))
            nearer = distance < pdf["distance"].to_numpy()
            pdf["micro_cluster"] = pdf["micro_cluster"].astype("Int32").where(~nearer, pd.array(ids[nearest], "Int32"))
            pdf["distance"] = np.where(nearer, distance, pdf["distance"])
            yield pdf

    return assign
