"""Distributed model steps against brute-force versions on small rows the tests build."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from lapsewise.models.clustering import fit_kmeans, macro_segments, micro_clusters, nearest_centre
from lapsewise.models.scaling import MinMaxScaler


def test_nearest_centre_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.random((9, 4))
    points = rng.random((200, 4))
    # An exact tie between centres 2 and 5 goes to the lower id.
    centres[5] = centres[2]
    points[0] = centres[2]
    centre_df = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "micro_cluster int, centroid array<double>"
    )
    point_df = spark.createDataFrame(
        [(i, [float(v) for v in p]) for i, p in enumerate(points)], "client_id long, scaled array<double>"
    ).repartition(5)
    got = {r["client_id"]: (r["micro_cluster"], r["distance"]) for r in nearest_centre(point_df, centre_df).collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        d = np.sqrt(((centres - p) ** 2).sum(axis=1))
        best = int(np.argmin(d))
        assert got[i][0] == best
        assert abs(got[i][1] - d[best]) < 1e-9


def _greedy_ward(points: np.ndarray):
    """One cheapest merge at a time: the textbook Ward procedure."""
    clusters = {i: (frozenset([i]), points[i].copy(), 1) for i in range(len(points))}
    merges = []
    next_id = len(points)
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            _, ca, na = clusters[a]
            _, cb, nb = clusters[b]
            cost = na * nb / (na + nb) * float(((ca - cb) ** 2).sum())
            if best is None or cost < best[0]:
                best = (cost, a, b)
        _, a, b = best
        ma, ca, na = clusters.pop(a)
        mb, cb, nb = clusters.pop(b)
        merges.append((ma | mb, float(np.sqrt(((ca - cb) ** 2).sum()))))
        clusters[next_id] = (ma | mb, (ca * na + cb * nb) / (na + nb), na + nb)
        next_id += 1
    return merges


def _vectors(spark, points, key="client_id", column="scaled"):
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, f"{key} long, {column} array<double>").repartition(4)


def test_scaler_reaches_both_ends_and_survives_saving(spark, tmp_path):
    points = np.random.default_rng(8).normal(size=(50, 3))
    points[:, 2] = 4.0
    rows = _vectors(spark, points, column="vector")
    MinMaxScaler.fit(rows).save(spark, str(tmp_path / "scaler"))
    saved = MinMaxScaler.load(spark, str(tmp_path / "scaler"))
    got = np.array([r.scaled for r in sorted(saved.transform(rows).collect())])
    low, high = points[:, :2].min(0), points[:, :2].max(0)
    assert np.allclose(got[:, :2], (points[:, :2] - low) / (high - low)) and not got[:, 2].any()


def test_clusters_are_stable_and_centres_are_means(spark):
    points = np.random.default_rng(10).random((300, 2))
    rows = _vectors(spark, points)
    found = sorted(micro_clusters(rows, fit_kmeans(rows, 12, 0, "scaled"), 2).collect())
    cluster, centre = np.array([r.micro_cluster for r in found]), np.array([r.centroid for r in found])
    centres = {c: points[cluster == c].mean(0) for c in set(cluster)}
    assert all(np.allclose(centre[cluster == c], m) for c, m in centres.items())
    own = ((points - centre) ** 2).sum(1)
    assert all((own <= ((points - m) ** 2).sum(1) + 1e-9).all() for m in centres.values())
    coarse = _vectors(spark, list(centres.values()), "micro_cluster", "centroid")
    segments = {r.segment: r.segment_centre for r in macro_segments(coarse, fit_kmeans(coarse, 3, 0, "centroid"), 2).collect()}
    assert sorted(segments) == [0, 1, 2] and segments[0][0] <= segments[1][0] <= segments[2][0]


def test_many_clusters_need_no_task_per_centre(spark):
    points = _vectors(spark, np.random.default_rng(11).random((1000, 12))).coalesce(4)
    spark.sparkContext.setJobGroup("many-clusters", "fit")
    try:
        model = fit_kmeans(points, 400, 0, "scaled", max_iter=3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.clusterCenters()) == 400
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("many-clusters") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) < 400


def test_few_distinct_points_give_fewer_clusters(spark):
    points = _vectors(spark, np.repeat(np.random.default_rng(12).random((30, 4)), 5, axis=0))
    assert len(fit_kmeans(points, 100, 0, "scaled", max_iter=3).clusterCenters()) == 30
