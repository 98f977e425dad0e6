"""Robust scaling, k-means validity and recovery, exact silhouettes, cluster labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.operators import cluster


def test_scaling_keeps_near_constant_shape(spark):
    rows = [(i, 0.0 if i < 9 else 1.0, float(i), 2.0) for i in range(10)]
    df = spark.createDataFrame(rows, "subscriber_id long, a double, b double, c double")
    out = {r["subscriber_id"]: r for r in cluster.robust_scale(df, ("a", "b", "c")).collect()}
    assert [out[i]["s_a"] for i in range(10)] == [0.0] * 9 + [1.0]
    assert out[0]["s_b"] == pytest.approx((0 - 4.5) / 4.5)
    assert all(out[i]["s_c"] == 0.0 for i in range(10))


def _two_groups(spark, n=60):
    rng = np.random.default_rng(0)
    a = rng.normal(0, 0.3, (n, 3))
    b = rng.normal(6, 0.3, (n, 3))
    pts = np.vstack([a, b])
    rows = [(i, *map(float, p), 0 if i < n else 1) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "subscriber_id long, x double, y double, z double, truth int"), pts


def _brute_silhouette(pts, labels):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_kmeans_recovers_planted_groups_and_is_valid(spark):
    df, pts = _two_groups(spark)
    fit = cluster.best_kmeans(df, ("x", "y", "z"), [2], seeds=(1, 2, 3))[2]
    assigned = cluster.assign(df, ("x", "y", "z"), fit["centers"])
    pairs = {(r["truth"], r["cluster"]) for r in assigned.select("truth", "cluster").distinct().collect()}
    assert len(pairs) == 2 and len({p[1] for p in pairs}) == 2
    labels = np.array([r["cluster"] for r in assigned.orderBy("subscriber_id").collect()])
    centers = np.array([pts[labels == j].mean(axis=0) for j in range(2)])
    nearest = np.argmin(((pts[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    assert (nearest == labels).all()
    wcss = sum(((pts[labels == j] - centers[j]) ** 2).sum() for j in range(2))
    assert fit["wcss"] == pytest.approx(wcss)


def test_starts_get_points_that_kmeans_keeps_itself(spark, monkeypatch):
    cached = []

    class Watched(cluster.KMeans):
        def fit(self, dataset, params=None):
            cached.append(dataset.storageLevel.useMemory)
            return super().fit(dataset, params)

    monkeypatch.setattr(cluster, "KMeans", Watched)
    cluster.best_kmeans(_two_groups(spark)[0], ("x", "y", "z"), [2], seeds=(1, 2))
    # KMeans decodes a cached DataFrame anew in every step.
    assert cached == [False, False]


def test_silhouette_matches_brute_force(spark):
    _, pts = _two_groups(spark, 25)
    # Equal points, and a cluster with a single member.
    pts = np.vstack([pts, pts[:7], pts[:3], [[40.0, 40.0, 40.0]]])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double, z double")
    centers = np.vstack([pts[3], pts[30], pts[5], pts[-1]])
    labels = np.argmin(((pts[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    got = cluster.silhouettes(df, ("x", "y", "z"), {4: centers}, block_rows=16)
    assert got[4] == pytest.approx(_brute_silhouette(pts, labels), rel=1e-9)


def test_one_measurement_gives_the_distance_sums_of_both_blocks():
    rng = np.random.default_rng(3)
    # The first group is longer than one tile.
    groups, others = np.repeat([0, 1], [cluster.TILE_ROWS + 40, 3]), np.repeat([0, 1, 2], [5, 30, 1])
    a, b = rng.normal(0, 9, (3, len(groups))), rng.normal(4, 1, (3, len(others)))
    wa, wb = rng.integers(1, 9, len(groups)).astype(float), rng.integers(1, 9, len(others)).astype(float)
    there, back = cluster._distance_sums(a, wa, groups, b, wb, others)
    distance = np.sqrt(((a[:, :, None] - b[:, None, :]) ** 2).sum(0))
    assert there == pytest.approx(np.column_stack([distance[:, others == g] @ wb[others == g] for g in range(3)]), rel=1e-12)
    assert back == pytest.approx(np.column_stack([wa[groups == g] @ distance[groups == g] for g in range(2)]), rel=1e-12)


def test_cluster_label_ignores_numbering(spark):
    rows = [(1, 0, 0.9, 5.0), (2, 0, 0.8, 4.0), (3, 1, 0.0, 1.0), (4, 1, 0.1, 2.0)]
    df = spark.createDataFrame(rows, "subscriber_id long, cluster int, clks_b4_opn_prop double, click_counts_avg double")
    a = {r["subscriber_id"]: r["kmeans_bot"] for r in cluster.cluster_to_label(df).collect()}
    flipped = df.withColumn("cluster", 1 - F.col("cluster"))
    b = {r["subscriber_id"]: r["kmeans_bot"] for r in cluster.cluster_to_label(flipped).collect()}
    assert a == b == {1: 1, 2: 1, 3: 0, 4: 0}


def test_silhouettes_of_several_clusterings_at_once(spark):
    df, pts = _two_groups(spark, 25)
    cols = ("x", "y", "z")
    fits = cluster.best_kmeans(df, cols, (2, 3, 4), seeds=(1, 2))
    together = cluster.silhouettes(df, cols, {k: f["centers"] for k, f in fits.items()}, block_rows=16)
    for k, f in fits.items():
        labels = np.array([r["cluster"] for r in cluster.assign(df, cols, f["centers"]).orderBy("subscriber_id").collect()])
        assert together[k] == pytest.approx(_brute_silhouette(pts, labels), rel=1e-9)


def test_slow_start_goes_on_until_no_row_moves(spark):
    pts = np.random.default_rng(2).uniform(0, 1, (3000, 2))
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    # All centres in one corner: they need many steps to spread.
    fit = cluster._until_settled(df.cache(), ["x", "y"], np.array([[0.001 * j, 0.0] for j in range(6)]))
    labels = np.argmin(((pts[:, None, :] - fit["centers"][None]) ** 2).sum(-1), axis=1)
    means = np.array([pts[labels == j].mean(axis=0) for j in range(6)])
    assert fit["centers"] == pytest.approx(means, rel=1e-9)
    assert fit["wcss"] == pytest.approx(((pts - means[labels]) ** 2).sum())
