"""Robust scaling, k-means with several starts, silhouettes and the k sweep.

Scaling is column arithmetic with exact quantiles (MLlib's ``RobustScaler``
does not centre by default and zeroes a column whose IQR is 0; here an IQR of
0 is replaced by 1, so a near-constant column keeps its shape).

Clustering runs several seeded starts of MLlib's ``KMeans`` and takes the one
with the lowest within-cluster sum of squares. MLlib stops a start when its
centres hardly move. The kept start therefore goes on until no row changes
cluster, however long that takes: then every row is in the cluster with the
nearest mean. Only k centres per start reach the driver.

The mean silhouette is computed exactly with Euclidean (not squared)
distances. Equal points are merged into one with a weight. Distances are
summed block against block inside tasks: the points are cut into blocks, each
task receives two of them, measures every distance between them once, and
returns per point of either the distance sum to each cluster of every
clustering, which are then added up. Work is quadratic in the distinct points,
as the definition is, but no task holds more than two blocks and no pair is
ever materialised as a row.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators.sessions import CLUSTER_FEATURES
from clickguard.operators.stats import column_quantiles

DEFAULT_SEEDS = tuple(range(42, 52))
# Each point is sent once per block and returns as often, so large blocks keep the shuffles small.
SILHOUETTE_BLOCK_ROWS = 16384
# So many points of either block are measured at a time; their distances (512 KB) stay in the processor's cache.
TILE_ROWS = 256
# Starts fitted at the same time; each is a series of short jobs.
PARALLEL_FITS = 8


def robust_scale(df: DataFrame, cols=CLUSTER_FEATURES, prefix: str = "s_", keep=("subscriber_id",)) -> DataFrame:
    """``(x - median) / IQR`` per column over the input rows; an IQR of 0 counts as 1."""
    q = column_quantiles(df, cols, (0.25, 0.5, 0.75))
    out = []
    for c in cols:
        med, q1, q3 = q[c][0.5], q[c][0.25], q[c][0.75]
        iqr = (q3 - q1) if q1 is not None else None
        scale = 1.0 if not iqr else iqr
        centre = med if med is not None else 0.0
        out.append(((F.col(c) - F.lit(centre)) / F.lit(scale)).alias(prefix + c))
    return df.select(*keep, *out)


def _nearest(centers: np.ndarray, cols):
    """Column expression: index of the nearest centre (squared distance, ties to the lower index)."""
    dists = F.array(*[
        sum((F.col(c) - F.lit(float(centers[j, i]))) ** 2 for i, c in enumerate(cols))
        for j in range(len(centers))
    ])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _complete(scaled: DataFrame, cols) -> DataFrame:
    return scaled.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()


def _until_settled(data: DataFrame, cols, centers: np.ndarray) -> dict | None:
    """Move ``centers`` to their clusters' means until no row changes cluster; None if a cluster runs empty."""
    previous = None
    while True:
        cluster = _nearest(centers, cols)
        moved = F.lit(True) if previous is None else cluster != _nearest(previous, cols)
        rows = data.select(*cols, cluster.alias("cluster"), moved.alias("_moved")).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("_moved").alias("moved"),
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.sum((F.col(c) - _of_cluster(centers[:, i])) ** 2).alias(f"d{i}") for i, c in enumerate(cols)],
        ).orderBy("cluster").collect()
        if len(rows) < len(centers):
            return None
        if not any(r["moved"] for r in rows):
            return {"k": len(centers), "centers": centers, "wcss": float(sum(r[f"d{i}"] for r in rows for i in range(len(cols))))}
        previous, centers = centers, np.array([[r[f"m{i}"] for i in range(len(cols))] for r in rows])


def _of_cluster(values):
    """The value of the row's cluster."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("cluster") + 1)


def best_kmeans(scaled: DataFrame, cols, ks=(2,), seeds=DEFAULT_SEEDS) -> dict:
    """``{k: {'k', 'centers', 'wcss'}}`` of the best of several seeded starts for each k.

    Rows with a null in ``cols`` take no part. A start that loses a cluster is
    passed over for the next best; without any other, the job fails.
    """
    cols, ks = list(cols), list(ks)
    data = _complete(scaled, cols).cache()
    data.count()
    # Not cached: KMeans then keeps its own vectors, and no step has to decode cached columns again.
    points = data.select(array_to_vector(F.array(*cols)).alias("features"))

    def fit(start):
        k, seed = start
        model = KMeans(k=k, seed=seed, maxIter=100).fit(points)
        return k, model.summary.trainingCost, seed, np.array(model.clusterCenters())

    def settle(k):
        ranked = sorted((f for f in fits if f[0] == k and len(f[3]) == k), key=lambda f: f[1:3])
        return next(filter(None, (_until_settled(data, cols, f[3]) for f in ranked)), None)

    with ThreadPool(PARALLEL_FITS) as pool:
        fits = pool.map(inheritable_thread_target(scaled.sparkSession)(fit), [(k, seed) for k in ks for seed in seeds], chunksize=1)
        best = dict(zip(ks, pool.map(inheritable_thread_target(scaled.sparkSession)(settle), ks, chunksize=1)))
    data.unpersist()
    missing = [k for k in ks if best[k] is None]
    if missing:
        raise RuntimeError(f"no k-means clustering without empty clusters found for k in {missing}")
    return best


def assign(scaled: DataFrame, cols, centers: np.ndarray) -> DataFrame:
    """Add ``cluster``: the nearest centre's index (ties to the lower index)."""
    return scaled.withColumn("cluster", _nearest(centers, list(cols)).cast("int"))


def cluster_to_label(df: DataFrame, cluster: str = "cluster", by: str = "clks_b4_opn_prop",
                     then: str = "click_counts_avg", label: str = "kmeans_bot") -> DataFrame:
    """Mark the cluster that looks automated as 1.

    Highest mean ``by`` wins; ties go to the higher mean ``then``, then the
    lower cluster number. Renumbering clusters never changes the label.
    """
    means = df.groupBy(cluster).agg(F.avg(by).alias("_a"), F.avg(then).alias("_b")).collect()
    if not means:
        return df.withColumn(label, F.lit(None).cast("int"))
    best = min(means, key=lambda r: (-(r["_a"] if r["_a"] is not None else float("-inf")),
                                     -(r["_b"] if r["_b"] is not None else float("-inf")), r[cluster]))[cluster]
    return df.withColumn(label, (F.col(cluster) == F.lit(best)).cast("int"))


def cluster_profile(df: DataFrame, label: str, features) -> DataFrame:
    """Rows and mean of each unscaled feature per label, rounded to 4 places (halves to even)."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("subscribers"), *[F.bround(F.avg(c), 4).alias(c) for c in features])


def _tiles(groups: np.ndarray) -> list[tuple[slice, int]]:
    """Stretches of at most ``TILE_ROWS`` rows of one group each; ``groups`` is sorted."""
    starts = [*np.flatnonzero(np.diff(groups, prepend=-1)), len(groups)]
    return [(slice(i, min(i + TILE_ROWS, end)), groups[start])
            for start, end in zip(starts, starts[1:]) for i in range(start, end, TILE_ROWS)]


def _distance_sums(points, weights, groups, others, other_weights, other_groups) -> tuple[np.ndarray, np.ndarray]:
    """Weighted distance sums of ``points`` to each group of ``others``, and the other way round.

    Points come as one array per coordinate, sorted by group.
    """
    there = np.zeros((len(groups), other_groups.max(initial=-1) + 1))
    back = np.zeros((len(other_groups), groups.max(initial=-1) + 1))
    other_tiles = _tiles(other_groups)
    for rows, group in _tiles(groups):
        for columns, other_group in other_tiles:
            distance = 0.0
            for x, y in zip(points, others):
                step = np.subtract.outer(x[rows], y[columns])
                distance += np.square(step, out=step)
            np.sqrt(distance, out=distance)
            there[rows, other_group] += distance @ other_weights[columns]
            back[columns, group] += weights[rows] @ distance
    return there, back


def silhouettes(scaled: DataFrame, cols, centers_by_k: dict, block_rows: int = SILHOUETTE_BLOCK_ROWS) -> dict:
    """Exact mean silhouettes of several clusterings of the same rows, in one pass: ``{k: silhouette}``.

    A row in a one-member cluster scores 0. Rows with a null in ``cols`` take no part.
    """
    cols, ks = list(cols), sorted(centers_by_k)
    clusters = [(k, j) for k in ks for j in range(k)]
    points = _complete(scaled, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_w")).select("*", *[
        _nearest(np.asarray(centers_by_k[k]), cols).alias(f"_k{k}") for k in ks]).cache()
    blocks = max(1, math.ceil(points.count() / block_rows))
    sizes = points.agg(*[F.sum(F.when(F.col(f"_k{k}") == j, F.col("_w")).otherwise(0)).alias(f"d{k}_{j}")
                         for k, j in clusters]).first().asDict()
    # Every pair of blocks, and every block with itself, is one group.
    pairs = points.withColumn("_block", F.pmod(F.xxhash64(*cols), F.lit(blocks)).cast("int")) \
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("_low", F.least("_block", "_with")).withColumn("_high", F.greatest("_block", "_with")) \
        .repartition(blocks * (blocks + 1) // 2, "_low", "_high")
    labels = [f"_k{k}" for k in ks]

    def block_sums(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Points that share their cluster in every clustering form a group.
        pdf = pdf.sort_values(labels, ignore_index=True)
        sides = []
        for block in key:
            side = pdf[pdf["_block"] == block]
            groups = side.groupby(labels).ngroup().to_numpy()
            firsts = side[labels].drop_duplicates()
            members = np.column_stack([firsts[f"_k{k}"] == j for k, j in clusters]).astype(float)
            sides.append((side, members, ([side[c].to_numpy() for c in cols], side["_w"].to_numpy(float), groups)))
        (low, low_members, low_points), (high, high_members, high_points) = sides
        there, back = _distance_sums(*low_points, *high_points)
        scored = [(low, there @ high_members)] + ([(high, back @ low_members)] if key[0] != key[1] else [])
        return pd.concat([pd.concat([side[[*cols, "_w", *labels]].reset_index(drop=True),
                                     pd.DataFrame(sums, columns=[f"d{k}_{j}" for k, j in clusters])], axis=1)
                          for side, sums in scored])

    kept = [*cols, "_w", *labels]
    schema = ", ".join([*(f"`{c}` double" for c in cols), "_w long", *(f"_k{k} int" for k in ks),
                        *(f"d{k}_{j} double" for k, j in clusters)])
    totals = pairs.groupBy("_low", "_high").applyInPandas(block_sums, schema) \
        .groupBy(*kept).agg(*[F.sum(f"d{k}_{j}").alias(f"d{k}_{j}") for k, j in clusters])

    def score(k):
        own = F.col(f"_k{k}")
        pick = lambda values: F.element_at(F.array(*values), own + 1)
        size = pick([F.lit(sizes[f"d{k}_{j}"]) for j in range(k)])
        a = F.try_divide(pick([F.col(f"d{k}_{j}") for j in range(k)]), size - 1)
        b = F.array_min(F.array(*[F.when(own != j, F.col(f"d{k}_{j}") / F.lit(sizes[f"d{k}_{j}"]))
                                  for j in range(k) if sizes[f"d{k}_{j}"]]))
        return F.when(size > 1, F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))).otherwise(0.0)

    means = totals.agg(*[(F.sum(score(k) * F.col("_w")) / F.sum("_w")).alias(str(k)) for k in ks]).first()
    points.unpersist()
    return {k: float("nan") if means[str(k)] is None else means[str(k)] for k in ks}


def sweep_kmeans(scaled: DataFrame, cols, ks=range(2, 11), seeds=DEFAULT_SEEDS, with_silhouette: bool = True) -> list[dict]:
    """The best k-means clustering for every k, with its WCSS and (optionally) exact silhouette."""
    best = best_kmeans(scaled, cols, ks, seeds)
    scores = silhouettes(scaled, cols, {k: f["centers"] for k, f in best.items()}) if with_silhouette else {}
    return [f | ({"silhouette": scores[k]} if with_silhouette else {}) for k, f in best.items()]
