"""Hard negatives for contrastive training: other-label vectors that score just below a positive.

Anchors of one label are clustered by direction. In each tile of candidates a
cluster sorts the candidates once by an upper bound on their score with any of
its members: a candidate's angle to a member is at least its angle to the
cluster's centre less the cluster's radius. All members walk that one list, and
a member leaves it when no later candidate can change its results.

Scores are inner products of whole numbers, computed as matrix products in
doubles. They are exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.best_rows import BestRows, blocks
from clickguard.sources.files import materialize

ANCHORS_AT_ONCE = 8192  # anchors that share one pass over the candidates
TILE_VALUES = 1 << 22  # numbers in a tile of candidates, 32 MB as doubles
FIRST_STEP, LONGEST_STEP = 256, 4096  # candidates that a cluster's members score at once


@dataclass
class Cluster:
    """Anchors of one label and direction: which ones, their centre and the widest angle to it."""

    label: str
    members: np.ndarray
    centre: np.ndarray
    radius: float


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def cluster_anchors(vectors: np.ndarray, labels: np.ndarray, rounds: int = 5) -> list[Cluster]:
    """Spherical k-means within each label, with about the square root of its anchors as clusters."""
    clusters = []
    for label in np.unique(labels):
        at = np.flatnonzero(labels == label)
        unit = _directions(vectors[at])
        centres = unit[:: max(1, int(len(at) ** 0.5))]
        for _ in range(rounds):
            nearest = (unit @ centres.T).argmax(1)
            sums = np.zeros(centres.shape)
            np.add.at(sums, nearest, unit)
            centres = _directions(sums)
        nearest = (unit @ centres.T).argmax(1)
        for i in np.unique(nearest):
            members = at[nearest == i]
            moving = unit[nearest == i][np.abs(vectors[members]).max(1, initial=0) > 0]  # zero vectors score 0 anyway
            lowest = (moving @ centres[i]).min(initial=1.0)
            clusters.append(Cluster(str(label), members, centres[i], float(np.arccos(np.clip(lowest, -1, 1)))))
    return clusters


def walk(cluster: Cluster, vectors: np.ndarray, requests: np.ndarray, anchors: np.ndarray, caps: np.ndarray,
         best: BestRows, rows: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
    """Offer the candidates ``rows`` with these ``ids`` to the cluster's requests.

    Request ``i`` belongs to the anchor ``anchors[i]``, a row of ``vectors`` with
    the id ``own[i]``, and takes scores from ``best.bar[i]`` to ``caps[i]``.
    """
    length = np.linalg.norm(rows, axis=1)
    angle = np.arccos(np.clip(_directions(rows) @ cluster.centre, -1, 1))
    bound = length * np.cos(np.maximum(0, angle - cluster.radius))
    order = np.argsort(-bound, kind="stable")
    reach = np.linalg.norm(vectors, axis=1)
    slack = 1 + 1e-6 * length.max(initial=0) * reach.max(initial=0)  # far above the rounding of the angles
    at, step = 0, FIRST_STEP
    while at < len(order):
        requests = requests[reach[anchors[requests]] * bound[order[at]] + slack >= best.bar[requests]]
        if not len(requests):
            return
        some = order[at:at + step]
        who, request_of = np.unique(anchors[requests], return_inverse=True)
        scores = (vectors[who] @ rows[some].T)[request_of]
        good = (scores >= best.bar[requests, None]) & (scores <= caps[requests, None]) & (ids[some] != own[requests, None])
        i, j = np.nonzero(good)
        best.add(requests[i], scores[i, j], ids[some[j]])
        at, step = at + step, min(2 * step, LONGEST_STEP)


def _tiles(batches, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of several batches at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows * size >= TILE_VALUES:
            yield _tile(held, size)
            held, rows = [], 0
    if rows:
        yield _tile(held, size)


def _tile(held: list[pa.RecordBatch], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(held)
    ids, labels, values = (np.concatenate([c.to_numpy(zero_copy_only=False) for c in chunks]) for chunks in (
        table["id"].chunks, table["label"].chunks, [c.flatten() for c in table["vector"].chunks]))
    return ids, labels.astype(str), values.reshape(len(ids), size)


def _best_candidates(candidates: DataFrame, size: int, vectors: np.ndarray, ids: np.ndarray, clusters: list[Cluster],
                     requests: list[tuple], same_label: bool, k: int) -> DataFrame:
    """The first ``k`` candidates of each request (anchor's row, lowest and highest score): ``request``, ``score``, ``id``."""
    anchors = np.array([r[0] for r in requests], np.int64)
    floors, caps = (np.array([r[i] for r in requests], np.float64) for i in (1, 2))
    of_cluster = [np.flatnonzero(np.isin(anchors, c.members)) for c in clusters]
    spark = candidates.sparkSession
    shared = spark.sparkContext.broadcast((vectors, ids, clusters, anchors, floors, caps, of_cluster))

    def mine(batches):
        vectors, ids, clusters, anchors, floors, caps, of_cluster = shared.value
        best = BestRows(floors, k)
        for tile_ids, labels, rows in _tiles(batches, size):
            for cluster, asked in zip(clusters, of_cluster):
                at = np.flatnonzero((labels == cluster.label) == same_label)
                walk(cluster, vectors, asked, anchors, caps, best, rows[at], tile_ids[at], ids[anchors])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.group, best.score, best.id)], ["request", "score", "id"])

    found = candidates.mapInArrow(mine, "request long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _mine_block(candidates: DataFrame, size: int, anchors: list, positives: int, negatives: int,
                lowest: int, highest: int) -> DataFrame:
    spark = candidates.sparkSession
    vectors = np.array([r["vector"] for r in anchors], np.float64).reshape(len(anchors), size)
    ids = np.array([r["id"] for r in anchors], np.int64)
    clusters = cluster_anchors(vectors, np.array([r["label"] for r in anchors]))
    every = [(i, -np.inf, np.inf) for i in range(len(anchors))]
    near = _best_candidates(candidates, size, vectors, ids, clusters, every, True, positives).collect()
    pairs = sorted({(r["request"], r["id"], r["score"]) for r in near})
    # Whole scores s with lowest * p <= 100 * s <= highest * p.
    asked = [(a, -(-lowest * p // 100), highest * p // 100) for a, _, p in pairs]
    found = _best_candidates(candidates, size, vectors, ids, clusters, asked, False, negatives)
    named = spark.createDataFrame([(i, int(ids[a]), b, p) for i, (a, b, p) in enumerate(pairs)],
                                  "request long, anchor_id long, positive_id long, positive_score long")
    return found.join(F.broadcast(named), "request").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """Positives and hard negatives for the anchors among ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Each component x counts as floor(``scale`` * x), and a row's score is its inner
    product with the anchor. Higher scores come first, ties by smaller id. An
    anchor's positives are its first other rows of the same label. For each, the
    negatives are the first rows of another label that score between ``lowest`` and
    ``highest`` percent of the positive. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``;
    positives without such a row are absent.

    Rows without id or label take no part, nor do those whose vector is null or
    holds a null or non-finite component or none at all. Zero vectors score 0. Only vectors of one
    length are compared. Rows that repeat an anchor's id are one anchor (the first
    by label and vector) and never its own positive or negative; other repeated
    rows are ranked as often as they occur.

    Anchors are read in blocks of about ``ANCHORS_AT_ONCE``, each with two passes
    over the candidates, so no task holds more than a block and a tile.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor")) \
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))) \
        .withColumn("size", F.size("vector"))
    rows = materialize(spark, rows, "whole_vectors")
    anchors = rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")) \
        .select("id", "first.*", F.size("first.vector").alias("size"))
    anchors = materialize(spark, anchors, "anchors")
    found = []
    for size in sorted(r["size"] for r in anchors.select("size").distinct().collect()):
        candidates = rows.filter(F.col("size") == size).select("id", "label", "vector")
        for block in blocks(anchors.filter(F.col("size") == size), "id", ANCHORS_AT_ONCE):
            if block and size:
                found.append(_mine_block(candidates, size, block, positives, negatives, lowest, highest))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found)
