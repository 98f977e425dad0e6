"""Near-equal embedding vectors, found through spherical caps.

A filter is a random direction, and a vector belongs to all filters whose
direction it exceeds by a threshold. Directions are products of two codes, one
for each half of the dimensions, so a vector's filters among a million are read
off short lists of partial scores. Vectors of almost the same direction share
most of their filters, others hardly any. Vectors are joined on their filters, each pair
at its first common one, and the cosine of every pair is computed.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.components import connected_components
from clickguard.sources.files import materialize

CODES, TURNS = 512, 4  # codes per half, and turned copies of the space with filters of their own
FILTERS, LEAST_FILTERS = 6, 6  # expected filters of a vector in each turn, and the fewest


@lru_cache(maxsize=4)
def _codes(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each turn, the codes of both halves as columns: all of one length, so that no filter is favoured."""
    draw = np.random.RandomState(size).standard_normal
    turns = []
    for _ in range(TURNS):
        turn, _ = np.linalg.qr(draw((size, size)))
        halves = []
        for part in (turn[:, :size // 2], turn[:, size // 2:]):
            codes = draw((part.shape[1], CODES))
            length = np.linalg.norm(codes, axis=0)
            halves.append(part @ (codes * (np.sqrt(part.shape[1]) / np.where(length > 0, length, 1))))
        turns.append(tuple(halves))
    return turns


def _decode(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of codes whose scores add up to the threshold, and the sums. Codes too low for any partner are skipped."""
    rows, columns = np.flatnonzero(x >= threshold - y.max()), np.flatnonzero(y >= threshold - x.max())
    sums = x[rows, None] + y[columns]
    i, j = np.nonzero(sums >= threshold)
    return rows[i], columns[j], sums[i, j]


def filters_of(vectors: np.ndarray) -> list[np.ndarray]:
    """The filters of each row of unit vectors, ascending.

    A vector that exceeds fewer than ``LEAST_FILTERS`` directions of a turn lowers
    its own threshold until it has as many.
    """
    vectors = np.pad(vectors, ((0, 0), (0, max(0, 16 - vectors.shape[1]))))  # a few dimensions alone have equal codes
    usual = NormalDist().inv_cdf(1 - FILTERS / CODES ** 2)
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for turn, (left, right) in enumerate(_codes(vectors.shape[1])):
        for lists, x, y in zip(found, vectors @ left, vectors @ right):
            threshold = usual
            rows, columns, sums = _decode(x, y, threshold)
            while len(sums) < LEAST_FILTERS:
                threshold -= 0.25
                rows, columns, sums = _decode(x, y, threshold)
            if threshold < usual:
                best = sums >= np.partition(sums, -LEAST_FILTERS)[-LEAST_FILTERS]
                rows, columns = rows[best], columns[best]
            lists.append((turn * CODES + rows) * CODES + columns)
    return [np.sort(np.concatenate(x)) for x in found]


def _valid(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_duplicates(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with a cosine of ``min_cosine`` or more.

    Only vectors of one label and one length are compared. Returns per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (whether
    that is its own id). Vectors that are null, zero or hold null or non-finite
    components link with nothing, and neither do those without a label or id.
    Equal vectors are compared once and count as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("valid", _valid("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()) \
        .withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), "embedding")})
    classes = rows.filter("valid").groupBy("label", "h1", "h2") \
        .agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies")) \
        .select("label", "h1", "h2", F.col("first.vec_id").alias("id"), "copies", F.col("first.embedding").alias("vector"))
    classes = materialize(spark, classes, "vectors")

    def decode(batches):
        for batch in batches:
            listed = batch.column(2)
            sizes = np.diff(listed.offsets.to_numpy())
            lists = [None] * len(sizes)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                block = np.array([listed[i].values.to_numpy() for i in at.tolist()])
                block /= np.abs(block).max(1, keepdims=True)
                block /= np.linalg.norm(block, axis=1, keepdims=True)
                for i, found in zip(at.tolist(), filters_of(block)):
                    lists[i] = found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(lists, pa.list_(pa.int32()))],
                ["id", "label", "size", "filters"])

    decoded = classes.select("id", "label", "vector").mapInArrow(
        decode, "id long, label string, size int, filters array<int>")
    entries = materialize(spark, decoded, "filters").withColumn("filter", F.explode("filters"))
    left = entries.withColumnsRenamed({"id": "a", "filters": "a_filters"})
    right = entries.withColumnsRenamed({"id": "b", "filters": "b_filters"})
    first_common = F.element_at(F.array_intersect("a_filters", "b_filters"), 1)
    pairs = left.join(right, ["label", "size", "filter"]).filter((F.col("a") < F.col("b")) & (first_common == F.col("filter")))

    def verify(batches):
        for batch in batches:
            x, y = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            ends = np.cumsum(np.diff(batch.column(2).offsets.to_numpy()))[:-1]
            good = [_cosine(p, q) >= min_cosine for p, q in zip(np.split(x, ends), np.split(y, ends))] if len(batch) else []
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    links = pairs.select("a", "b").join(classes.select(F.col("id").alias("a"), F.col("vector").alias("x")), "a") \
        .join(classes.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")
    links = materialize(spark, links, "vector_links")

    copies = classes.select(F.col("id").alias("b"), "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    named = classes.select("label", "h1", "h2", "id", "copies").join(counts, "id", "left") \
        .join(connected_components(links), "id", "left") \
        .select("label", "h1", "h2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"), F.lit(True).alias("valid"))
    named = materialize(spark, named, "vector_groups")
    return rows.join(named, ["label", "h1", "h2", "valid"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _cosine(x: np.ndarray, y: np.ndarray) -> float:
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))
