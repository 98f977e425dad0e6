"""Groups of documents with nearly the same word shingles.

A text's shingles are hashed once, dealt into bins by their hash, and each bin
keeps its smallest (one-permutation hashing). An empty bin borrows from a full
one that its own random order of bins picks (optimal densification). Bands of
bins are bucket keys. In each bucket all documents are paired with one hub only,
the document that shares the most buckets with others, so the number of pairs is
at most the number of bucket entries. Every pair is confirmed on the full sets.

Two documents around a hub can be linked without being linked to the hub. Then
they share more shingles than each shares with the hub, so they also share some
that the hub lacks. Documents outside the largest group of a hub are paired with
others by those shingles, and the pairs are confirmed in the same way. Documents
with equal shingle sets are merged before all this.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm import text_blocks as tb
from clickguard.llm.components import connected_components
from clickguard.llm.membership import with_ids
from clickguard.sources.files import materialize

#: Two documents with 80 % of their shingles in common miss each other in all buckets once in 190,000 times.
BANDS, BAND_ROWS = 40, 6

_FOLD = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle, one without words has none.
    """
    hashes, counts = tb.word_hashes(texts)
    shingles = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        shingles[:len(hashes) - j] = tb.mix(shingles[:len(hashes) - j] * _FOLD + hashes[j:])
    sets, start = [], 0
    for n in counts.tolist():
        if n >= words:
            sets.append(np.unique(shingles[start:start + n - words + 1]))
        else:
            whole = np.zeros(min(n, 1), np.uint64)
            for h in hashes[start:start + n]:
                whole = tb.mix(whole * _FOLD + h)
            sets.append(whole)
        start += n
    return sets


@lru_cache(maxsize=2)
def _borrowing_order(bins: int) -> np.ndarray:
    """Row i: the priority of each bin as a lender for bin i."""
    return tb.mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)


def band_keys(shingles: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """The bucket keys of a non-empty sorted shingle set."""
    bins = bands * band_rows
    place = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    full, smallest = place[first], shingles[first]
    signature = np.zeros(bins, np.uint64)
    signature[full] = smallest
    if len(full) < bins:
        empty = np.setdiff1d(np.arange(bins), full, assume_unique=True)
        signature[empty] = smallest[_borrowing_order(bins)[np.ix_(empty, full)].argmin(1)]
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, band_rows).T:
        keys = tb.mix(keys * _FOLD + column)
    return keys


def _second(shingles: np.ndarray) -> np.ndarray:
    """Another hash of each shingle, for a digest of 128 bits."""
    return tb.mix(shingles + np.uint64(1))


def _signatures(docs: DataFrame, words: int, bands: int, band_rows: int) -> DataFrame:
    """Per document: size and 128-bit digest of its shingle set, and its bucket keys."""

    @tb.stage_task
    def sign(batches):
        for batch in tb.slices(batches):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            digests = [[f(s).sum(dtype=np.uint64).astype(np.int64) for s in sets] for f in (lambda s: s, _second)]
            keys = [band_keys(s, bands, band_rows).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), *[pa.array(d, pa.int64()) for d in digests],
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "s1", "s2", "bands"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>")


def _similar_size(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _rare_shingles(around: DataFrame, percent: int) -> DataFrame:
    """Rows of ``around`` with each ``shingle`` that a document linked to theirs can be found by.

    Such a document shares a least number of shingles that the hub lacks. So of
    a row's shingles that other documents around the hub have too, as many less
    one can be left out. Left out are the most common, so that a passage which
    many documents share does not pair them all.
    """
    spark = around.sparkSession
    each = around.select("hub", "id", F.explode("rest").alias("shingle"))
    shared = materialize(spark, each.groupBy("hub", "shingle").agg(F.count("*").alias("owners")).filter("owners > 1"), "shared_shingles")
    lists = each.join(shared, ["hub", "shingle"]).groupBy("hub", "id") \
        .agg(F.array_sort(F.collect_list(F.struct("owners", "shingle"))).alias("shared"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("common"))
    kept = F.slice("shared.shingle", F.lit(1), F.greatest(F.lit(0), F.size("shared") - needed + 1).cast("int"))
    return materialize(spark, around.drop("rest").join(lists, ["hub", "id"]).withColumn("shingle", F.explode(kept)).drop("shared"), "rare_shingles")


def compare(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of each pair (``a``, ``b``).

    Returns ``a``, ``b``, ``n`` (size of a's set), ``common`` (shingles in both),
    ``linked``, and ``rest``: the shingles of a that b lacks.
    """
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))

    @tb.stage_task
    def check(frames):
        for frame in frames:
            for start in range(0, len(frame), 500):
                rows = frame.iloc[start:start + 500]
                texts = dict(zip(rows["a"], rows["a_text"])) | dict(zip(rows["b"], rows["b_text"]))
                sets = dict(zip(texts, shingle_sets(list(texts.values()), words)))
                found = []
                for a, b in zip(rows["a"].tolist(), rows["b"].tolist()):
                    own, other = sets[a], sets[b]
                    rest = own[~np.isin(own, other, assume_unique=True)]
                    common = len(own) - len(rest)
                    linked = 100 * common >= percent * (len(other) + len(rest))
                    found.append((a, b, len(own), common, linked, rest.view(np.int64)))
                yield pd.DataFrame(found, columns=["a", "b", "n", "common", "linked", "rest"])

    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text") \
        .mapInPandas(check, "a long, b long, n long, common long, linked boolean, rest array<long>")


def _hub_pairs(classes: DataFrame) -> DataFrame:
    """Each document of a shared bucket (``a``) with the bucket's hub (``b``)."""
    spark = classes.sparkSession
    entries = classes.select(F.explode("bands").alias("key"), "id")
    shared = materialize(spark, entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"), "buckets")
    members = materialize(spark, entries.join(shared, "key"), "members")
    weights = materialize(spark, members.groupBy("id").agg(F.sum("size").alias("weight")), "weights")
    hubs = members.join(weights, "id").groupBy("key") \
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("top")) \
        .select("key", (-F.col("top.minus_id")).alias("hub"))
    hubs = materialize(spark, hubs, "hubs")
    return members.join(hubs, "key").filter("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def _open_pairs(stars: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs around a hub that can be linked although their groups differ so far."""
    spark = stars.sparkSession
    around = stars.join(groups.withColumnRenamed("id", "a"), "a", "left") \
        .select(F.col("b").alias("hub"), F.col("a").alias("id"), "n", "common", "rest",
                F.coalesce("component", "a").alias("component"))
    main = around.groupBy("hub", "component").agg(F.count("*").alias("size")) \
        .groupBy("hub").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("groups")) \
        .filter("groups > 1").select("hub", F.col("main.component").alias("main"))
    around = materialize(spark, around.join(materialize(spark, main, "main_groups"), "hub"), "around_hubs")

    def outside(df: DataFrame, *more: str) -> DataFrame:
        return df.filter("component <> main").select(
            "hub", *more, *[F.col(c).alias(f"x_{c}") for c in ("id", "n", "common", "component")])

    differ = (F.col("component") != F.col("x_component")) & _similar_size("n", "x_n", percent) \
        & ((F.col("component") == F.col("main")) | (F.col("x_id") > F.col("id")))
    # What both share with the hub can be enough only if one set is smaller than the hub's.
    enough = F.least("common", "x_common") * (100 + percent) >= (F.col("n") + F.col("x_n")) * percent
    bare = around.drop("rest")
    by_size = bare.join(outside(bare), "hub").filter(differ & enough)
    listed = _rare_shingles(around, percent)
    by_shingle = listed.join(outside(listed, "shingle"), ["hub", "shingle"]).filter(differ & ~enough)
    pair = F.greatest("x_id", "id").alias("a"), F.least("x_id", "id").alias("b")
    return by_size.select(*pair).unionByName(by_shingle.select(*pair)).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS,
                    band_rows: int = BAND_ROWS) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by near-equal shingle sets.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` % of their union. Returns per row: ``doc_id``, ``n_shingles``
    (size of the set), ``component_id`` (the smallest id reachable by links,
    itself included) and ``kept`` (whether that is its own id). Words are split
    at ASCII white space, with A-Z as a-z. A text that is null or has no word
    links with nothing. A row without an id links with nothing, has no
    component and is kept. Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(spark, _signatures(docs, words, bands, band_rows), "signatures")
    classes = signed.filter("doc_id is not null and n_shingles > 0").groupBy("s1", "s2") \
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    classes = materialize(spark, classes.select("s1", "s2", F.col("first.doc_id").alias("id"), "first.bands"), "classes")

    pairs = materialize(spark, _hub_pairs(classes), "hub_pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(spark, with_ids(docs, involved).dropDuplicates(["doc_id"]), "texts")
    stars = materialize(spark, compare(pairs, texts, words, percent), "compared")
    groups = materialize(spark, connected_components(stars.filter("linked").select("a", "b")), "groups")

    rest = materialize(spark, _open_pairs(stars, groups, percent), "open_pairs")
    more = materialize(spark, compare(rest, texts, words, percent).filter("linked").select("a", "b"), "compared")
    if not more.isEmpty():
        # The groups stand for the links found so far.
        found = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
        groups = materialize(spark, connected_components(found), "groups")

    named = classes.select("s1", "s2", "id").join(groups, "id", "left") \
        .select("s1", "s2", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "s1", "s2").join(named, ["s1", "s2"], "left") \
        .select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
