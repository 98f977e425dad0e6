"""Ranked lexical search of many queries over a whole corpus, by matrix products.

A term's part in a score is the product of its weight, which depends on how many
documents hold it, and its impact in the document, which depends on its count
there and the document's length. Both are whole numbers. So the scores of a tile
of queries and a tile of documents are one product of two dense matrices over the
few terms of these queries. Its sums stay below 2^53, where doubles are exact.

The texts are read once: what is kept of a document is its length and its counts
of terms that some query holds.
"""

from __future__ import annotations

from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm import text_blocks as tb
from clickguard.llm.best_rows import BestRows, blocks
from clickguard.sources.files import materialize

#: ASCII characters that are neither letters nor digits part the terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

ITEMS_AT_ONCE = 4096  # queries that share one pass over the documents
ITEM_TILE, DOCUMENT_TILE = 32, 512
IMPACT = 1_000_000  # no term's impact is higher
MERGES = 64  # parts in which each query's results are ranked before the last ranking


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, A-Z in lower case, and the text that each belongs to."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    found = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(found), 0)
    return found.filter(filled), row[filled.to_numpy(zero_copy_only=False)]


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document: ``id``, number of terms ``n``, the vocabulary's terms in it and how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @tb.stage_task
    def count(batches):
        known = shared.value
        for part in tb.slices(batches):
            found, row = terms(part.column(1))
            n = np.bincount(row, minlength=len(part))
            at = pc.index_in(found, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            pair, times = np.unique(row[at >= 0] * len(known) + at[at >= 0], return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(part) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pair % len(known), times)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _item_tiles(held: list[np.ndarray], weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Matrices of term weights: first item, terms of the tile's items, and a row of weights per item.

    A tile has so few terms that no sum of weight times impact reaches 2^53.
    """
    most = max(1, 2 ** 53 // (IMPACT * max(1, int(weights.max(initial=1)))) - 1)
    tiles = []
    for first in range(0, len(held), ITEM_TILE):
        items = held[first:first + ITEM_TILE]
        used = np.unique(np.concatenate(items))
        for columns in (used[i:i + most] for i in range(0, len(used), most)):
            tiles.append((first, columns, np.array([np.isin(columns, x) * weights[columns] for x in items], np.float64)))
    return tiles


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of each task for each item, as ``item``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    found, row = terms(pa.array([r["text"] for r in items], pa.string()))
    vocabulary = found.unique()
    ids = sorted({r["item_id"] for r in items})
    owner = np.array([ids.index(r["item_id"]) for r in items])[row]
    at = pc.index_in(found, value_set=vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    held = [np.unique(at[owner == i]) for i in range(len(ids))]

    counts = materialize(spark, _term_counts(docs, vocabulary), "term_counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    if total["docs"]:
        df = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights[:] = [floor(1000 * log((2 * total["docs"] + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(vocabulary))]
    shared = spark.sparkContext.broadcast((ids, _item_tiles(held, weights), len(vocabulary)))

    def score(batches):
        names, tiles, width = shared.value
        best = BestRows(np.ones(len(names)), k)
        for tile in (b.slice(i, DOCUMENT_TILE) for b in batches for i in range(0, len(b), DOCUMENT_TILE)):
            doc = tile.column(0).to_numpy(zero_copy_only=False)
            length, times = tile.column(1).to_numpy(), tile.column(3).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(tile)), pc.list_value_length(tile.column(2)).to_numpy())
            size = 50 + 50 * length * total["docs"] // total["terms"]
            impacts = np.zeros((width, len(tile)))
            impacts[tile.column(2).flatten().to_numpy(), row] = 1_000_000_000 * times // (1000 * times + 20 * size[row])
            scores = np.zeros((len(names), len(tile)), np.int64)
            for first, columns, matrix in tiles:
                scores[first:first + len(matrix)] += (matrix @ impacts[columns]).astype(np.int64)
            item, column = np.nonzero(scores >= best.bar[:, None])
            best.add(item, scores[item, column], doc[column])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(names, np.int64)[best.group]), pa.array(best.id), pa.array(best.score)],
            ["item_id", "doc_id", "score"])

    return counts.filter("id is not null and size(terms) > 0").mapInArrow(score, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Rank the texts of ``docs`` (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns the ``k`` highest-scoring documents of each item (all, if fewer) with
    a score above 0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Equal scores are ranked by ascending ``doc_id``. An item's repeated terms
    count once, and rows of one ``item_id`` are one item. Null and empty texts
    match nothing. Documents without a ``doc_id`` count in the statistics but are
    not ranked, items without an ``item_id`` are left out, and repeated
    documents are ranked as often as they occur.

    Items are read in blocks of about ``ITEMS_AT_ONCE``, each with a pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    found = [_search_block(docs, block, k) for block in blocks(items, "item_id", ITEMS_AT_ONCE) if block]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGES)))
    order = F.desc("score"), F.asc("doc_id")
    for keys in (("item_id", "part"), ("item_id",)):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
