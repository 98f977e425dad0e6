"""Connected components of a link table, by alternating large-star and small-star steps.

Each step links a node's neighbours to the smallest id among them. The links
stay in tables, in a number that never grows, and the smallest ids are written
before they are joined, so a node with very many links is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.sources.files import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of ``links`` (two id columns): ``id`` and ``component``, the smallest id reachable.

    Ids without a link to another id are absent. Order, direction and repeats of links don't matter.
    """
    spark = links.sparkSession
    a, b = links.columns
    pairs = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = materialize(spark, pairs.distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(spark, large.filter("u <> v").distinct(), "links")
        marked = _with_lowest(large)
        small = marked.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(marked.select("u", F.col("m").alias("v")))
        pairs = materialize(spark, small.filter("u <> v").distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .unionByName(pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _with_lowest(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(materialize(pairs.sparkSession, lowest, "lowest"), "u")


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs and a checksum of them."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
