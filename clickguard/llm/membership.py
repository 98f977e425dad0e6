"""Keep or drop the documents of an id list without shuffling the other texts.

The ids are first folded into a Bloom filter of fixed size, which is broadcast.
Only rows that pass it are shuffled for the exact join. When the id list is so
long that the filter is full, all rows pass it and the join does all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 17  # the filter has 2^17 words of 64 bits, 1 MB


def _word(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - WORD_BITS)


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(value).bitwiseAND(F.lit(63)).cast("int"))


def _marked(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``df`` with ``__maybe``: false only if the row's id is surely not in ``ids``."""
    listed = ids.toDF("__id").select(_word(F.col("__id")).alias("__word"), _bit(F.col("__id")).alias("__bit")) \
        .groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    return df.withColumn("__word", _word(F.col(column))).join(F.broadcast(listed), "__word", "left") \
        .withColumn("__maybe", F.coalesce(F.col("__bits").bitwiseAND(_bit(F.col(column))) != 0, F.lit(False))) \
        .drop("__word", "__bits")


def with_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is in the single column of ``ids``."""
    rows = _marked(df, ids, column).filter("__maybe").drop("__maybe")
    ids = ids.toDF("__id").distinct()
    return rows.join(ids, F.col(column) == F.col("__id"), "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is null or not in the single column of ``ids``."""
    marked = _marked(df, ids, column)
    ids = ids.toDF("__id").distinct()
    checked = marked.filter("__maybe").join(ids, F.col(column) == F.col("__id"), "left_anti")
    return marked.filter("not __maybe").unionByName(checked).drop("__maybe")
