"""Comparison of one column's values in two tables.

The distance is the largest difference between the two cumulative
distributions. Running totals over all values would need one sorted task per
column. Instead equal values are counted together, the counts are split into
ranges, and each range adds the totals of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.operators.stats import to_long
from clickguard.sources.files import materialize


def distribution_distances(first: DataFrame, second: DataFrame, columns) -> dict[str, float]:
    """The largest difference of the shares of values up to any number, for columns that have values in both tables."""
    sides = ("first", "second")
    values = to_long(first, columns).withColumn("side", F.lit("first")) \
        .unionByName(to_long(second, columns).withColumn("side", F.lit("second")))
    counts = values.where("value is not null").groupBy("variable", "value").agg(
        *[F.count_if(F.col("side") == s).alias(s) for s in sides])
    # Written once, because other runs may cut the ranges elsewhere.
    ranged = materialize(first.sparkSession, counts.repartitionByRange("variable", "value")
                         .withColumn("range", F.spark_partition_id()), "value_counts")
    ranges = Window.partitionBy("variable")
    before = ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("variable", "range").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "variable", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(ranges).alias(f"{s}_all") for s in sides])
    within = Window.partitionBy("variable", "range").orderBy("value")
    share = {s: (F.col(f"{s}_before") + F.sum(s).over(within)) / F.col(f"{s}_all") for s in sides}
    # One row per column and task, so broadcasting the totals is safe.
    gaps = ranged.join(F.broadcast(totals.where("first_all > 0 and second_all > 0")), ["variable", "range"]) \
        .select("variable", F.abs(share["first"] - share["second"]).alias("gap"))
    return {r["variable"]: r["distance"] for r in gaps.groupBy("variable").agg(F.max("gap").alias("distance")).collect()}


def compare_columns(first: DataFrame, second: DataFrame, columns) -> DataFrame:
    """One row per column: rows of both tables, the share of nulls in each, and the distance of the distributions.

    Shares are null for an empty table, the distance where either table has no value.
    """
    sizes = [df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first() for df in (first, second)]
    distances = distribution_distances(first, second, columns)
    rows = [(c, *(s["rows"] for s in sizes), *(s[c] / s["rows"] if s["rows"] else None for s in sizes), distances.get(c)) for c in columns]
    return first.sparkSession.createDataFrame(
        rows, "column string, first_rows long, second_rows long, first_missing double, second_missing double, distance double")
