"""Profiling operators: counts, keys, agreement, summaries, histograms, box figures.

All of them are aggregates that Spark computes with partial (map-side)
aggregation. Quantiles use the distributed exact method in ``stats``;
histogram edges and box-plot fences are a handful of scalars per variable,
joined back as a broadcast table whose size is the number of variables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.functions.columns import is_finite
from clickguard.operators.stats import exact_quantiles


def value_counts(df: DataFrame, cols, name: str = "rows") -> DataFrame:
    """Rows per value (or value tuple), nulls their own value, most frequent first."""
    cols = list(cols)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), *[F.asc(c) for c in cols])


def distinct_values_sorted(df: DataFrame, key: str, values: str, name: str) -> DataFrame:
    """Per ``key`` (null included), the sorted distinct non-null ``values``."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(values)).alias(name))


def repeat_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows, distinct values (null counted as one value) and rows repeating an earlier value."""
    c = F.col(column)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(c) + F.max(c.isNull().cast("int"))).alias("distinct_values"),
    )
    return agg.select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), "rows",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_values"))


def column_agreement(df: DataFrame, a, b) -> DataFrame:
    """Rows, rows where ``a == b`` (a null never matches), and whether all rows match."""
    eq = F.coalesce(a == b, F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(eq).alias("equal_rows")).withColumn(
        "all_equal", F.col("rows") == F.col("equal_rows"))


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, name, 1-based position, Spark type name, non-null count, rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    meta = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.lit(table).alias("table"), F.col("_rows").alias("rows"), F.inline(meta)).select(
        "table", "column", F.col("position").cast("int"), "type", F.col("non_null").cast("long"), F.col("rows").cast("long"))


def describe(long_df: DataFrame, group_cols, value: str = "value", finite_only: bool = False) -> DataFrame:
    """Per group: n, mean, std (sample; null when n < 2), min, q25, q50, q75 (interpolated), max.

    ``long_df`` holds one value per row; nulls (and, with ``finite_only``,
    infinities) are left out of every statistic.
    """
    spark: SparkSession = long_df.sparkSession
    group_cols = list(group_cols)
    v = F.col(value).cast("double")
    kept = long_df.select(*group_cols, F.when(is_finite(v) if finite_only else v.isNotNull(), v).alias("_v"))
    moments = kept.groupBy(*group_cols).agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"),
        F.when(F.count("_v") >= 2, F.stddev_samp("_v")).alias("std"),
        F.min("_v").alias("min"), F.max("_v").alias("max"),
    )
    qs = (0.25, 0.5, 0.75)
    quant = exact_quantiles(kept, group_cols, "_v", qs)
    schema = T.StructType([kept.schema[c] for c in group_cols] + [
        T.StructField("q25", T.DoubleType()), T.StructField("q50", T.DoubleType()), T.StructField("q75", T.DoubleType())])
    qdf = spark.createDataFrame([(*k, *[v_[q] for q in qs]) for k, v_ in quant.items()], schema)
    # One row per group: the groups are variables or tiers, a handful.
    out = moments.join(F.broadcast(qdf), group_cols, "left")
    return out.select(*group_cols, F.col("n").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def histogram(df: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Equal-width bins from min to max of the finite values (per group), empty bins included.

    Bin i covers ``[min + (i-1)w, min + iw)`` with ``w = (max - min) / bins``;
    the last bin also holds the maximum. A constant column has one bin.
    """
    spark: SparkSession = df.sparkSession
    if group is None:
        # A constant key lets the single range join like a per-group one.
        df = df.withColumn("_all", F.lit(0))
    key = group or "_all"
    v = F.col(value).cast("double")
    vals = df.select(key, v.alias("_v")).where(is_finite(F.col("_v")))
    ranges = vals.groupBy(key).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("_v").alias("_n")).collect()
    rows = []
    for r in ranges:
        lo, hi = r["_lo"], r["_hi"]
        nb = bins if hi > lo else 1
        w = (hi - lo) / nb if hi > lo else 0.0
        rows.append((r[key], lo, hi, nb, w))
    edge_schema = T.StructType(
        [T.StructField(key, df.schema[key].dataType)]
        + [T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType()),
           T.StructField("_nb", T.IntegerType()), T.StructField("_w", T.DoubleType())])
    # One row per group (features or a single range): a fixed, tiny broadcast side.
    edges = F.broadcast(spark.createDataFrame(rows, edge_schema))
    joined = vals.join(edges, key)
    lo, w, nb = F.col("_lo"), F.col("_w"), F.col("_nb")
    guess = F.when(w > 0, F.floor((F.col("_v") - lo) / w) + 1).otherwise(F.lit(1))
    guess = F.least(F.greatest(guess, F.lit(1)), nb)
    # Settle values that floating-point division put one bin off its edges.
    fixed = (F.when((guess > 1) & (F.col("_v") < lo + (guess - 1) * w), guess - 1)
             .when((guess < nb) & (F.col("_v") >= lo + guess * w), guess + 1)
             .otherwise(guess))
    counts = joined.select(key, fixed.cast("int").alias("bin")).groupBy(key, "bin").agg(F.count(F.lit(1)).alias("rows"))
    all_bins = edges.select(key, "_lo", "_w", "_nb", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = all_bins.join(counts, [key, "bin"], "left")
    gcols = [group] if group else []
    return out.select(
        *gcols, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        F.when(F.col("bin") == F.col("_nb"), F.col("_lo") + F.col("_nb") * F.col("_w"))
        .otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    ).orderBy(*gcols, "bin")


def box_stats(long_df: DataFrame, group: str = "variable", value: str = "value") -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within 1.5 IQR) and outlier count per group."""
    spark: SparkSession = long_df.sparkSession
    v = F.col(value).cast("double")
    vals = long_df.select(group, v.alias("_v")).where(is_finite(F.col("_v")))
    quant = exact_quantiles(vals, [group], "_v", (0.25, 0.5, 0.75))
    rows = [(k[0], q[0.25], q[0.5], q[0.75]) for k, q in quant.items() if q[0.25] is not None]
    schema = T.StructType([T.StructField(group, long_df.schema[group].dataType), T.StructField("q1", T.DoubleType()),
                           T.StructField("median", T.DoubleType()), T.StructField("q3", T.DoubleType())])
    # One row per variable: a fixed, tiny broadcast side.
    qdf = F.broadcast(spark.createDataFrame(rows, schema)).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    agg = vals.join(qdf, group).groupBy(group, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("outliers"),
    )
    return agg.select(group, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long")).orderBy(group)
