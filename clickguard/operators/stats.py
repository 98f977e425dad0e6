"""Exact and approximate quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate merges every distinct value into a
single buffer, which does not survive a billion-row column. ``exact_quantiles``
instead runs distributed passes whose results are a few rows per group:

1. per group, the row count and ``percentile_approx`` values just below and
   just above each wanted quantile (a bracket that must contain the exact
   order statistics);
2. per group and quantile, the number of values below and inside the
   bracket. While a bracket still holds more than about
   ``MAX_BRACKET_VALUES`` distinct values, a 64-point sketch over the
   bracket's rows alone narrows it about thirty-fold and the counts are taken
   again. Repeated values count once, so ties need no narrowing;
3. the distinct values inside each bracket with their counts, now a bounded
   number per group and quantile.

The driver then reads the exact order statistics off those counts and
interpolates linearly at position ``q * (n - 1)`` of the sorted non-null
values, as pandas, DuckDB ``quantile_cont`` and Spark ``percentile`` do. Only
per-group scalars and the bracket contents reach the driver. If a bracket
misses (possible only for tiny groups) it is widened to the whole group.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative rank accuracy of the sketch used to bracket exact quantiles.
_SKETCH_ACCURACY = 20000
_BRACKET_MARGIN = 4.0 / _SKETCH_ACCURACY
# Most distinct values of a bracket that are brought to the driver.
MAX_BRACKET_VALUES = 5_000
_GRID = 64


def _group_key(row, group_cols):
    return tuple(row[c] for c in group_cols)


def _order_stat(below: int, values: list[tuple[float, int]], rank: int):
    """Value at 0-based ``rank`` given ``below`` values under the sorted ``values`` (value, count)."""
    seen = below
    for value, count in values:
        if rank < seen + count:
            return value
        seen += count
    return None


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str, qs) -> dict:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Returns ``{group_tuple: {q: value or None}}`` for every group present
    (groups whose values are all null map every q to None).
    """
    qs = [float(q) for q in qs]
    spark: SparkSession = long_df.sparkSession
    data = long_df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    probs = sorted({min(1.0, max(0.0, q + s * _BRACKET_MARGIN)) for q in qs for s in (-1, 1)})
    first = (
        data.groupBy(*group_cols)
        .agg(F.count("_v").alias("_n"),
             F.percentile_approx("_v", probs, _SKETCH_ACCURACY).alias("_approx"))
        .collect()
    )
    result: dict = {}
    brackets = []
    for row in first:
        key = _group_key(row, group_cols)
        n = row["_n"]
        result[key] = {q: None for q in qs}
        if n == 0:
            continue
        approx = dict(zip(probs, row["_approx"]))
        for q in qs:
            lo_v = approx[min(1.0, max(0.0, q - _BRACKET_MARGIN))]
            hi_v = approx[min(1.0, max(0.0, q + _BRACKET_MARGIN))]
            brackets.append((*key, q, n, lo_v, hi_v))
    if not brackets:
        return result
    brackets = _narrow(spark, data, group_cols, brackets)
    missed = _refine(spark, data, group_cols, brackets, result)
    if missed:
        wide = [(*b[:-2], float("-inf"), float("inf")) for b in missed]
        still = _refine(spark, data, group_cols, _narrow(spark, data, group_cols, wide), result)
        assert not still, "exact quantile refinement failed"
    return result


def _bracket_frame(spark, data, group_cols, brackets):
    schema = T.StructType(
        [data.schema[c] for c in group_cols]
        + [T.StructField("_q", T.DoubleType()), T.StructField("_n", T.LongType()),
           T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())]
    )
    # One row per group and quantile: its size is fixed by the caller, so broadcasting it is safe.
    br = spark.createDataFrame(brackets, schema)
    return data.where(F.col("_v").isNotNull()).join(F.broadcast(br), group_cols)


def _side():
    return F.when(F.col("_v") < F.col("_lo"), F.lit(-1)).when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))


def _narrow(spark, data, group_cols, brackets):
    """Shrink brackets holding more than ``MAX_BRACKET_VALUES`` distinct values with sketches of their rows only."""
    g = len(group_cols)
    if all(b[g + 1] <= MAX_BRACKET_VALUES or b[-2] == b[-1] for b in brackets):
        # No bracket can hold more values than its whole group has rows.
        return brackets
    while True:
        joined = _bracket_frame(spark, data, group_cols, brackets)
        counts = joined.groupBy(*group_cols, "_q", _side().alias("_side")).agg(
            F.count(F.lit(1)).alias("count"), F.approx_count_distinct("_v").alias("values")).collect()
        below, inside, values = defaultdict(int), defaultdict(int), defaultdict(int)
        for row in counts:
            k = (_group_key(row, group_cols), row["_q"])
            if row["_side"] == -1:
                below[k] = row["count"]
            elif row["_side"] == 0:
                inside[k], values[k] = row["count"], row["values"]
        big = [b for b in brackets if values[(tuple(b[:g]), b[g])] > MAX_BRACKET_VALUES]
        if not big:
            return brackets
        grid = [i / _GRID for i in range(_GRID + 1)]
        sketched = (
            _bracket_frame(spark, data, group_cols, big).where(_side() == 0)
            .groupBy(*group_cols, "_q").agg(F.percentile_approx("_v", grid, _SKETCH_ACCURACY).alias("_g")).collect()
        )
        grids = {(_group_key(r, group_cols), r["_q"]): r["_g"] for r in sketched}
        updated = []
        for b in brackets:
            key, q, n = tuple(b[:g]), b[g], b[g + 1]
            k = (key, q)
            if b not in big or k not in grids:
                updated.append(b)
                continue
            pos = q * (n - 1)
            m = inside[k]
            lo_rel = (math.floor(pos) - below[k]) / m
            hi_rel = (math.ceil(pos) + 1 - below[k]) / m
            lo_i = max(0, math.floor(lo_rel * _GRID) - 1)
            hi_i = min(_GRID, math.ceil(hi_rel * _GRID) + 1)
            updated.append((*key, q, n, grids[k][lo_i], grids[k][hi_i]))
        if updated == brackets:
            return brackets
        brackets = updated


def _refine(spark, data, group_cols, brackets, result):
    joined = _bracket_frame(spark, data, group_cols, brackets)
    side = _side()
    counted = (
        joined.select(*group_cols, "_q", side.alias("_side"),
                      F.when(side == 0, F.col("_v")).alias("_bv"))
        .groupBy(*group_cols, "_q", "_side", "_bv").count()
        .collect()
    )
    below = defaultdict(int)
    inside = defaultdict(list)
    for row in counted:
        k = (_group_key(row, group_cols), row["_q"])
        if row["_side"] == -1:
            below[k] += row["count"]
        elif row["_side"] == 0:
            inside[k].append((row["_bv"], row["count"]))
    missed = []
    for b in brackets:
        key, q, n = tuple(b[: len(group_cols)]), b[len(group_cols)], b[len(group_cols) + 1]
        k = (key, q)
        values = sorted(inside[k])
        pos = q * (n - 1)
        lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
        v_lo = _order_stat(below[k], values, lo_rank) if lo_rank >= below[k] else None
        v_hi = _order_stat(below[k], values, hi_rank) if hi_rank >= below[k] else None
        if v_lo is None or v_hi is None:
            missed.append(b)
            continue
        result[key][q] = v_lo + (pos - lo_rank) * (v_hi - v_lo) if hi_rank != lo_rank else v_lo
    return missed


def column_quantiles(df: DataFrame, cols, qs) -> dict:
    """``{column: {q: value}}`` of exact quantiles over each column's non-null values."""
    long_df = to_long(df, cols)
    per_group = exact_quantiles(long_df, ["variable"], "value", qs)
    return {c: per_group.get((c,), {q: None for q in qs}) for c in cols}


def approx_column_quantiles(df: DataFrame, cols, qs, accuracy: int = 10000) -> dict:
    """``{column: {q: value}}`` from ``percentile_approx`` (rank error about 1/accuracy)."""
    qs = [float(q) for q in qs]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in cols]).first()
    return {c: dict(zip(qs, row[c])) if row[c] is not None else {q: None for q in qs} for c in cols}


def to_long(df: DataFrame, cols, id_cols=(), name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one ``(name, value)`` row per input row and column; nulls kept."""
    return df.unpivot(list(id_cols), [F.col(c).cast("double").alias(c) for c in cols], name, value)
