"""Evaluation of 0/1 predictions: precision, recall, F1, confusion matrix, score summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by: str | None = "split") -> DataFrame:
    """Per ``by`` group: rows, tp, fp, fn and precision, recall, F1 for class 1 (0 on a zero denominator)."""
    y, p = F.col(label), F.col(prediction)
    groups = [by] if by else []
    counts = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    out = counts.select(*groups, F.col("rows").cast("long"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                        fn.cast("long").alias("fn"), precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows, one per (actual, predicted) in {0,1} x {0,1}, with 0 for an empty cell."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("rows"))
        for a in (0, 1) for b in (0, 1)
    ])
    return counts.select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def score_summary(scores: DataFrame, score: str = "bot_score") -> DataFrame:
    """Scored rows, flagged (1), not flagged (0) and the share flagged among the scored."""
    s = F.col(score)
    agg = scores.agg(F.count(F.lit(1)).alias("scored"), F.count_if(s == 1).alias("flagged"), F.count_if(s == 0).alias("not_flagged"))
    return agg.select(
        F.col("scored").cast("long"), F.col("flagged").cast("long"), F.col("not_flagged").cast("long"),
        F.when(F.col("scored") > 0, F.col("flagged") / F.col("scored")).cast("double").alias("share_flagged"))
